"""Data checks run before or after the reports: ledger laws, calendar and key problems."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldledger.operators.ledger import unique_entries
from coldledger.operators.summaries import one_row_join


def _c(name: str):
    return F.col(f"`{name}`")


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


BILLING_COMBO = ["Item_No", "Customer No", "Location Code", "StorageType"]


def balance_invariants(report: DataFrame, entries: DataFrame) -> DataFrame:
    """Check the stock laws of a billing report.

    closing_rule: Closing = Opening + In - Out on every row.
    day_chain: on consecutive report days of one combo, Opening(d+1) = Closing(d).
    ledger_match: Closing = sum of the combo's qualifying entries posted up to that day.

    ``entries`` are the qualifying entries (keys ItemNo, CustomerNo, LocationCode,
    StorageType, TxnDay, quantity). Report rows and the ledger's daily sums are put in
    one relation and walked once per combo (ordered by day, ledger before report):
    the running ledger sum is the as-of balance of each report row, and the previous
    report row gives the day chain. No row is ever paired with entries.
    """
    combo = [_c(k) for k in BILLING_COMBO]
    moves = entries.groupBy(
        F.col("ItemNo").alias("Item_No"),
        F.col("CustomerNo").alias("Customer No"),
        F.col("LocationCode").alias("Location Code"),
        "StorageType",
        F.col("TxnDay").alias("Date"),
    ).agg(F.sum("quantity").alias("net"))
    # The report's rows come dealt by combo over the shuffle width. With the few daily sums dealt
    # the same way, the union keeps that layout and the many daily rows aren't shuffled again.
    moves = moves.repartition(int(report.sparkSession.conf.get("spark.sql.shuffle.partitions")), *combo)
    amount = moves.schema["net"].dataType
    nothing = [F.lit(None).cast("decimal(38,4)").alias(c) for c in ("Opening", "In Quantity", "Out Quantity", "Closing")]
    tagged = moves.select(*combo, "Date", "net", F.lit(0).alias("kind"), *nothing).unionByName(
        report.select(*combo, "Date", F.lit(None).cast(amount).alias("net"), F.lit(1).alias("kind"),
                      _c("Opening").cast("decimal(38,4)").alias("Opening"),
                      _c("In Quantity").cast("decimal(38,4)").alias("In Quantity"),
                      _c("Out Quantity").cast("decimal(38,4)").alias("Out Quantity"),
                      _c("Closing").cast("decimal(38,4)").alias("Closing"))
    )
    w = Window.partitionBy(*combo).orderBy("Date", "kind")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.when(F.col("kind") == 1, F.struct(F.col("Date").alias("d"), F.col("Closing").alias("c"))),
                  ignorenulls=True).over(before)
    walked = tagged.select(
        "kind", "Date", "Opening", "In Quantity", "Out Quantity", "Closing",
        F.coalesce(F.sum("net").over(upto), F.lit(0)).alias("ledger_balance"),
        prev.alias("prev"),
    ).where(F.col("kind") == 1)
    pair = F.col("prev.d") == F.date_sub(F.col("Date"), 1)
    totals = walked.agg(
        F.count(F.when(_c("Closing") != _c("Opening") + _c("In Quantity") - _c("Out Quantity"), 1)).alias("rule_v"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(pair & (F.col("Opening") != F.col("prev.c")), 1)).alias("chain_v"),
        F.count(F.when(pair, 1)).alias("pairs"),
        F.count(F.when(F.col("Closing") != F.col("ledger_balance"), 1)).alias("match_v"),
    )
    checks = F.array(
        F.struct(F.lit("closing_rule").alias("check"), F.col("rule_v").alias("violations"), F.col("rows").alias("rows_checked")),
        F.struct(F.lit("day_chain").alias("check"), F.col("chain_v").alias("violations"), F.col("pairs").alias("rows_checked")),
        F.struct(F.lit("ledger_match").alias("check"), F.col("match_v").alias("violations"), F.col("rows").alias("rows_checked")),
    )
    return totals.select(F.explode(checks).alias("c")).select(
        "c.check", F.col("c.violations").cast("bigint").alias("violations"),
        F.col("c.rows_checked").cast("bigint").alias("rows_checked"))


def calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Dates missing between the first and last calendar date, and dates listed twice or more."""
    counts = calendar.groupBy("cal_date").agg(F.count(F.lit(1)).alias("times_listed"))
    span = calendar.agg(F.min("cal_date").alias("lo"), F.max("cal_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("cal_date"))
    missing = days.join(counts, "cal_date", "left_anti").select(
        "cal_date", F.lit("missing").alias("problem"), F.lit(0).cast("bigint").alias("times_listed")
    )
    dup = counts.where(F.col("times_listed") > 1).select(
        "cal_date", F.lit("duplicate").alias("problem"), F.col("times_listed").cast("bigint")
    )
    return missing.unionByName(dup)


def _dup_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of key values occurring more than once."""
    return df.groupBy(*keys).count().agg(F.count(F.when(F.col("count") > 1, 1)).alias("violations"))


def _check_row(table: str, check: str, violations: DataFrame, rows: DataFrame) -> DataFrame:
    return one_row_join(violations, rows).select(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
             F.col("violations").cast("bigint"), F.col("rows").cast("bigint"))


def dimension_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Key problems per dimension table: NULL/blank keys, duplicate keys, calendar gaps."""
    out = []

    def rows_of(name):
        return tables[name].agg(F.count(F.lit(1)).alias("rows"))

    for name, key in (("stock_items", "item_no"), ("depositors", "customer_no"), ("warehouse_sites", "code")):
        df = tables[name]
        out.append(_check_row(name, "null_key", df.agg(
            F.count(F.when(F.col(key).isNull() | (F.col(key) == ""), 1)).alias("violations")), rows_of(name)))
        out.append(_check_row(name, "duplicate_key", _dup_keys(df.where(F.col(key).isNotNull()), [key]), rows_of(name)))
    for name, keys in (("unit_conversions", ["item_no", "code"]),
                       ("sku_settings", ["location_code", "item_no", "variant_code"]),
                       ("report_lists", ["list_name", "code"]),
                       ("calendar_days", ["cal_date"])):
        out.append(_check_row(name, "duplicate_key", _dup_keys(tables[name], keys), rows_of(name)))
    gaps = calendar_gaps(tables["calendar_days"]).agg(
        F.count(F.when(F.col("problem") == "missing", 1)).alias("violations"))
    out.append(_check_row("calendar_days", "missing_date", gaps, rows_of("calendar_days")))
    return _union_all(out)


def report_list_members(lists: DataFrame) -> DataFrame:
    """Each (list, code) once with how often it is listed; nothing is trimmed."""
    return lists.groupBy("list_name", "code").agg(F.count(F.lit(1)).cast("bigint").alias("times_listed"))


def late_entry_window(ledger: DataFrame) -> DataFrame:
    """Per extract batch day: entries first delivered, how many are late or future-dated,
    and the earliest posting day among them. Only the first copy of an entry counts."""
    first = ledger.groupBy("entry_no").agg(
        F.min("extracted_at").alias("first_extracted"),
        F.min_by("posting_date", "extracted_at").alias("posting_date"),
    )
    rows = first.select(
        F.to_date("first_extracted").alias("batch_day"), F.to_date("posting_date").alias("posting_day")
    )
    return rows.groupBy("batch_day").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("posting_day") < F.date_sub("batch_day", 1), 1)).alias("late_entries"),
        F.min("posting_day").alias("earliest_posting_day"),
        F.count(F.when(F.col("posting_day") > F.col("batch_day"), 1)).alias("future_entries"),
    )


def date_normalize(ledger: DataFrame) -> DataFrame:
    """Distinct posting days with their ISO text and the number of entries posted that day."""
    rows = unique_entries(ledger, ["posting_date"])
    return rows.groupBy(F.to_date("posting_date").alias("posting_day")).agg(
        F.count(F.lit(1)).alias("entries")
    ).select("posting_day", F.date_format("posting_day", "yyyy-MM-dd").alias("day_text"), "entries")
