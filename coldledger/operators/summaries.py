"""Headline and trend summaries over the published reports.

All summaries take a report DataFrame (already filtered with
:func:`coldledger.plans.registry.apply_filters` when the page has filters) and return
a small result. Every grouping is a plain ``groupBy`` with map-side partial
aggregation; only top-k outputs carry a limit, and that limit is the feature.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUM38 = "decimal(38,4)"


def _c(name: str):
    return F.col(f"`{name}`")


# ----------------------------------------------------------------- billing ---


def billing_daily(report: DataFrame) -> DataFrame:
    """Per report day: summed inward, outward and closing stock, by day ascending."""
    return (
        report.groupBy(F.col("Date").alias("txn_date"))
        .agg(
            F.sum(_c("In Quantity")).cast(SUM38).alias("in_qty"),
            F.sum(_c("Out Quantity")).cast(SUM38).alias("out_qty"),
            F.sum(_c("Closing")).cast(SUM38).alias("closing"),
        )
        .orderBy("txn_date")
    )


def billing_top_customers(report: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` depositor names with the largest closing stock summed over all days."""
    return (
        report.groupBy(_c("Customer Name").alias("customer_name"))
        .agg(F.sum(_c("Closing")).cast(SUM38).alias("closing"))
        .orderBy(F.col("closing").desc_nulls_last(), F.col("customer_name").asc_nulls_first())
        .limit(n)
    )


def billing_totals(report: DataFrame) -> DataFrame:
    """One row: summed inward and outward, distinct active items and depositors."""
    return report.agg(
        F.sum(_c("In Quantity")).cast(SUM38).alias("total_in"),
        F.sum(_c("Out Quantity")).cast(SUM38).alias("total_out"),
        F.countDistinct(_c("Item_No")).alias("active_items"),
        F.countDistinct(_c("Customer No")).alias("active_customers"),
    )


def billing_totals_approx(report: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`billing_totals` with HyperLogLog++ distinct counts (relative error ``rsd``).

    The exact distinct counts need a shuffle keyed by item and depositor; the
    sketches merge map-side into one small state per task.
    """
    return report.agg(
        F.sum(_c("In Quantity")).cast(SUM38).alias("total_in"),
        F.sum(_c("Out Quantity")).cast(SUM38).alias("total_out"),
        F.approx_count_distinct(_c("Item_No"), rsd).cast("bigint").alias("active_items"),
        F.approx_count_distinct(_c("Customer No"), rsd).cast("bigint").alias("active_customers"),
    )


# Size of the distinct-count sketches: a relative error of about 1.2 %, 8 kB each at most.
SKETCH_LOG_SIZE = 13
_SKETCHES = {"items": "Item_No", "customers": "Customer No"}


def day_figures(report: DataFrame) -> DataFrame:
    """Per report day: summed movement and closing stock, and sketches of the items and depositors billed.

    Sketches of several days merge into that of all of them, which plain distinct counts can't.
    """
    return report.groupBy("Date").agg(
        F.sum(_c("In Quantity")).cast(SUM38).alias("in_qty"),
        F.sum(_c("Out Quantity")).cast(SUM38).alias("out_qty"),
        F.sum(_c("Closing")).cast(SUM38).alias("closing"),
        *[F.hll_sketch_agg(_c(c), SKETCH_LOG_SIZE).alias(name) for name, c in _SKETCHES.items()],
    )


def on_each_day(stretches: DataFrame, *columns: str) -> DataFrame:
    """Each combination of ``columns`` once for every date it is billed on.

    ``stretches`` list the days of one month in ``Dates``. They are united as bits of a number, so
    what is shuffled is a row a month.
    """
    first, n, bit = F.element_at("Dates", 1), F.size("Dates"), F.lit(1).cast("bigint")

    def shifted(what, by):
        return F.call_function("shiftleft", what, by)

    unbroken = shifted(shifted(bit, n) - 1, F.dayofmonth(first) - 1)
    broken = F.aggregate("Dates", F.lit(0).cast("bigint"), lambda bits, d: bits.bitwiseOR(shifted(bit, F.dayofmonth(d) - 1)))
    bits = F.when(F.datediff(F.element_at("Dates", -1), first) + 1 == n, unbroken).otherwise(broken)
    months = stretches.groupBy(F.trunc(first, "month").alias("_month"), *[_c(c) for c in columns]).agg(F.bit_or(bits).alias("_bits"))
    days = F.filter(F.sequence("_month", F.last_day("_month")), lambda d: F.col("_bits").bitwiseAND(shifted(bit, F.dayofmonth(d) - 1)) != 0)
    return months.select(F.explode(days).alias("Date"), *[_c(c) for c in columns])


def day_figures_of_stretches(stretches: DataFrame) -> DataFrame:
    """As :func:`day_figures`, for a billing report whose rows list their days in ``Dates``.

    Amounts are added up for each set of days first, of which a month has few, and then by day.
    """
    amounts = {"in_qty": "In Quantity", "out_qty": "Out Quantity", "closing": "Closing"}
    sets = stretches.groupBy("Dates").agg(*[F.sum(_c(c)).cast(SUM38).alias(name) for name, c in amounts.items()])
    days = sets.select(F.explode("Dates").alias("Date"), *amounts).groupBy("Date").agg(
        *[F.sum(name).cast(SUM38).alias(name) for name in amounts])
    for name, c in _SKETCHES.items():
        found = on_each_day(stretches, c).groupBy("Date").agg(F.hll_sketch_agg(_c(c), SKETCH_LOG_SIZE).alias(name))
        days = days.join(found, "Date")
    return days


def added_up(stretches: DataFrame) -> DataFrame:
    """Rows that list their days in ``Dates``, with movement and stock summed over these days.

    What only sums rows or lists distinct values gives the same over them as over a row for each day.
    """
    n = F.size("Dates").cast("decimal(4,0)")
    amounts = {c: (_c(c) * n).cast(SUM38) for c in ("In Quantity", "Out Quantity", "Closing")}
    return stretches.withColumns(amounts).drop("Dates")


def totals_of_days(days: DataFrame, *by) -> DataFrame:
    """As :func:`billing_totals_approx` over any set of :func:`day_figures`, one row for each ``by``."""
    return days.groupBy(*by).agg(
        F.sum("in_qty").cast(SUM38).alias("total_in"),
        F.sum("out_qty").cast(SUM38).alias("total_out"),
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"active_{name}") for name in _SKETCHES],
    )


def latest_stock(daily: DataFrame) -> DataFrame:
    """Closing stock of the latest day of a daily billing series; no row if it is empty."""
    return (
        daily.agg(
            F.max("txn_date").alias("txn_date"),
            F.max_by("closing", "txn_date").alias("closing"),
        )
        .where(F.col("txn_date").isNotNull())
    )


# ------------------------------------------------------------- utilization ---

_CHAMBERS = [("frozen", "Frozen", "Frozen_Capacity"), ("chilled", "Chilled", "Chilled_Capacity"),
             ("dry", "DRY", "Dry_Capacity")]


def utilization_daily(report: DataFrame) -> DataFrame:
    """Daily fill percentage per chamber, averaged over sites.

    Per (day, site): used = summed use, cap = largest capacity. Per day: average of
    100 * used / cap over sites with cap > 0 and some use; NULL if none qualifies.
    """
    per_site = report.groupBy("OnDate", "Code").agg(
        *[F.sum(_c(used)).alias(f"{k}_used") for k, used, _cap in _CHAMBERS],
        *[F.max(_c(cap)).alias(f"{k}_cap") for k, _used, cap in _CHAMBERS],
    )

    def pct(k: str):
        used, cap = F.col(f"{k}_used"), F.col(f"{k}_cap")
        return F.avg(F.when(cap > 0, F.lit(100.0) * used.cast("double") / cap.cast("double"))).alias(f"{k}_pct")

    return (
        per_site.groupBy(F.col("OnDate").alias("on_date"))
        .agg(*[pct(k) for k, _u, _c2 in _CHAMBERS])
        .orderBy("on_date")
    )


def rounded_percentages(daily: DataFrame) -> DataFrame:
    """Percentages as charts show them: NULL as 0, one decimal, halves away from zero."""
    return daily.select(
        "on_date",
        *[F.round(F.coalesce(F.col(f"{k}_pct"), F.lit(0.0)), 1).alias(f"{k}_pct") for k, _u, _c2 in _CHAMBERS],
    )


def latest_day(df: DataFrame, date_col: str) -> DataFrame:
    """The row with the largest ``date_col`` (dates are unique in ``df``); no row if empty."""
    return df.orderBy(F.col(date_col).desc()).limit(1)


# ------------------------------------------------------------- item master ---


def item_master_by_storage(report: DataFrame) -> DataFrame:
    """Per storage type: summed quantity over rows and distinct items."""
    return report.groupBy(F.col("Storage_Type").alias("storage_type")).agg(
        F.sum("Quantity").cast(SUM38).alias("quantity"),
        F.countDistinct("ItemNo").alias("item_count"),
    )


def item_master_totals(report: DataFrame) -> DataFrame:
    """Distinct items, quantity and stock value summed over rows (once per location row)."""
    return report.agg(
        F.countDistinct("ItemNo").alias("total_items"),
        F.sum("Quantity").cast(SUM38).alias("total_quantity"),
        F.sum(F.col("Quantity") * F.col("Unit_Price")).cast("decimal(38,6)").alias("total_value"),
    )


def item_master_totals_dedup(report: DataFrame) -> DataFrame:
    """As :func:`item_master_totals`, counting each (item, depositor) pair's stock once."""
    pairs = report.groupBy("ItemNo", "Customer").agg(
        F.first("Quantity").alias("Quantity"), F.first("Unit_Price").alias("Unit_Price")
    )
    items = report.agg(F.countDistinct("ItemNo").alias("total_items"))
    sums = pairs.agg(
        F.sum("Quantity").cast(SUM38).alias("total_quantity"),
        F.sum(F.col("Quantity") * F.col("Unit_Price")).cast("decimal(38,6)").alias("total_value"),
    )
    return one_row_join(items, sums)


# -------------------------------------------------------------- throughput ---

_T_MEASURES = ["Inward_Qty", "Outward_Qty", "Inward_Pallet", "Outward_Pallet"]


def throughput_daily(report: DataFrame) -> DataFrame:
    """Per posting day: the four summed measures."""
    return (
        report.groupBy(F.col("Posting_Date").alias("posting_date"))
        .agg(*[F.sum(m).cast("decimal(38,2)").alias(m.lower()) for m in _T_MEASURES])
        .orderBy("posting_date")
    )


def throughput_by_region(report: DataFrame) -> DataFrame:
    """Per region: summed inward and outward, ranked by their sum (a net flow) descending."""
    return (
        report.groupBy(F.col("Region").alias("region"))
        .agg(
            F.sum("Inward_Qty").cast("decimal(38,2)").alias("inward_qty"),
            F.sum("Outward_Qty").cast("decimal(38,2)").alias("outward_qty"),
        )
        .orderBy((F.col("inward_qty") + F.col("outward_qty")).desc_nulls_last(), F.col("region").asc_nulls_first())
    )


def throughput_totals(report: DataFrame) -> DataFrame:
    """Four summed measures, distinct depositors and distinct locations."""
    return report.agg(
        *[F.sum(m).cast("decimal(38,2)").alias(f"total_{m.lower()}") for m in _T_MEASURES],
        F.countDistinct("Customer_No").alias("active_customers"),
        F.countDistinct("Location_Code").alias("active_locations"),
    )


# ----------------------------------------------------------------- helpers ---


def one_row_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Put the columns of two single-row (or empty) results side by side."""
    k = "__one_row_key"
    return left.withColumn(k, F.lit(1)).join(right.withColumn(k, F.lit(1)), k, how).drop(k)


def numbered(df: DataFrame, order, limit: int, name: str = "row_no") -> DataFrame:
    """First ``limit`` rows in ``order`` with their position 1..n in column ``name``.

    The window runs over at most ``limit`` rows (a page), after a distributed top-k.
    """
    top = df.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), *[F.col(f"`{c}`") for c in df.columns])


def figures(pages: dict[str, DataFrame]) -> DataFrame:
    """One-row summaries, by page name, as one list: (page, figure, value), a figure per column."""
    rows = []
    for page, totals in pages.items():
        pairs = [F.struct(F.lit(c).alias("figure"), F.col(c).cast("decimal(38,6)").alias("value")) for c in totals.columns]
        rows.append(totals.select(F.lit(page).alias("page"), F.inline(F.array(*pairs))))
    return reduce(DataFrame.unionByName, rows)
