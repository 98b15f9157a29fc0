"""Loading the nightly extract: validation, quarantine, batch merges that survive restarts.

Ledger rows are validated per entry (its first delivered copy decides) and split
into a clean ledger and a quarantine with the reason. Nightly batches are merged
by entry number without rewriting the stored ledger:

    store/
      entries/run=<run>/      the entries that one merge run brought, one row per entry, valid or not
      _commits/<run>          the nights the run merged, with a digest of each night's rows

A run becomes visible only once its commit file exists, so one that stopped half-way
leaves nothing visible and is simply redone by the next. The ledger is the merge of
all committed runs by entry_no: values and first_extracted_at from the earliest
copy, last_extracted_at from the latest. An entry is judged by its earliest copy, and only
after the merge, so it makes no difference how the nights were grouped into runs. Once many
runs have come together, the next one folds them into one.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger.plans.refresh import _fs, read_text, write_text_atomic
from coldledger.sources.tables import LEDGER_ENTRIES, SCHEMAS, read_table

# Entry types the ERP posts; anything else (including case variants) is rejected.
ENTRY_TYPES = ["Purchase", "Sale", "Transfer", "Positive Adjmt.", "Negative Adjmt."]

BUSINESS_COLUMNS = [f.name for f in LEDGER_ENTRIES.fields if f.name not in ("entry_no", "extracted_at")]

CLEAN_COLUMNS = ["entry_no", *BUSINESS_COLUMNS]
STORED_COLUMNS = [*CLEAN_COLUMNS, "first_extracted_at", "last_extracted_at"]

# Merge runs that a stored ledger may hold before the next one folds them together.
MOST_RUNS = 30


def rejection_reason() -> Column:
    """First failing rule of a ledger row, or NULL for a valid row."""
    et = F.col("entry_type")
    return (
        F.when(F.col("posting_date").isNull(), F.lit("null_posting_date"))
        .when(F.col("quantity").isNull(), F.lit("null_quantity"))
        .when(F.col("quantity") == 0, F.lit("zero_quantity"))
        .when(et.isNull() | ~et.isin(ENTRY_TYPES), F.lit("unknown_entry_type"))
    )


def first_copies(ledger: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per entry (per ``keys`` + entry_no): the earliest copy's columns, its
    first and last extraction time, the number of copies and its rejection reason."""
    keys = keys or []
    agg = ledger.groupBy(*keys, "entry_no").agg(
        F.min_by(F.struct(*[F.col(c) for c in BUSINESS_COLUMNS]), F.col("extracted_at")).alias("_v"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
        F.count(F.lit(1)).cast("int").alias("copies"),
    )
    rows = agg.select(*keys, "entry_no", *[F.col(f"_v.{c}").alias(c) for c in BUSINESS_COLUMNS],
                      "first_extracted_at", "last_extracted_at", "copies")
    return rows.withColumn("reason", rejection_reason())


def quarantine_rows(classified: DataFrame, keys: list[str] | None = None) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        *(keys or []), "entry_no", "reason", "posting_date", "entry_type", "quantity", "copies"
    )


def read_ledger_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw ledger extract, failing if the file does not carry the declared schema."""
    return read_table(spark, base_dir, "ledger_entries", strict=True)


def ingest_ledger(spark: SparkSession, ledger: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate the whole extract and write ``out_dir/clean`` and ``out_dir/quarantine``.

    Both tables are overwritten, so a rerun on the same input gives the same tables.
    Returns them as read back from storage.
    """
    classified = first_copies(ledger).persist(StorageLevel.DISK_ONLY)
    try:
        clean = classified.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS, "first_extracted_at", "copies")
        clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
        quarantine_rows(classified).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{out_dir}/clean"), spark.read.parquet(f"{out_dir}/quarantine")


# ------------------------------------------------------------ batch merges ---


def _commits(spark: SparkSession, store: str) -> dict[str, dict]:
    """What each committed run merged (nights with the digests of their rows) and which runs it stands for."""
    fs, p = _fs(spark, f"{store}/_commits")
    if not fs.exists(p):
        return {}
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return {n: json.loads(read_text(spark, f"{store}/_commits/{n}")) for n in sorted(names) if not n.endswith(".tmp")}


def _nights(spark: SparkSession, store: str) -> set[tuple[dt.date, str]]:
    """Merged nights with the digests of their rows."""
    commits = _commits(spark, store).values()
    return {(dt.date.fromisoformat(day), digest) for commit in commits for day, digest in commit["nights"]}


def _live_runs(spark: SparkSession, store: str) -> list[str]:
    """Committed runs that no later one stands for."""
    commits = _commits(spark, store)
    replaced = {run for commit in commits.values() for run in commit["replaces"]}
    return [run for run in commits if run not in replaced]


def committed_batches(spark: SparkSession, store: str) -> list[dt.date]:
    """Nights of which ``store`` holds rows, ascending."""
    return sorted({day for day, _ in _nights(spark, store)})


def _pending(spark: SparkSession, store: str, extract: DataFrame, through_day=None) -> list[tuple[dt.date, str]]:
    days = extract.groupBy(F.to_date("extracted_at").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*LEDGER_ENTRIES.names).cast("decimal(38,0)")).alias("h"))
    days = days.where("d is not null")
    if through_day is not None:
        days = days.where(F.col("d") <= F.lit(through_day))
    # One row per delivery night: a bounded list, not data.
    present = sorted((r["d"], f"{r['n']}:{r['h']}") for r in days.collect())
    done = _nights(spark, store)
    return [night for night in present if night not in done]


def pending_batches(spark: SparkSession, store: str, extract: DataFrame, through_day=None) -> list[dt.date]:
    """Nights of ``extract`` (up to ``through_day``) with rows that no committed run has merged as they are now."""
    return [day for day, _ in _pending(spark, store, extract, through_day)]


def merge_batches(spark: SparkSession, store: str, extract: DataFrame, through_day=None, most_runs: int = MOST_RUNS) -> list[dt.date]:
    """Merge every pending night of ``extract`` into ``store``; returns the nights merged.

    A night whose rows differ from what was merged of it, as when it arrives in parts, is
    merged again; entries met twice are harmless. All pending nights are written by one run
    into a folder of its own, which counts once a commit file names it: a stopped run leaves
    nothing visible, and running again with nothing new changes nothing. A run that finds
    ``most_runs`` others writes their merged entries too and stands for them from then on, so
    reading never has more than that many to merge.
    """
    pending = _pending(spark, store, extract, through_day)
    if not pending:
        return []
    days = [day for day, _ in pending]
    live = _live_runs(spark, store)
    run = f"{len(_commits(spark, store)) + 1:010d}-{uuid.uuid4().hex[:8]}"
    rows = first_copies(extract.where(F.to_date("extracted_at").isin(days))).select(*STORED_COLUMNS)
    folded = live if len(live) >= most_runs else []
    if folded:
        rows = _merged(_stored(spark, store, folded).unionByName(rows))
    rows.write.parquet(f"{store}/entries/run={run}")
    commit = {"nights": [(day.isoformat(), digest) for day, digest in pending], "replaces": folded}
    write_text_atomic(spark, f"{store}/_commits/{run}", json.dumps(commit))
    return days


def _stored(spark: SparkSession, store: str, runs: list[str]) -> DataFrame:
    return spark.read.parquet(*[f"{store}/entries/run={run}" for run in runs]).select(*STORED_COLUMNS)


def _merged(entries: DataFrame) -> DataFrame:
    """One row per entry of what several runs brought: the earliest copy's values, the latest extraction."""
    agg = entries.groupBy("entry_no").agg(
        F.min_by(F.struct(*[F.col(c) for c in BUSINESS_COLUMNS]), F.col("first_extracted_at")).alias("_v"),
        F.min("first_extracted_at").alias("first_extracted_at"),
        F.max("last_extracted_at").alias("last_extracted_at"),
    )
    return agg.select("entry_no", *[F.col(f"_v.{c}").alias(c) for c in BUSINESS_COLUMNS],
                      "first_extracted_at", "last_extracted_at")


def _all_merged(spark: SparkSession, store: str) -> DataFrame:
    runs = _live_runs(spark, store)
    if not runs:
        schema = {f.name: f.dataType for f in LEDGER_ENTRIES.fields}
        return spark.createDataFrame([], ", ".join(
            f"{c} {(schema.get(c) or schema['extracted_at']).simpleString()}" for c in STORED_COLUMNS))
    stored = _stored(spark, store, runs)
    # One run holds each entry once, so there is nothing to merge.
    return stored if len(runs) == 1 else _merged(stored)


def merged_ledger(spark: SparkSession, store: str) -> DataFrame:
    """The stored clean ledger: one row per valid entry over all committed runs."""
    return _all_merged(spark, store).where(rejection_reason().isNull())


def merged_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The stored entries that fail validation, with the first rule they fail."""
    rejected = _all_merged(spark, store).withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
    return rejected.select("entry_no", "reason", "posting_date", "entry_type", "quantity")


# --------------------------------------------------------------- utilization ---


def ingest_utilization(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """Drop double-loaded rows (identical in every column) and write the feed by on_date."""
    cols = [f.name for f in SCHEMAS["daily_utilization"].fields]
    rows = feed.select(*cols).distinct()
    rows.hint("rebalance", "on_date").write.mode("overwrite").partitionBy("on_date").parquet(out_dir)
    df = spark.read.parquet(out_dir)
    return df.select(*cols)


# ---------------------------------------------------------------- dimensions ---

DIMENSIONS = ["stock_items", "depositors", "warehouse_sites", "unit_conversions", "sku_settings",
              "report_lists", "calendar_days"]

# Keys whose uniqueness the reports rely on: a violation fails the load.
REQUIRED_UNIQUE = {"unit_conversions", "sku_settings"}


class DimensionKeyError(ValueError):
    """A dimension the reports join on carries a key more than once."""


def load_dimensions(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Read each dimension with its declared schema, check keys, write clean tables.

    Returns the checks (table_name, check, violations, rows). Raises
    :class:`DimensionKeyError` when the unit or SKU table repeats a key; nothing
    is written then.
    """
    from coldledger.operators.checks import dimension_checks

    tables = {}
    for name in DIMENSIONS:
        tables[name] = read_table(spark, base_dir, name, strict=True)
    checks = dimension_checks(tables)
    # A dozen check rows, not data.
    rows = checks.collect()
    broken = [r for r in rows if r["table_name"] in REQUIRED_UNIQUE and r["check"] == "duplicate_key" and r["violations"]]
    if broken:
        raise DimensionKeyError("; ".join(f"{r['table_name']}: {r['violations']} duplicate keys" for r in broken))
    for name, df in tables.items():
        # Repeated list codes and calendar dates are reported, and stored once.
        df.distinct().write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return spark.createDataFrame(rows, checks.schema)
