"""Copying the source system's tables into an extract folder that all jobs can read.

Each run writes into a folder of its own; readers are pointed to it once every table is there,
so a run that fails leaves the previous extract in place.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger.plans.refresh import current_snapshot, new_run_id, point_to, snapshot_dir
from coldledger.sources.tables import Source, table_path

SOURCE_TABLES = ("ledger_entries", "stock_items", "depositors", "warehouse_sites", "unit_conversions", "sku_settings",
                 "daily_utilization", "calendar_days")
# The one table that grows without end; its rows carry the time of their extraction.
GROWING_TABLE = "ledger_entries"
# Kept beside the source system's tables; the reports can't run without them.
LISTS = "report_lists"


def copy_tables(
    spark: SparkSession, source: Source, store: str, tables=(*SOURCE_TABLES, LISTS), overlap_days: int | None = None
) -> str:
    """Copy ``tables`` unchanged from a folder or a reader; returns the folder of the new extract.

    With ``overlap_days`` the source is asked only for ledger rows extracted since that many days
    before the newest row of the last extract, which supplies the older ones. The overlap must
    reach back as far as the source may still add or change rows.
    """
    run_id, last = new_run_id(), current_snapshot(spark, store)
    folder = snapshot_dir(store, run_id)
    for name in tables:
        rows = source(name) if callable(source) else spark.read.parquet(table_path(source, name))
        if name == GROWING_TABLE and overlap_days is not None and last is not None:
            rows = _with_older_rows(rows, spark.read.parquet(table_path(snapshot_dir(store, last), name)), overlap_days)
        rows.write.parquet(table_path(folder, name))
    point_to(spark, store, run_id, dict.fromkeys(tables, run_id))
    return folder


def _with_older_rows(source: DataFrame, copied: DataFrame, overlap_days: int) -> DataFrame:
    newest = copied.agg(F.max("extracted_at")).first()[0]
    if newest is None:
        return source
    since = F.col("extracted_at") >= F.lit(newest - dt.timedelta(days=overlap_days))
    return copied.where(~since).unionByName(source.where(since))


def current_extract(spark: SparkSession, store: str) -> str:
    """Folder of the last complete extract."""
    run_id = current_snapshot(spark, store)
    if run_id is None:
        raise FileNotFoundError(f"no extract in {store}")
    return snapshot_dir(store, run_id)


def table_counts(spark: SparkSession, folder: str, tables=SOURCE_TABLES) -> DataFrame:
    """(table_name, rows, distinct_rows) of an extract; rows equal in every column, NULLs included, count once."""

    def counts(name: str) -> DataFrame:
        rows = spark.read.parquet(table_path(folder, name))
        alike = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
        return alike.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(name).alias("table_name"), "rows", "distinct_rows")

    return reduce(DataFrame.unionByName, map(counts, tables))
