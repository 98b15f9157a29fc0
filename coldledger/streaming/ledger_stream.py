"""Ledger extract as a stream: first-arrival dedup, live balances, live throughput.

Extract batches land as Parquet files in a folder; a Structured Streaming query
picks them up in arrival order and hands each micro-batch to :func:`_process`,
which writes three outputs keyed by the micro-batch (epoch) id:

    store/entries/epoch=<n>/band=<m>/  first arrivals of entries new in this epoch (with rejection reason)
    store/balance/epoch=<n>/      per (item, depositor, location, storage type) sums of those entries
    store/throughput/epoch=<n>/   per (day, location, storage type, depositor) sums by entry type

An entry counts once, at its first arrival: a micro-batch keeps each entry's
earliest copy and drops entries already stored by earlier epochs (a left anti join
against the stored entry numbers). Entries are stored by bands of their number, which
rises with time, so a batch only reads the bands it touches, not the whole history. Each epoch's
outputs are written with dynamic partition overwrite, so a micro-batch that is
replayed after a failure replaces its own partial output; together with the
stream checkpoint this gives exactly-once results. Readers sum the per-epoch
partitions (small, pre-aggregated) into the current tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger.operators import reports as R
from coldledger.operators.joins import broadcast_if_small
from coldledger.plans.ingest import BUSINESS_COLUMNS, rejection_reason
from coldledger.plans.params import ReportWindow
from coldledger.plans.refresh import matching_paths, path_exists
from coldledger.sources.tables import LEDGER_ENTRIES

BALANCE_KEYS = ["item_no", "customer_no", "location_code", "storage_type"]


# Entry numbers of one band of the stored entries: 2 to the power of this.
BAND_BITS = 20
# So many rows a batch may have for its entry numbers to be broadcast.
MOST_SENT = 1_000_000


def _write_epoch(df: DataFrame, path: str, *within: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch", *within).parquet(path))


def stored_numbers(spark: SparkSession, path: str, bands: list[int], epoch_id: int) -> DataFrame:
    """Entry numbers that earlier epochs stored in ``bands``; the files of other bands aren't even listed."""
    folders = matching_paths(spark, f"{path}/epoch=*/band={{{','.join(map(str, bands))}}}")
    if not folders:
        return spark.range(0).select(F.col("id").alias("entry_no"))
    stored = spark.read.option("basePath", path).parquet(*folders)
    return stored.where(F.col("epoch") < epoch_id).select("entry_no")


def unseen(batch: DataFrame, stored: DataFrame, few: bool = True) -> DataFrame:
    """Rows of ``batch`` whose entry_no isn't among the ``stored`` ones.

    The numbers of a batch of ``few`` rows go to the stored ones, which are many and stay where they
    are; the few found there then leave the batch. Those of a large batch would fill the memory of
    Spark's driver on their way, so both sides are sorted by number instead.
    """
    if not few:
        return batch.join(stored.hint("merge"), "entry_no", "left_anti")
    repeats = stored.join(broadcast_if_small(batch.select("entry_no")), "entry_no", "left_semi").distinct()
    return batch.join(repeats, "entry_no", "left_anti")


def _process(spark: SparkSession, store: str, batch: DataFrame, epoch_id: int) -> None:
    firsts = batch.groupBy("entry_no").agg(
        F.min_by(F.struct(*[F.col(c) for c in BUSINESS_COLUMNS]), F.col("extracted_at")).alias("_v"),
        F.min("extracted_at").alias("extracted_at"),
    ).select("entry_no", *[F.col(f"_v.{c}").alias(c) for c in BUSINESS_COLUMNS], "extracted_at")
    band = F.shiftright("entry_no", BAND_BITS).alias("band")
    firsts = firsts.select("*", band)
    entries_path = f"{store}/entries"
    if path_exists(spark, entries_path):
        bands = {r["band"]: r["count"] for r in batch.groupBy(band).count().collect()}  # a row per million entry numbers
        stored = stored_numbers(spark, entries_path, list(bands), epoch_id)
        firsts = unseen(firsts, stored, sum(bands.values()) <= MOST_SENT)
    new = firsts.withColumn("reason", rejection_reason()).withColumn("epoch", F.lit(epoch_id))
    # Dealt by band: if each task held rows of every band, there would be tasks times bands files to keep track of.
    _write_epoch(new.hint("rebalance", "band"), entries_path, "band")

    own = f"{entries_path}/epoch={epoch_id}"
    if not path_exists(spark, own):  # nothing but repeats
        return
    stored = spark.read.parquet(own)
    q = F.col("quantity")
    balance = stored.groupBy(*BALANCE_KEYS).agg(
        F.sum(q).alias("balance"),
        F.sum(F.when(q > 0, q).otherwise(F.lit(0))).alias("inward"),
        F.sum(F.when(q < 0, -q).otherwise(F.lit(0))).alias("outward"),
        F.count(F.lit(1)).alias("entries"),
        F.max("posting_date").alias("last_posting_date"),
    ).withColumn("epoch", F.lit(epoch_id))
    _write_epoch(balance, f"{store}/balance")
    _write_epoch(R.throughput_sums(stored).withColumn("epoch", F.lit(epoch_id)), f"{store}/throughput")


def run_ledger_stream(
    spark: SparkSession,
    landing_dir: str,
    store: str,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int = 100,
    until_caught_up: bool = True,
):
    """Start (or resume) the ledger stream over ``landing_dir``.

    With ``until_caught_up`` the query processes everything that has landed and
    stops (``availableNow``); otherwise it keeps running and the caller owns the
    returned query handle.
    """
    stream = (
        spark.readStream.schema(LEDGER_ENTRIES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(lambda df, epoch: _process(spark, store, df, epoch)).option(
        "checkpointLocation", checkpoint_dir or f"{store}/_checkpoint"
    )
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def stream_ledger(spark: SparkSession, store: str) -> DataFrame:
    """Valid entries, each at its first arrival (ledger_ingest rules)."""
    cols = ["entry_no", *BUSINESS_COLUMNS, "extracted_at"]
    return spark.read.parquet(f"{store}/entries").where(F.col("reason").isNull()).select(*cols)


def stream_balance(spark: SparkSession, store: str) -> DataFrame:
    """Current stock balance per (item, depositor, location, storage type) over all arrivals."""
    parts = spark.read.parquet(f"{store}/balance")
    return parts.groupBy(*BALANCE_KEYS).agg(
        F.sum("balance").cast("decimal(38,4)").alias("balance"),
        F.sum("inward").cast("decimal(38,4)").alias("inward"),
        F.sum("outward").cast("decimal(38,4)").alias("outward"),
        F.sum("entries").cast("bigint").alias("entries"),
        F.max("last_posting_date").alias("last_posting_date"),
    )


def stream_throughput(spark: SparkSession, store: str, window: ReportWindow, sites: DataFrame, depositors: DataFrame) -> DataFrame:
    """The throughput report for ``window`` from the per-epoch sums."""
    parts = spark.read.parquet(f"{store}/throughput").where(
        F.col("Posting_Date").between(F.lit(window.date_from), F.lit(window.date_to))
    )
    keys = ["Posting_Date", "Location_Code", "StorageType", "Customer_No"]
    sums = parts.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in R.THROUGHPUT_MEASURES])
    return R.finish_throughput(sums, sites, depositors)
