"""Nightly refresh: rebuild the five reports, publish them together, log the run.

Published layout under a *store* folder (on storage every executor can reach)::

    store/
      snapshots/<run-id>/<report>/   Parquet, dated reports partitioned by date
      snapshots/<run-id>/<report>.stretches/  a billing report with the days of equal figures in one row
      summaries/<run-id>/<report>.days/     sums and sketches by day of the billing reports
      summaries/<run-id>/<report>.choices/  what filter lists offer: depositors, places, units by date
      pointers/<stamp>-<run-id>      one per publish; the largest name is current. Names the run that
                                     wrote each report, or of a dated report the dates of each run
      log/                           refresh log, one Parquet file per appended run

A run writes all five reports into a fresh snapshot folder and only then adds a
pointer (written under a temporary name, then renamed). Readers resolve the latest
pointer once and read that snapshot, so they see all five old reports or all five
new ones, never a mix; a failed run adds no pointer. Nothing is overwritten or
deleted: old snapshots and pointers are left for the operator's retention policy.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldledger.operators import ledger as L
from coldledger.operators import reports as R
from coldledger.operators.joins import input_bytes
from coldledger.operators.summaries import day_figures, day_figures_of_stretches, on_each_day
from coldledger.plans.params import ReportWindow
from coldledger.plans.registry import REFRESH_LOG, REPORT_NAMES, REPORTS, conform
from coldledger.sources.tables import Extract

# Reports made from tables of at most this size are written with all rows of a date in one task.
DEALT_BY_DATE_BYTES = 1 << 30


# Reports with figures by day beside them.
BILLING_REPORTS = ("billing", "billing2")
# Columns of each report that filter lists are made from.
CHOICES = {
    "billing": ["Customer No", "Customer Name", "Location Code"],
    "utilization": ["Primary_Customer_No", "Customer_Name", "Code"],
    "item_master": ["LocationCode"],
    "throughput": ["Customer_No", "Customer_name", "Location_Code"],
    "billing2": ["Customer No", "Customer Name", "Location Code", "Base UOM"],
}
# So many entry numbers are broadcast at most (8 bytes each).
MOST_REPEATED = 4_000_000


def _utcnow() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


LOG_COUNT_COLUMNS = {
    "billing": "billing_rows",
    "utilization": "utilization_rows",
    "item_master": "item_master_rows",
    "throughput": "throughput_rows",
    "billing2": "billing2_rows",
}


# ------------------------------------------------------------------- files ---


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create the small file ``path`` holding ``text``: write a temporary file, then rename.

    Fails if ``path`` exists; readers never see a half-written file.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    tmp = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:8]}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return None if line is None else line.strip()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that the glob ``pattern`` names, none if there are none."""
    fs, p = _fs(spark, pattern)
    return [str(found.getPath()) for found in fs.globStatus(p) or []]


# --------------------------------------------------------------- snapshots ---


def snapshot_dir(store: str, run_id: str) -> str:
    return f"{store}/snapshots/{run_id}"


def read_pointer(spark: SparkSession, store: str, run_id: str | None = None) -> dict | None:
    """The latest pointer, or that of ``run_id``: the run, and for each report the run that wrote it."""
    fs, p = _fs(spark, f"{store}/pointers")
    if not fs.exists(p):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(p))
    names = [n for n in names if not n.endswith(".tmp") and (run_id is None or n.endswith(f"-{run_id}"))]
    return json.loads(read_text(spark, f"{store}/pointers/{names[-1]}")) if names else None


def current_snapshot(spark: SparkSession, store: str) -> str | None:
    """Run-id of the published snapshot, or None before the first publish."""
    pointer = read_pointer(spark, store)
    return pointer and pointer["run"]


def write_report(df: DataFrame, path: str, name: str) -> None:
    """Write one report; dated reports are partitioned by their date column."""
    spec = REPORTS[name]
    rows = conform(df, spec.schema)
    if spec.date_col:
        # Rows of one date go to few tasks, so each date folder gets a few files instead of one per
        # task. A large date is split by adaptive execution; that would give a small report to one
        # task, which then writes all folders, so small ones are dealt by date instead.
        if input_bytes(rows) <= DEALT_BY_DATE_BYTES:
            width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            rows = rows.repartition(width, spec.date_col)
        else:
            rows = rows.hint("rebalance", spec.date_col)
        rows.write.mode("overwrite").partitionBy(spec.date_col).parquet(path)
    else:
        rows.write.mode("overwrite").parquet(path)


def read_published(spark: SparkSession, store: str, name: str, run_id: str | None = None) -> DataFrame:
    """A published report in declared column order (partition columns restored)."""
    pointer = read_pointer(spark, store, run_id)
    if pointer is None or name not in pointer["reports"]:
        raise FileNotFoundError(f"{name} is not published in {store}")
    return _written(spark, store, name, pointer["reports"][name])


def _written(spark: SparkSession, store: str, name: str, run_id: str | dict[str, list[str]]) -> DataFrame:
    """What one run wrote of a report, or the dates named for each of several runs."""
    spec = REPORTS[name]
    if isinstance(run_id, str):
        return _a_row_a_day(_as_stored(spark, store, name, run_id), name)
    parts = [_a_row_a_day(on_days(_as_stored(spark, store, name, run), name, days), name) for run, days in run_id.items()]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], spec.schema)


def _a_row_a_day(rows: DataFrame, name: str) -> DataFrame:
    return conform(rows.withColumn("Date", F.explode("Dates")), REPORTS[name].schema) if "Dates" in rows.columns else rows


def _as_stored(spark: SparkSession, store: str, name: str, run_id: str) -> DataFrame:
    """What one run wrote of a report, in the form it wrote: a row for each day, or with ``Dates``."""
    # With its schema given, a dated report without rows, hence without files, can be read too.
    path, schema = f"{snapshot_dir(store, run_id)}/{name}", REPORTS[name].schema
    if name in BILLING_REPORTS and path_exists(spark, f"{path}.stretches"):
        path, schema = f"{path}.stretches", stretched_schema(name)
    return conform(spark.read.schema(schema).parquet(path), schema)


def stretched_schema(name: str) -> T.StructType:
    """The columns of a billing report with ``Dates`` in place of the date."""
    fields = [f for f in REPORTS[name].schema.fields if f.name != REPORTS[name].date_col]
    return T.StructType([T.StructField("Dates", T.ArrayType(T.DateType())), *fields])


def on_days(rows: DataFrame, name: str, days: list[str]) -> DataFrame:
    """The part of a dated report, in either form, that lies on ``days``."""
    if "Dates" not in rows.columns:
        return rows.where(F.col(REPORTS[name].date_col).isin([dt.date.fromisoformat(d) for d in days]))
    held = F.filter("Dates", lambda d: d.isin([dt.date.fromisoformat(day) for day in days]))
    return rows.withColumn("Dates", held).where(F.size("Dates") > 0)


def read_stretches(spark: SparkSession, store: str, name: str, run_id: str | dict[str, list[str]] | None = None) -> DataFrame:
    """A billing report as published, or as written by a run (by several, for the dates named), with ``Dates`` for the date."""
    if run_id is None:
        run_id = read_pointer(spark, store)["reports"][name]
    runs = {run_id: None} if isinstance(run_id, str) else run_id
    schema, parts = stretched_schema(name), []
    for run, days in runs.items():
        rows = _as_stored(spark, store, name, run)
        rows = rows if days is None else on_days(rows, name, days)
        parts.append(rows if "Dates" in rows.columns else conform(rows.withColumn("Dates", F.array("Date")), schema))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def new_run_id() -> str:
    return _utcnow().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def write_snapshot(store: str, reports: dict[str, DataFrame], run_id: str) -> None:
    """Write reports where no reader sees them yet."""
    for name, df in reports.items():
        path = f"{snapshot_dir(store, run_id)}/{name}"
        if "Dates" in df.columns:
            conform(df, stretched_schema(name)).write.mode("overwrite").parquet(f"{path}.stretches")
            written = _as_stored(df.sparkSession, store, name, run_id)
            on_each_day(written, *CHOICES[name]).write.mode("overwrite").parquet(_summary_path(store, run_id, name, "choices"))
            day_figures_of_stretches(written).write.mode("overwrite").parquet(_summary_path(store, run_id, name, "days"))
            continue
        write_report(df, path, name)
        written = df.sparkSession.read.schema(REPORTS[name].schema).parquet(path)
        # Neither table is squeezed into one file: a single task would have to read all that leads up to it.
        choices(written, name).write.mode("overwrite").parquet(_summary_path(store, run_id, name, "choices"))
        if name in BILLING_REPORTS:
            day_figures(written).write.mode("overwrite").parquet(_summary_path(store, run_id, name, "days"))


def _summary_path(store: str, run_id: str, name: str, kind: str) -> str:
    return f"{store}/summaries/{run_id}/{name}.{kind}"


def choices(report: DataFrame, name: str) -> DataFrame:
    """The columns of a report that filter lists are made from, each combination once a date."""
    date_col = REPORTS[name].date_col
    return report.select(*([date_col] if date_col else []), *[F.col(f"`{c}`") for c in CHOICES[name]]).distinct()


def _summary(spark: SparkSession, store: str, name: str, kind: str, empty: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A small table that was written along with a published report, for the dates that are published."""
    pointer = read_pointer(spark, store)
    if pointer is None or name not in pointer["reports"]:
        raise FileNotFoundError(f"{name} is not published in {store}")
    held, day = pointer["reports"][name], F.col(REPORTS[name].date_col or "none").cast("string")
    runs = {held: None} if isinstance(held, str) else held
    parts = [spark.read.parquet(_summary_path(store, run, name, kind)) for run in runs]
    parts = [part if days is None else part.where(day.isin(days)) for part, days in zip(parts, runs.values(), strict=True)]
    return reduce(DataFrame.union, parts) if parts else empty(spark.createDataFrame([], REPORTS[name].schema))


def published_days(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Figures by day of a published billing report, a row a day, to be summed up over any range."""
    return _summary(spark, store, name, "days", day_figures)


def published_choices(spark: SparkSession, store: str, name: str) -> DataFrame:
    """What a published report offers filter lists, without reading the report."""
    return _summary(spark, store, name, "choices", lambda report: choices(report, name))


def point_to(spark: SparkSession, store: str, run_id: str, reports: dict[str, str | dict[str, list[str]]]) -> None:
    """Let readers see ``reports``: for each, the run whose files hold it, or the dates that each run holds."""
    stamp = _utcnow().strftime("%Y%m%dT%H%M%S%f")
    write_text_atomic(spark, f"{store}/pointers/{stamp}-{run_id}", json.dumps({"run": run_id, "reports": reports}))


def publish(spark: SparkSession, store: str, reports: dict[str, DataFrame], run_id: str | None = None) -> str:
    """Write every report into a new snapshot, then point readers at it. Returns the run-id."""
    run_id = run_id or new_run_id()
    write_snapshot(store, reports, run_id)
    point_to(spark, store, run_id, dict.fromkeys(reports, run_id))
    return run_id


def replace_report(spark: SparkSession, store: str, name: str, df: DataFrame) -> str:
    """Replace one published report atomically.

    Only this report is written; the new pointer names the files of the others where they are.
    """
    run_id, current = new_run_id(), read_pointer(spark, store)
    write_snapshot(store, {name: df}, run_id)
    point_to(spark, store, run_id, {**(current["reports"] if current else {}), name: run_id})
    return run_id


# --------------------------------------------------------------------- log ---


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The refresh log in its declared layout.

    Files written before a column existed are merged by name; the missing column
    reads as NULL in their rows.
    """
    df = spark.read.option("mergeSchema", "true").parquet(path)
    return conform(df, REFRESH_LOG)


def append_log(
    spark: SparkSession,
    log_path: str,
    ran_at: dt.datetime,
    status: str,
    counts: dict[str, int | None] | None = None,
    error: str | None = None,
) -> int:
    """Append one run record with id = largest id + 1 (1 for an empty log); returns the id.

    Earlier files are never rewritten: the record is one new file in the log folder.
    """
    counts = counts or {}
    next_id = 1
    if path_exists(spark, log_path):
        top = read_log(spark, log_path).agg(F.max("id")).first()[0]
        next_id = 1 if top is None else int(top) + 1
    row = (next_id, ran_at, status, *[counts.get(r) for r in REPORT_NAMES], error)
    spark.createDataFrame([row], REFRESH_LOG).coalesce(1).write.mode("append").parquet(log_path)
    return next_id


# ------------------------------------------------------------------ nightly ---


def build_reports(spark: SparkSession, extract: Extract, window: ReportWindow, clean_ledger: DataFrame | None = None,
                  item_master_label: str = R.DEFAULT_ITEM_MASTER_LABEL, names=REPORT_NAMES,
                  stretches: bool = False) -> dict[str, DataFrame]:
    """The reports ``names`` for ``window``. With ``clean_ledger`` (each entry once) no report
    deduplicates the ledger again. With ``stretches`` the billing reports list days of equal figures in one row."""
    x = extract
    dd = clean_ledger is not None
    ledger = clean_ledger if dd else x.ledger
    builders = {
        "billing": lambda: R.billing_report(ledger, x.items, x.depositors, x.units, x.lists, window, deduplicated=dd,
                                            stretches=stretches),
        "utilization": lambda: R.utilization_report(x.utilization, x.depositors, x.sites, window),
        "item_master": lambda: R.item_master_report(x.skus, ledger, x.items, x.depositors, x.sites, x.units, x.lists,
                                                    label=item_master_label, deduplicated=dd),
        "throughput": lambda: R.throughput_report(ledger, x.sites, x.depositors, window, deduplicated=dd),
        "billing2": lambda: R.billing_gu_report(ledger, x.items, x.depositors, x.units, x.lists, window, deduplicated=dd,
                                                stretches=stretches),
    }
    return {name: builders[name]() for name in names}


def clean_ledger_table(spark: SparkSession, ledger: DataFrame, path: str, most_repeated: int = MOST_REPEATED) -> DataFrame:
    """Write the ledger with each entry once (business columns only) and read it back.

    All five reports then read this table, so repeats are removed once. A first pass over the entry
    numbers alone finds those that occur more than once. If these are few enough to broadcast, the
    others are written without a shuffle; if not, all entries are grouped.
    """
    numbers = ledger.groupBy("entry_no").count().where("count > 1").select("entry_no")
    numbers.write.mode("overwrite").parquet(f"{path}.repeated")
    repeated = spark.read.schema(numbers.schema).parquet(f"{path}.repeated")
    if repeated.count() <= most_repeated:
        rows = L.unique_by_repeats(ledger, ledger.columns, repeated)
    else:
        rows = L.unique_entries(ledger, ledger.columns)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def nightly_refresh(
    spark: SparkSession,
    base_dir: str,
    store: str,
    window: ReportWindow,
    ran_at: dt.datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild and publish all five reports, then log the run.

    All reports are written and counted before any reader sees them. Returns (report, rows)
    of the published snapshot. On failure the whole error is logged with status 'failed' and
    NULL counts, the previous snapshot stays published, and the exception is raised again.
    """
    run_id = run_id or new_run_id()
    try:
        x = Extract(spark, base_dir)
        clean = clean_ledger_table(spark, x.ledger, f"{store}/work/{run_id}/clean_ledger")
        reports = build_reports(spark, x, window, clean, stretches=True)
        write_snapshot(store, reports, run_id)
        counts_df = written_counts(spark, store, run_id)
        counts = {r["report"]: int(r["rows"]) for r in counts_df.collect()}
        point_to(spark, store, run_id, dict.fromkeys(reports, run_id))
    except Exception as exc:
        append_log(spark, f"{store}/log", ran_at or _utcnow(), "failed", None, str(exc))
        raise
    append_log(spark, f"{store}/log", ran_at or _utcnow(), "success", counts)
    return counts_df


def written_counts(spark: SparkSession, store: str, run_id: str) -> DataFrame:
    """(report, rows) of the reports that one run wrote."""
    out = None
    for name in REPORT_NAMES:
        rows = _as_stored(spark, store, name, run_id)
        n = F.coalesce(F.sum(F.size("Dates")), F.lit(0)) if "Dates" in rows.columns else F.count(F.lit(1))
        c = rows.agg(n.cast("bigint").alias("rows")).select(F.lit(name).alias("report"), "rows")
        out = c if out is None else out.unionByName(c)
    return out
