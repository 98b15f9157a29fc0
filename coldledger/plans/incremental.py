"""Nightly refresh that rewrites only the report dates which new and late entries changed.

Every run keeps digests: of the ledger entries and space use that each report rests on, by day, and
of the report's own rows, by date. Comparing the former with those of the run before tells which
dates can differ; only these are built again. Comparing the latter tells which of them do differ;
the published report then takes those from this run and all others from where they are. A moved
balance changes all later days, so a billing report is built again from the first changed day on.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger.operators import ledger as L
from coldledger.plans import refresh as R
from coldledger.plans.params import BILLING_CUSTOMERS, BILLING_GU_CUSTOMERS, ReportWindow
from coldledger.plans.registry import REPORTS
from coldledger.sources.tables import Extract

# The lookup tables whose values each dated report shows, or that decide which entries it holds.
LOOKUPS = {
    "billing": ("stock_items", "depositors", "unit_conversions"),
    "billing2": ("stock_items", "depositors", "unit_conversions"),
    "throughput": ("depositors", "warehouse_sites"),
    "utilization": ("depositors", "warehouse_sites"),
}
# Reports in which a movement changes all later days as well.
CARRIED_ON = {"billing": BILLING_CUSTOMERS, "billing2": BILLING_GU_CUSTOMERS}

# How a run's digests are made: those made in another way are not compared but made again.
STATE_FORM = 2

Days = dict[str, str]


def _row_digest(columns: list[str], seed: int) -> Column:
    """Adds up to the same number for the same rows in any order; nulls count by their place."""
    cols = [F.col(f"`{c}`") for c in columns]
    return F.sum(F.xxhash64(F.lit(seed), *cols, *[c.isNull() for c in cols]).cast("decimal(38,0)"))


def digests(rows: DataFrame, day: Column | None = None) -> dict[str, tuple[int, str]]:
    """Number and digest of the rows of each day, or of all rows under ''.

    Brings one row per day to Spark's driver, never the rows themselves.
    """
    key = F.lit("") if day is None else F.coalesce(day.cast("string"), F.lit("none"))
    columns = rows.columns
    return _by_day(rows.groupBy(key.alias("_day")).agg(*_counted(columns)))


def _counted(columns: list[str]) -> list[Column]:
    return [F.count(F.lit(1)).alias("_rows"), _row_digest(columns, 1).alias("_a"), _row_digest(columns, 2).alias("_b")]


def _by_day(found: DataFrame) -> dict[str, tuple[int, str]]:
    return {r["_day"]: (r["_rows"], f"{r['_rows']}:{r['_a']:f}:{r['_b']:f}") for r in found.collect()}


def stretch_digests(stretches: DataFrame) -> dict[str, tuple[int, str]]:
    """As :func:`digests` by date, for a billing report whose rows list their days in ``Dates``.

    A row counts alike on each of its days, however they are spread over rows. It is added to the
    others with the same days first, so no row a day is made.
    """
    sums = ["_rows", "_a", "_b"]
    sets = stretches.groupBy("Dates").agg(*_counted([c for c in stretches.columns if c != "Dates"]))
    days = sets.select(F.explode("Dates").alias("_date"), *sums).withColumn("_day", F.col("_date").cast("string"))
    return _by_day(days.groupBy("_day").agg(*[F.sum(c).alias(c) for c in sums]))


def _source_digests(x: Extract, clean: DataFrame, window: ReportWindow) -> dict[str, Days]:
    """Digests by day of what each dated report is made from, and of the lookup tables as wholes."""
    sources = {}
    for name, list_name in CARRIED_ON.items():
        entries = L.qualifying_entries(clean, x.items, x.lists, list_name, window.date_to, deduplicated=True)
        sources[name] = digests(L.on_billing_days(entries, window), F.col("TxnDay"))
    moved = clean.select("posting_date", "location_code", "customer_no", "item_no", "entry_type", "storage_type", "quantity",
                         "quantity_in_pallets")
    sources["throughput"] = digests(moved, F.to_date("posting_date"))
    sources["utilization"] = digests(x.utilization, F.col("on_date"))
    for table in sorted({t for tables in LOOKUPS.values() for t in tables}):
        sources[table] = digests(x.table(table))
    return {name: {day: digest for day, (_, digest) in days.items()} for name, days in sources.items()}


def _differing(now: Days, before: Days) -> set[str]:
    return {day for day in now.keys() | before.keys() if now.get(day) != before.get(day)}


def _days_to_build(name: str, window: ReportWindow, sources: dict[str, Days], before: dict) -> list[str]:
    """Dates of the window whose rows may differ from those published before, ascending."""
    days = [(window.date_from + dt.timedelta(k)).isoformat() for k in range(window.days)]
    if not before or any(sources[t] != before["sources"].get(t) for t in LOOKUPS[name]):
        return days
    changed = _differing(sources[name], before["sources"][name])
    new = {d for d in days if not before["window"][0] <= d <= before["window"][1]}
    if name not in CARRIED_ON:
        return [d for d in days if d in changed or d in new]
    if before["billing_days"] != _billing_days(window):
        return days
    first = min(changed | new, default="none")
    return [d for d in days if d >= first]


def _billing_days(window: ReportWindow) -> list[str] | None:
    return None if window.billing_days is None else [d.isoformat() for d in window.billing_days]


def _part(window: ReportWindow, days: list[str]) -> ReportWindow:
    """The window that holds ``days``, begun early enough for what moved since the billing day before."""
    start, end = dt.date.fromisoformat(days[0]), dt.date.fromisoformat(days[-1])
    if window.billing_days is not None:
        earlier = [d for d in window.billing_days if d < start]
        start = earlier[-1] + dt.timedelta(1) if earlier else window.date_from
    return ReportWindow(start, end, window.billing_days)


def _state_path(store: str, run_id: str) -> str:
    return f"{store}/states/{run_id}.json"


def _published_state(spark: SparkSession, store: str) -> tuple[dict, dict]:
    """Digests of the run that wrote what is published, and of the published rows by report and date.

    A full refresh leaves no digests: its reports are then read once, and all dates built again.
    """
    pointer = R.read_pointer(spark, store)
    if pointer is None:
        return {}, {}
    kept = R.read_text(spark, _state_path(store, pointer["run"]))
    state = json.loads(kept) if kept else {}
    if state.get("form") == STATE_FORM:
        return state, {name: {d: tuple(v) for d, v in days.items()} for name, days in state["reports"].items()}
    return {}, {name: _report_digests(spark, store, name, held) for name, held in pointer["reports"].items()}


def _report_digests(spark: SparkSession, store: str, name: str, held: str | dict[str, list[str]]) -> dict[str, tuple[int, str]]:
    if name in CARRIED_ON:
        return stretch_digests(R.read_stretches(spark, store, name, held))
    date_col = REPORTS[name].date_col
    return digests(R._written(spark, store, name, held), date_col and F.col(date_col))


def _holders(published: str | dict[str, list[str]] | None, days) -> dict[str, str]:
    """The run that holds each date published before."""
    if published is None:
        return {}
    if isinstance(published, str):
        return dict.fromkeys(days, published)
    return {day: run for run, held in published.items() for day in held}


def incremental_refresh(
    spark: SparkSession, base_dir: str, store: str, window: ReportWindow, ran_at: dt.datetime | None = None
) -> DataFrame:
    """Publish what a full rebuild for ``window`` would give, rewriting only the dates that differ.

    Returns (report, report_date, rows, change) for each date found before or now: 'added',
    'removed', 'changed' or 'unchanged'. The item master has no dates and forms one row. All five
    reports become visible at once; a run that fails logs that and leaves the published ones.
    """
    run_id = R.new_run_id()
    try:
        outcome, files, counts = _refresh(spark, base_dir, store, window, run_id)
        R.point_to(spark, store, run_id, files)
    except Exception as exc:
        R.append_log(spark, f"{store}/log", ran_at or R._utcnow(), "failed", None, str(exc))
        raise
    R.append_log(spark, f"{store}/log", ran_at or R._utcnow(), "success", counts)
    rows = [(name, dt.date.fromisoformat(day) if day else None, n, change) for name, day, n, change in outcome]
    return spark.createDataFrame(rows, "report string, report_date date, rows bigint, change string")


def _refresh(spark: SparkSession, base_dir: str, store: str, window: ReportWindow, run_id: str) -> tuple[list, dict, dict]:
    x = Extract(spark, base_dir)
    clean = R.clean_ledger_table(spark, x.ledger, f"{store}/work/{run_id}/clean_ledger")
    pointer = R.read_pointer(spark, store) or {"reports": {}}
    before, old = _published_state(spark, store)
    sources = _source_digests(x, clean, window)
    span = [window.date_from.isoformat(), window.date_to.isoformat()]
    outcome, files, state = [], {}, {}
    for name, spec in REPORTS.items():
        had = old.get(name, {})
        if spec.date_col:
            days = _days_to_build(name, window, sources, before)
            now = {d: v for d, v in had.items() if span[0] <= d <= span[1] and d not in set(days)}
        else:
            days, now = [""], {}
        if days:
            part = _part(window, days) if spec.date_col else window
            rows = R.build_reports(spark, x, part, clean, names=[name], stretches=True)[name]
            if spec.date_col:
                rows = R.on_days(rows, name, days)
            R.write_snapshot(store, {name: rows}, run_id)
            now |= _report_digests(spark, store, name, run_id)
        if not spec.date_col:
            now.setdefault("", (0, "0"))
        holder = _holders(pointer["reports"].get(name), had)
        for day in sorted(had.keys() | now.keys()):
            change = "removed" if day not in now else "added" if day not in had else "unchanged" if had[day] == now[day] else "changed"
            outcome.append((name, day, now.get(day, (0,))[0], change))
            if change in ("added", "changed"):
                holder[day] = run_id
        state[name] = now
        if spec.date_col:
            runs: dict[str, list[str]] = {}
            for day in sorted(now):
                runs.setdefault(holder[day], []).append(day)
            files[name] = runs
        else:
            files[name] = holder[""]
    kept = {"form": STATE_FORM, "window": span, "billing_days": _billing_days(window), "sources": sources, "reports": state}
    R.write_text_atomic(spark, _state_path(store, run_id), json.dumps(kept))
    return outcome, files, {name: sum(n for n, _ in days.values()) for name, days in state.items()}
