"""Runnable jobs: each takes a Spark session and the folder of one extract delivery.

These are the entry points a scheduler or notebook calls. Every job reads the
extract tables from ``base_dir`` (a folder, or a reader such as ``jdbc_reader`` gives)
with their declared schemas and returns a DataFrame. Jobs that publish, load or export
write at once; all others are lazy. Summaries, lookups and pages read published reports
if given their ``store``. Dated jobs default to the rolling window that
ends on :data:`coldledger.plans.params.DEFAULT_AS_OF`; pass ``as_of`` or an explicit
``date_from``/``date_to`` for another run date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger.operators import audits as U
from coldledger.operators import checks as C
from coldledger.operators import forecast
from coldledger.operators import ledger as L
from coldledger.operators import lookups as M
from coldledger.operators import reports as R
from coldledger.operators import statements as S
from coldledger.operators import summaries as A
from coldledger.operators.export import export_report
from coldledger.operators.joins import broadcast_if_small, list_codes
from coldledger.operators.units import duplicate_check, factor_columns, per_unit
from coldledger.operators.units import uom_pivot as _uom_pivot
from coldledger.plans import extract as copying
from coldledger.plans import freshness, incremental
from coldledger.plans import refresh as publishing
from coldledger.plans.ingest import (
    ingest_ledger,
    ingest_utilization,
    load_dimensions,
    merge_batches,
    merged_ledger,
    read_ledger_extract,
)
from coldledger.plans.params import (
    BILLING_CUSTOMERS,
    BILLING_GU_CUSTOMERS,
    DEFAULT_AS_OF,
    DEFAULT_NOW,
    DEFAULT_WINDOW,
    ReportWindow,
    as_date,
    rolling_window,
)
from coldledger.plans.registry import REPORTS, Filters, apply_filters, order_columns, resolve_limit
from coldledger.session import new_work_dir
from coldledger.sources.tables import Extract


def window_of(as_of=None, date_from=None, date_to=None) -> ReportWindow:
    """Explicit dates win; otherwise the rolling window ending on ``as_of``."""
    if date_from is not None and date_to is not None:
        return ReportWindow(date_from, date_to)
    return rolling_window(as_of if as_of is not None else DEFAULT_AS_OF)


# ------------------------------------------------------------------ reports ---


def billing_report(spark: SparkSession, base_dir: str, as_of=None, date_from=None, date_to=None, arrange=None) -> DataFrame:
    """Billing roll-forward report (18 columns) for the billing allow-list."""
    x = Extract(spark, base_dir)
    w = window_of(as_of, date_from, date_to)
    return R.billing_report(x.ledger, x.items, x.depositors, x.units, x.lists, w, arrange=arrange)


def billing_working_days(spark: SparkSession, base_dir: str, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """The billing report for the Mondays to Fridays of the maintained calendar.

    What moves at a weekend, or on a date the calendar lacks, is billed from the next working day on.
    """
    x = Extract(spark, base_dir)
    working = x.calendar.where(F.weekday("cal_date") < 5)
    w = L.on_calendar(window_of(as_of, date_from, date_to), working)
    return R.billing_report(x.ledger, x.items, x.depositors, x.units, x.lists, w)


def billing_gu_report(spark: SparkSession, base_dir: str, as_of=None, date_from=None, date_to=None, arrange=None) -> DataFrame:
    """GU billing report (28 columns): pallet, billing-kg and case conversions."""
    x = Extract(spark, base_dir)
    w = window_of(as_of, date_from, date_to)
    return R.billing_gu_report(x.ledger, x.items, x.depositors, x.units, x.lists, w, arrange=arrange)


def throughput_report(spark: SparkSession, base_dir: str, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """Daily throughput per depositor, location, region and storage type."""
    x = Extract(spark, base_dir)
    return R.throughput_report(x.ledger, x.sites, x.depositors, window_of(as_of, date_from, date_to))


def throughput_lines(spark: SparkSession, base_dir: str, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """Inner throughput aggregate per posting timestamp, item and entry type."""
    x = Extract(spark, base_dir)
    return R.throughput_lines(x.ledger, x.sites, x.depositors, window_of(as_of, date_from, date_to))


def utilization_report(spark: SparkSession, base_dir: str, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """Daily space used and capacity per site and depositor."""
    x = Extract(spark, base_dir)
    return R.utilization_report(x.utilization, x.depositors, x.sites, window_of(as_of, date_from, date_to))


def item_master_report(spark: SparkSession, base_dir: str, label: str = R.DEFAULT_ITEM_MASTER_LABEL) -> DataFrame:
    """Item master (29 columns): SKUs with stock on hand and unit factors."""
    x = Extract(spark, base_dir)
    return R.item_master_report(x.skus, x.ledger, x.items, x.depositors, x.sites, x.units, x.lists, label=label)


REPORT_BUILDERS = {
    "billing": billing_report,
    "utilization": utilization_report,
    "item_master": lambda spark, base_dir, **kw: item_master_report(spark, base_dir),
    "throughput": throughput_report,
    "billing2": billing_gu_report,
}


def report(spark: SparkSession, base_dir: str, name: str, filters: Filters | None = None, store: str | None = None,
           **window) -> DataFrame:
    """One of the five reports by its published name, with the shared filters applied.

    With ``store``, the report published there is read; otherwise it is built from the extract.
    """
    rows = publishing.read_published(spark, store, name) if store else REPORT_BUILDERS[name](spark, base_dir, **window)
    return apply_filters(rows, REPORTS[name], filters)


def reports(spark: SparkSession, base_dir: str, filters: Filters | None = None, **options) -> dict[str, DataFrame]:
    """All five reports, each as :func:`report` gives it; nothing runs before a result is asked for."""
    return {name: report(spark, base_dir, name, filters, **options) for name in REPORTS}


def published(spark: SparkSession, base_dir: str, name: str, store: str | None = None, **window) -> DataFrame:
    """Build one report, write it by date in place of the published one, and read it back."""
    store = store or new_work_dir(spark, "reports")
    publishing.replace_report(spark, store, name, report(spark, base_dir, name, **window))
    return publishing.read_published(spark, store, name)


def publish_throughput(spark: SparkSession, base_dir: str, store: str | None = None, **window) -> DataFrame:
    """The throughput report, as published in place of the previous one."""
    return published(spark, base_dir, "throughput", store, **window)


def publish_utilization(spark: SparkSession, base_dir: str, store: str | None = None, **window) -> DataFrame:
    """The utilization report, as published in place of the previous one."""
    return published(spark, base_dir, "utilization", store, **window)


# ----------------------------------------------------------- ledger pieces ---


def _entries(spark, base_dir, window: ReportWindow, list_name=BILLING_CUSTOMERS):
    x = Extract(spark, base_dir)
    return L.qualifying_entries(x.ledger, x.items, x.lists, list_name, window.date_to)


def ledger_prior_balance(spark: SparkSession, base_dir: str, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """Balance per combo carried into the billing window."""
    w = window_of(as_of, date_from, date_to)
    return L.prior_balance(_entries(spark, base_dir, w), w)


def ledger_daily_movement(spark: SparkSession, base_dir: str, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """Daily inward, outward and net movement per combo inside the billing window."""
    w = window_of(as_of, date_from, date_to)
    return L.daily_movement(_entries(spark, base_dir, w), w)


def ledger_combos(spark: SparkSession, base_dir: str, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """Combos that need billing rows."""
    w = window_of(as_of, date_from, date_to)
    return L.combos(_entries(spark, base_dir, w), w)


def ledger_spine(spark: SparkSession, base_dir: str, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """Every combo and window day with that day's movement or zeros."""
    w = window_of(as_of, date_from, date_to)
    return L.spine(_entries(spark, base_dir, w), w)


def ledger_running(spark: SparkSession, base_dir: str, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """Spine with prior balance, running net, opening and closing."""
    w = window_of(as_of, date_from, date_to)
    return L.running(_entries(spark, base_dir, w), w)


def join_null_key_left(spark: SparkSession, base_dir: str, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """Running rows of combos with a NULL location or storage type: all movement is zero."""
    return ledger_running(spark, base_dir, as_of, date_from, date_to).where(
        F.col("LocationCode").isNull() | F.col("StorageType").isNull()
    ).drop("Opening", "Closing")


def join_allowlist_semi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger entries (each once) of depositors on the billing allow-list."""
    x = Extract(spark, base_dir)
    allow = broadcast_if_small(list_codes(x.lists, BILLING_CUSTOMERS, "customer_no"))
    rows = L.unique_entries(x.ledger, ["customer_no", "quantity"]).join(allow, "customer_no", "left_semi")
    return rows.select("entry_no", "customer_no", "quantity")


def uom_conversion(spark: SparkSession, base_dir: str, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """Daily movement expressed in pallets, billing kilograms and cases."""

    x = Extract(spark, base_dir)
    w = window_of(as_of, date_from, date_to)
    mv = L.daily_movement(L.qualifying_entries(x.ledger, x.items, x.lists, BILLING_CUSTOMERS, w.date_to), w)
    codes = ["PALLET", "BILL KG", "CASE"]
    f = factor_columns(x.units, [(c, f"_f{i}") for i, c in enumerate(codes)])
    rows = mv.join(broadcast_if_small(f), "ItemNo", "left")
    pairs = F.array(*[
        F.struct(F.lit(c).alias("code"), F.coalesce(F.col(f"_f{i}"), F.lit(0).cast("decimal(18,4)")).alias("conv"))
        for i, c in enumerate(codes)
    ])
    ex = rows.select(*L.KEYS, "TxnDate", "InQty", "OutQty", "NetQty", F.explode(pairs).alias("u"))
    conv = F.col("u.conv")
    return ex.select(
        *L.KEYS, "TxnDate", F.col("u.code").alias("code"), conv.alias("conv"),
        per_unit(F.col("InQty"), conv).alias("InUnits"),
        per_unit(F.col("OutQty"), conv).alias("OutUnits"),
        per_unit(F.col("NetQty"), conv).alias("NetUnits"),
    )


def balance_invariant_check(spark: SparkSession, base_dir: str, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """Stock laws of the billing report: closing rule, day chain, ledger match."""
    x = Extract(spark, base_dir)
    w = window_of(as_of, date_from, date_to)
    rep = R.billing_report(x.ledger, x.items, x.depositors, x.units, x.lists, w)
    entries = L.qualifying_entries(x.ledger, x.items, x.lists, BILLING_CUSTOMERS, w.date_to)
    return C.balance_invariants(rep, entries)


# ---------------------------------------------------------------- invoices ---


def billing_monthly_statement(spark: SparkSession, base_dir: str, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """Monthly opening, movement, closing, peak and stock-days per billed combo: the basis of the storage invoice."""
    x = Extract(spark, base_dir)
    w = window_of(as_of, date_from, date_to)
    return S.monthly_statement(L.monthly_balances(_entries(spark, base_dir, w), w), x.depositors, x.units)


# When the latest invoices of the bundled extract went out.
DEFAULT_INVOICED_AT = dt.datetime(2026, 6, 1)


def billing_restatements(spark: SparkSession, base_dir: str, invoiced_at: dt.datetime = DEFAULT_INVOICED_AT,
                         date_from=DEFAULT_WINDOW.date_from) -> DataFrame:
    """Days before ``invoiced_at`` whose billed figures were changed by entries delivered since."""
    x = Extract(spark, base_dir)
    w = ReportWindow(date_from, invoiced_at.date() - dt.timedelta(days=1))
    return S.restatements(x.ledger, x.items, x.lists, w, invoiced_at)


def stock_ageing(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Remaining stock per receipt day, oldest stock leaving first."""
    return S.stock_ageing(Extract(spark, base_dir).ledger, as_date(as_of))


def minimum_billing(spark: SparkSession, base_dir: str, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """Monthly stock-days per agreement, and what to charge if stock below the agreed minimum counts as the minimum."""
    x = Extract(spark, base_dir)
    return U.minimum_billing(x.ledger, x.items, x.skus, x.lists, window_of(as_of, date_from, date_to))


def billing_coverage(spark: SparkSession, base_dir: str, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """Which billing report charges the ledger entries of each depositor, or why none does."""
    x = Extract(spark, base_dir)
    return U.billing_coverage(x.ledger, x.items, x.depositors, x.lists, window_of(as_of, date_from, date_to))


def space_reconciliation(spark: SparkSession, base_dir: str, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """Days with space in use and days with stock in the ledger, by month, depositor, site and chamber."""
    x = Extract(spark, base_dir)
    return U.space_reconciliation(x.utilization, x.ledger, window_of(as_of, date_from, date_to))


def negative_stock_periods(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Periods in which the ledger shows less than no stock."""
    return U.negative_periods(Extract(spark, base_dir).ledger, as_date(as_of))


# First day of the four weeks that the bundled extract can be compared with.
DEFAULT_FORECAST_DAY = dt.date(2026, 6, 3)


def dock_forecast(spark: SparkSession, base_dir: str, first_day=DEFAULT_FORECAST_DAY) -> DataFrame:
    """Expected inward and outward pallets per site and day for four weeks."""
    x = Extract(spark, base_dir)
    return forecast.dock_forecast(x.ledger, x.sites, as_date(first_day))


# ------------------------------------------------------------- item master ---


def stock_on_hand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock per item and depositor over all history."""
    return R.stock_on_hand(Extract(spark, base_dir).ledger)


def uom_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fourteen unit factors per item as columns."""
    return _uom_pivot(Extract(spark, base_dir).units)


def uom_duplicate_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unit code: rows, items, fan-out rows and zero factors."""
    return duplicate_check(Extract(spark, base_dir).units)


def item_master_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKUs left after the item-master exclusion lists."""
    x = Extract(spark, base_dir)
    return R.excluded_skus(x.skus, x.lists).select("location_code", "item_no", "variant_code", "customer_no")


# --------------------------------------------------------------- summaries ---


def _rep(spark, base_dir, name, filters=None, **window):
    return report(spark, base_dir, name, filters, **window)


BILLING_LISTS = {"billing": BILLING_CUSTOMERS, "billing2": BILLING_GU_CUSTOMERS}


def _within(window: ReportWindow, filters: Filters | None) -> ReportWindow | None:
    """The part of the window that date filters leave, or None."""
    start = max(window.date_from, as_date(filters and filters.date_from or window.date_from))
    end = min(window.date_to, as_date(filters and filters.date_to or window.date_to))
    return ReportWindow(start, end, window.billing_days) if start <= end else None


def condensed(spark, base_dir, name: str, filters: Filters | None = None, **window) -> tuple[DataFrame, ReportWindow]:
    """A billing report's rows with the days of equal balance added up, and the days they stand for."""
    x, w = Extract(spark, base_dir), window_of(**window)
    part = _within(w, filters)
    rows = R.condensed_billing(x.ledger, x.items, x.depositors, x.lists, part or w, BILLING_LISTS[name])
    others = replace(filters, date_from=None, date_to=None) if filters else None
    return apply_filters(rows if part else rows.where(F.lit(False)), REPORTS[name], others), part or w


def _summed(spark, base_dir, name: str, filters: Filters | None = None, store: str | None = None, **window) -> DataFrame:
    """Billing rows for what only sums or lists them: published ones, or condensed ones from the extract."""
    if store:
        return report(spark, base_dir, name, filters, store)
    return condensed(spark, base_dir, name, filters, **window)[0]


def _daily(spark, base_dir, name: str, filters: Filters | None = None, store: str | None = None, **window) -> DataFrame:
    if store:
        return A.billing_daily(report(spark, base_dir, name, filters, store))
    return R.daily_totals(*condensed(spark, base_dir, name, filters, **window))


def billing_daily(spark, base_dir, filters: Filters | None = None, **options) -> DataFrame:
    return _daily(spark, base_dir, "billing", filters, **options)


def billing_top_customers(spark, base_dir, filters: Filters | None = None, **options) -> DataFrame:
    return A.billing_top_customers(_summed(spark, base_dir, "billing", filters, **options))


def billing_totals(spark, base_dir, filters: Filters | None = None, **options) -> DataFrame:
    return A.billing_totals(_summed(spark, base_dir, "billing", filters, **options))


def billing_totals_approx(spark, base_dir, filters: Filters | None = None, **options) -> DataFrame:
    return A.billing_totals_approx(_summed(spark, base_dir, "billing", filters, **options))


def _day_figures(spark, base_dir, name: str, store: str | None = None, **window) -> DataFrame:
    if store:
        return publishing.published_days(spark, store, name)
    return A.day_figures(report(spark, base_dir, name, **window))


def billing_range_totals(spark, base_dir, date_from, date_to, store: str | None = None, name: str = "billing") -> DataFrame:
    """Headline totals of any range of days; with ``store``, from the sketches published by day alone."""
    inside = F.col("Date").between(F.lit(as_date(date_from)), F.lit(as_date(date_to)))
    options = {"store": store} if store else {"date_from": date_from, "date_to": date_to}
    return A.totals_of_days(_day_figures(spark, base_dir, name, **options).where(inside))


def billing_totals_monthly(spark, base_dir, store: str | None = None, **window) -> DataFrame:
    """Headline totals of each calendar month, with approximate counts of active items and depositors."""
    return A.totals_of_days(_day_figures(spark, base_dir, "billing", store, **window), F.trunc("Date", "month").alias("month"))


def billing_gu_daily(spark, base_dir, filters: Filters | None = None, **options) -> DataFrame:
    return _daily(spark, base_dir, "billing2", filters, **options)


def billing_gu_top_customers(spark, base_dir, filters: Filters | None = None, **options) -> DataFrame:
    return A.billing_top_customers(_summed(spark, base_dir, "billing2", filters, **options))


def billing_gu_totals(spark, base_dir, filters: Filters | None = None, **options) -> DataFrame:
    return A.billing_totals(_summed(spark, base_dir, "billing2", filters, **options))


def overview_stock_on_hand(spark, base_dir, filters: Filters | None = None, **options) -> DataFrame:
    return A.latest_stock(billing_daily(spark, base_dir, filters, **options))


def utilization_daily(spark, base_dir, filters: Filters | None = None, **window) -> DataFrame:
    return A.utilization_daily(_rep(spark, base_dir, "utilization", filters, **window))


def utilization_daily_rounded(spark, base_dir, filters: Filters | None = None, **window) -> DataFrame:
    return A.rounded_percentages(utilization_daily(spark, base_dir, filters, **window))


def utilization_latest(spark, base_dir, filters: Filters | None = None, **window) -> DataFrame:
    return A.latest_day(utilization_daily_rounded(spark, base_dir, filters, **window), "on_date")


def item_master_by_storage(spark, base_dir, filters: Filters | None = None, **window) -> DataFrame:
    return A.item_master_by_storage(_rep(spark, base_dir, "item_master", filters, **window))


def item_master_totals(spark, base_dir, filters: Filters | None = None, **window) -> DataFrame:
    return A.item_master_totals(_rep(spark, base_dir, "item_master", filters, **window))


def item_master_totals_dedup(spark, base_dir, filters: Filters | None = None, **window) -> DataFrame:
    return A.item_master_totals_dedup(_rep(spark, base_dir, "item_master", filters, **window))


def throughput_daily(spark, base_dir, filters: Filters | None = None, **window) -> DataFrame:
    return A.throughput_daily(_rep(spark, base_dir, "throughput", filters, **window))


def throughput_by_region(spark, base_dir, filters: Filters | None = None, **window) -> DataFrame:
    return A.throughput_by_region(_rep(spark, base_dir, "throughput", filters, **window))


def throughput_totals(spark, base_dir, filters: Filters | None = None, **window) -> DataFrame:
    return A.throughput_totals(_rep(spark, base_dir, "throughput", filters, **window))


def overview_kpis(spark, base_dir, filters: Filters | None = None, **window) -> DataFrame:
    """Latest stock, billing totals, latest utilization and item-master totals in one row."""
    r = reports(spark, base_dir, filters, **window)
    totals = billing_totals(spark, base_dir, filters, **window)
    stock = overview_stock_on_hand(spark, base_dir, filters, **window).select(
        F.col("closing").alias("stock_on_hand"), F.col("txn_date").alias("stock_date"))
    util = A.latest_day(A.rounded_percentages(A.utilization_daily(r["utilization"])), "on_date").select(
        "frozen_pct", "chilled_pct", "dry_pct", F.col("on_date").alias("util_date"))
    im = A.item_master_totals(r["item_master"])
    row = A.one_row_join(A.one_row_join(A.one_row_join(totals, stock, "left"), util, "left"), im, "left")
    return row.select(
        "stock_on_hand", "stock_date", "total_in", "total_out", "active_items", "active_customers",
        "frozen_pct", "chilled_pct", "dry_pct", "util_date", "total_items", "total_quantity", "total_value",
    )


def published_headlines(spark: SparkSession, store: str) -> DataFrame:
    """The headline figures of all report pages, (page, figure, value), from one published run."""
    run = publishing.current_snapshot(spark, store)
    r = {name: publishing.read_published(spark, store, name, run) for name in REPORTS if name not in publishing.BILLING_REPORTS}
    held = publishing.read_pointer(spark, store, run)["reports"]
    r |= {name: A.added_up(publishing.read_stretches(spark, store, name, held[name])) for name in publishing.BILLING_REPORTS}
    fill = A.latest_day(A.rounded_percentages(A.utilization_daily(r["utilization"])), "on_date").drop("on_date")
    return A.figures({
        "billing": A.billing_totals(r["billing"]),
        "billing2": A.billing_totals(r["billing2"]),
        "throughput": A.throughput_totals(r["throughput"]),
        "item_master": A.item_master_totals(r["item_master"]),
        "utilization": fill.agg(*[F.max(c).alias(c) for c in fill.columns]),  # a row of NULLs if there is no day
    })


# ------------------------------------------------------- lookups & details ---


def _listed(spark, base_dir, store: str | None = None, **window) -> dict[str, DataFrame]:
    """All reports for listing what they hold: from the small tables published beside them, or from the
    extract with billing condensed, so that no row is made for each day."""
    if store:
        return {name: publishing.published_choices(spark, store, name) for name in REPORTS}
    return reports(spark, base_dir, **window) | {name: _summed(spark, base_dir, name, **window) for name in BILLING_LISTS}


def meta_customers(spark, base_dir, **window) -> DataFrame:
    r = _listed(spark, base_dir, **window)
    return M.meta_customers(r["billing"], r["utilization"], r["throughput"], r["billing2"])


def meta_locations(spark, base_dir, **window) -> DataFrame:
    r = _listed(spark, base_dir, **window)
    return M.meta_locations(r["billing"], r["utilization"], r["item_master"], r["throughput"], r["billing2"])


def meta_base_uoms(spark, base_dir, store: str | None = None, **window) -> DataFrame:
    rows = publishing.published_choices(spark, store, "billing2") if store else _summed(spark, base_dir, "billing2", **window)
    return M.meta_base_uoms(rows)


def customer_search(spark, base_dir, q: str | None = "frozen", **window) -> DataFrame:
    return M.customer_search(meta_customers(spark, base_dir, **window), q)


# Filter set of the filter check page.
FILTER_MATRIX_FILTERS = Filters(
    date_from=dt.date(2026, 6, 1), date_to=dt.date(2026, 6, 30), customer_no="D0000001", location_code=None, uom="KG"
)


def filter_matrix(spark, base_dir, filters: Filters = FILTER_MATRIX_FILTERS, **window) -> DataFrame:
    """Row count of each report under one set of shared filters."""
    return _counts(reports(spark, base_dir, filters, **window))


def _counts(built: dict[str, DataFrame]) -> DataFrame:
    counts = None
    for name in REPORTS:
        c = built[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def detail(spark, base_dir, name: str, filters: Filters | None = None, limit=None, **window) -> DataFrame:
    """A detail page: first ``limit`` rows in report order, with their position."""
    spec = REPORTS[name]
    n = resolve_limit(limit, spec.default_limit)
    return A.numbered(report(spark, base_dir, name, filters, **window), order_columns(spec), n)


def billing_detail(spark, base_dir, filters=None, limit=None, **window):
    return detail(spark, base_dir, "billing", filters, limit, **window)


def billing_gu_detail(spark, base_dir, filters=None, limit=None, **window):
    return detail(spark, base_dir, "billing2", filters, limit, **window)


def utilization_detail(spark, base_dir, filters=None, limit=None, **window):
    return detail(spark, base_dir, "utilization", filters, limit, **window)


def throughput_detail(spark, base_dir, filters=None, limit=None, **window):
    return detail(spark, base_dir, "throughput", filters, limit, **window)


def item_master_detail(spark, base_dir, filters=None, limit=None, **window):
    return detail(spark, base_dir, "item_master", filters, limit, **window)


def export_csv(spark, base_dir, name: str, filters: Filters | None = None, path: str | None = None, store: str | None = None,
               **window) -> DataFrame:
    """Write every report row matching the filters, in report order, as the CSV file ``path``.

    Without a path the file goes to a fresh folder below the checkpoint folder. Returns the
    file's lines (line_no, line).
    """
    order = order_columns(REPORTS[name])
    if name in BILLING_LISTS and not store:
        rows = REPORT_BUILDERS[name](
            spark, base_dir, arrange=lambda rows: apply_filters(rows, REPORTS[name], filters).orderBy(*order), **window)
        order = []
    else:
        rows = report(spark, base_dir, name, filters, store, **window)
    return export_report(spark, rows, order, path or f"{new_work_dir(spark, 'csv')}/{name}.csv")


def billing_csv(spark, base_dir, filters=None, **options):
    return export_csv(spark, base_dir, "billing", filters, **options)


def billing_gu_csv(spark, base_dir, filters=None, **options):
    return export_csv(spark, base_dir, "billing2", filters, **options)


def utilization_csv(spark, base_dir, filters=None, **options):
    return export_csv(spark, base_dir, "utilization", filters, **options)


def throughput_csv(spark, base_dir, filters=None, **options):
    return export_csv(spark, base_dir, "throughput", filters, **options)


def item_master_csv(spark, base_dir, filters=None, **options):
    return export_csv(spark, base_dir, "item_master", filters, **options)


# ------------------------------------------------------------ data checks ---


def calendar_gaps(spark, base_dir) -> DataFrame:
    return C.calendar_gaps(Extract(spark, base_dir).calendar)


def report_list_members(spark, base_dir) -> DataFrame:
    return C.report_list_members(Extract(spark, base_dir).lists)


def late_entry_window(spark, base_dir) -> DataFrame:
    return C.late_entry_window(Extract(spark, base_dir).ledger)


def date_normalize(spark, base_dir) -> DataFrame:
    return C.date_normalize(Extract(spark, base_dir).ledger)


# --------------------------------------------------------------- freshness ---


def last_refresh(spark, base_dir) -> DataFrame:
    return freshness.last_refresh(Extract(spark, base_dir).refresh_history)


def refresh_state(spark, base_dir, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return freshness.refresh_state(Extract(spark, base_dir).refresh_history, now)


def refresh_age_text(spark, base_dir, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return freshness.refresh_age_text(Extract(spark, base_dir).refresh_history, now)


def report_row_counts(spark, base_dir, **window) -> DataFrame:
    """Row counts of the five reports of one refresh."""
    return _counts(reports(spark, base_dir, **window))


# ------------------------------------------------------------------ loading ---


def source_extract(spark, source, store: str | None = None, overlap_days: int | None = None) -> DataFrame:
    """Copy the source system's tables (a folder or a reader) into the extract of ``store``; count what was written.

    With ``overlap_days``, only the ledger rows of the time since the last extract, and of so many days before, are read.
    """
    store = store or new_work_dir(spark, "extract")
    return copying.table_counts(spark, copying.copy_tables(spark, source, store, overlap_days=overlap_days))


def ledger_ingest(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Validate the ledger extract; write the clean ledger and the quarantine; return the clean ledger."""

    clean, _ = ingest_ledger(spark, read_ledger_extract(spark, base_dir), out_dir or new_work_dir(spark, "ledger-ingest"))
    return clean


def ledger_quarantine(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Rejected ledger entries with the first rule they fail."""

    _, quarantine = ingest_ledger(spark, read_ledger_extract(spark, base_dir), out_dir or new_work_dir(spark, "ledger-ingest"))
    return quarantine


def ledger_upsert(spark, base_dir, store: str | None = None, through_day=None) -> DataFrame:
    """Merge the extract's nightly batches into the stored ledger; return the stored ledger."""

    store = store or new_work_dir(spark, "ledger-store")
    merge_batches(spark, store, read_ledger_extract(spark, base_dir), through_day)
    return merged_ledger(spark, store)


def utilization_ingest(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """The utilization feed without double-loaded rows, stored by day."""

    return ingest_utilization(spark, Extract(spark, base_dir).utilization, out_dir or new_work_dir(spark, "utilization"))


def dimension_load(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Load the dimension extracts and report their key problems."""

    return load_dimensions(spark, base_dir, out_dir or new_work_dir(spark, "dimensions"))


# ------------------------------------------------------------------ refresh ---


def nightly_refresh(spark, base_dir, store: str | None = None, as_of=None, ran_at: dt.datetime | None = None) -> DataFrame:
    """Rebuild, publish and log all five reports; returns (report, rows) of the published run."""

    w = rolling_window(as_of if as_of is not None else DEFAULT_AS_OF)
    return publishing.nightly_refresh(spark, base_dir, store or new_work_dir(spark, "reports"), w, ran_at=ran_at)


def incremental_refresh(spark, base_dir, store: str | None = None, as_of=None, ran_at: dt.datetime | None = None) -> DataFrame:
    """Bring the published reports up to date by rewriting only the dates that changed; says what each date did."""
    w = rolling_window(as_of if as_of is not None else DEFAULT_AS_OF)
    return incremental.incremental_refresh(spark, base_dir, store or new_work_dir(spark, "reports"), w, ran_at=ran_at)


def refresh_log(spark, base_dir, log_path: str | None = None, ran_at: dt.datetime = DEFAULT_NOW, **window) -> DataFrame:
    """Append this run's record (status and the five report row counts) to a copy of the log."""

    if log_path is None:
        log_path = new_work_dir(spark, "refresh-log")
        Extract(spark, base_dir).refresh_history.write.parquet(log_path)
    counts = {r["report"]: int(r["rows"]) for r in report_row_counts(spark, base_dir, **window).collect()}
    publishing.append_log(spark, log_path, ran_at, "success", counts)
    return publishing.read_log(spark, log_path)


def refresh_replace(spark, base_dir, store: str | None = None, **window) -> DataFrame:
    """Publish the throughput report in place of the current one; return what readers now see."""

    return publish_throughput(spark, base_dir, store, **window)
