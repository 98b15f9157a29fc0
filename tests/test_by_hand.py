"""Reports, summaries, lookups and pages of one small made-up warehouse, against values worked out by hand."""

import datetime as dt

import pytest
from fixtures import D, standard, ts

from coldledger import jobs
from coldledger.plans.registry import Filters
from coldledger.sources.tables import SCHEMAS

DAY = [dt.date(2026, 1, d) for d in (1, 2, 3)]
WINDOW = {"date_from": DAY[0], "date_to": DAY[2]}


@pytest.fixture(scope="module")
def source(spark):
    """A reader of the tables, as a database would be read."""
    x = standard(spark)
    x.add("stock_items", ("I5", "Salt", "KG", "DRY", None, None))
    x.entry("I1", "C1", "L1", "FROZEN", ts("2025-12-31"), 96)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-02"), 48)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-03"), -24, "Sale")
    x.entry("I1", "C1", None, "FROZEN", ts("2026-01-02"), 5)  # no location: stock, but never billed
    x.entry("I4", "C2", "L2", "DRY", ts("2026-01-02"), 10)
    x.entry("I5", "C1", "L1", "DRY", ts("2025-12-01"), 7)  # not known to be open: never billed
    x.entry("I1", "G1", "L1", "FROZEN", ts("2026-01-01"), 12)
    for location, item, customer in (("L1", "I1", "C1"), ("L9", "I1", "C1"), ("L2", "I1", "C1"), ("L1", "I3", "C1"),
                                     ("L1", "I4", "C2"), ("L1", "I5", "C1")):
        row = {"location_code": location, "item_no": item, "variant_code": "", "customer_no": customer,
               "min_billable_quantity": D(1), "billing_category_qty": D(1), "billing_category_uom": "KG"}
        x.add("sku_settings", tuple(row[c] for c in SCHEMAS["sku_settings"].names))
    for customer, site, used, caps in (("C1", "L1", (30, None, 5), (100, 50, 0)), ("C2", "L1", (20, None, None), (100, 50, 0)),
                                       ("C1", "L2", (10, 8, None), (40, 32, 9))):
        row = {"region": "NORTH", "primary_customer_no": customer, "code": site, "on_date": DAY[0],
               **dict(zip(("frozen", "chilled", "dry"), map(D, used))),
               **dict(zip(("frozen_capacity", "chilled_capacity", "dry_capacity"), map(D, caps)))}
        x.add("daily_utilization", tuple(row[c] for c in SCHEMAS["daily_utilization"].names))
    return x.df


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*[f"`{c}`" for c in columns]) if columns else df).collect()]


def test_billing(spark, source):
    got = rows(jobs.billing_detail(spark, source, **WINDOW), "row_no", "Date", "Item_No", "Opening", "In Quantity", "Out Quantity", "Closing")
    assert got == [(1, DAY[2], "I1", 144, 0, 24, 120), (2, DAY[2], "I4", 10, 0, 0, 10), (3, DAY[1], "I1", 96, 48, 0, 144),
                   (4, DAY[1], "I4", 0, 10, 0, 10), (5, DAY[0], "I1", 96, 0, 0, 96)]
    assert rows(jobs.billing_daily(spark, source, **WINDOW)) == [(DAY[0], 0, 0, 96), (DAY[1], 58, 0, 154), (DAY[2], 0, 24, 130)]
    assert rows(jobs.billing_top_customers(spark, source, **WINDOW)) == [("Acme Foods", 360), (None, 20)]
    assert rows(jobs.billing_totals(spark, source, **WINDOW)) == [(58, 24, 2, 2)]
    assert rows(jobs.overview_stock_on_hand(spark, source, **WINDOW), "txn_date", "closing") == [(DAY[2], 130)]
    assert {r["violations"] for r in jobs.balance_invariant_check(spark, source, **WINDOW).collect()} == {0}


def test_gu_billing(spark, source):
    assert rows(jobs.billing_gu_daily(spark, source, **WINDOW)) == [(DAY[0], 12, 0, 12), (DAY[1], 0, 0, 12), (DAY[2], 0, 0, 12)]
    assert rows(jobs.billing_gu_top_customers(spark, source, **WINDOW)) == [("Gu Trading", 36)]
    assert rows(jobs.billing_gu_totals(spark, source, **WINDOW)) == [(12, 0, 1, 1)]
    assert rows(jobs.meta_base_uoms(spark, source, **WINDOW)) == [("KG",)]


def test_combos_without_a_location_get_no_movement(spark, source):
    got = jobs.join_null_key_left(spark, source, **WINDOW)
    assert sorted(rows(got, "TxnDate", "InQty", "OutQty")) == [(d, 0, 0) for d in DAY]
    assert jobs.ledger_spine(spark, source, **WINDOW).count() == 3 * 3


def test_item_master(spark, source):
    """Stock repeats on each location row; excluded sites and items and nameless depositors are left out."""
    detail = rows(jobs.item_master_detail(spark, source), "ItemNo", "LocationCode", "Quantity")
    assert sorted(detail) == [("I1", "L1", 125), ("I1", "L9", 125), ("I5", "L1", 7)]
    assert rows(jobs.item_master_totals(spark, source)) == [(2, 257, 625)]
    assert rows(jobs.item_master_totals_dedup(spark, source)) == [(2, 132, D("312.5"))]
    assert sorted(rows(jobs.item_master_by_storage(spark, source))) == [("DRY", 7, 1), ("FROZEN", 250, 1)]


def test_utilization(spark, source):
    """A chamber without capacity or use doesn't count."""
    assert rows(jobs.utilization_daily(spark, source, **WINDOW)) == [(DAY[0], 37.5, 25.0, None)]
    assert rows(jobs.utilization_latest(spark, source, **WINDOW), "on_date", "frozen_pct", "chilled_pct", "dry_pct") == [(DAY[0], 37.5, 25.0, 0.0)]


def test_lookups_read_published_reports_alike(spark, source, tmp_path):
    choices = [("C2", None), ("C1", "Acme Foods"), ("G1", "Gu Trading")]
    store = str(tmp_path / "store")
    jobs.publishing.publish(spark, store, jobs.reports(spark, source, **WINDOW))
    for options in (WINDOW, {"store": store}):
        assert rows(jobs.meta_customers(spark, source, **options)) == choices
        assert rows(jobs.meta_locations(spark, source, **options)) == [("L1",), ("L2",), ("L9",)]
        assert rows(jobs.customer_search(spark, source, " FOOD ", **options)) == [(1, "C1", "Acme Foods")]
        assert rows(jobs.customer_search(spark, source, "", **options)) == [(i, *c) for i, c in enumerate(choices, 1)]
        filters = Filters(date_from=DAY[1], date_to=DAY[2], customer_no="C1")
        assert dict(rows(jobs.filter_matrix(spark, source, filters, **options)))["billing"] == 2
        kpis = jobs.overview_kpis(spark, source, **options).first()
        assert (kpis["stock_on_hand"], kpis["total_in"], kpis["frozen_pct"], kpis["total_items"]) == (130, 58, 37.5, 2)
