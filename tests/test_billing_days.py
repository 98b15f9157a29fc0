"""Billing on a given calendar, and totals that never expand into days."""

import datetime as dt
from collections import defaultdict

import pytest
from conftest import data_dir
from fixtures import D, standard, ts

from coldledger import jobs
from coldledger.operators import ledger as L
from coldledger.operators import summaries as A
from coldledger.plans.params import ReportWindow
from coldledger.plans.registry import Filters

AMOUNTS = ["Opening", "In Quantity", "Out Quantity", "Closing"]
COMBO = ["Item_No", "Customer No", "Location Code", "StorageType"]


def billed(df):
    return {(r["Date"], *(r[k] for k in COMBO)): tuple(r[a] for a in AMOUNTS) for r in df.collect()}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_working_days_against_a_plain_count(spark, size):
    folder, start, end = data_dir(size), dt.date(2026, 4, 1), dt.date(2026, 6, 30)
    held = {r["cal_date"] for r in spark.read.parquet(f"{folder}/calendar_days.parquet").collect()}
    days = [d for d in (start + dt.timedelta(k) for k in range(91)) if d in held and d.weekday() < 5]
    x = jobs.Extract(spark, folder)
    combos = defaultdict(lambda: defaultdict(list))
    for r in L.qualifying_entries(x.ledger, x.items, x.lists, "billing_customers", end).collect():
        key = (r["ItemNo"], r["CustomerNo"], r["LocationCode"], r["StorageType"])
        if None not in key:
            combos[key][next((d for d in days if d >= r["TxnDay"]), None) if r["TxnDay"] >= start else start - dt.timedelta(1)].append(r["quantity"])
    want = {}
    for key, moves in combos.items():
        balance = sum(moves[start - dt.timedelta(1)], D(0))
        for day in days:
            came, went = sum((q for q in moves[day] if q > 0), D(0)), -sum((q for q in moves[day] if q < 0), D(0))
            if balance + came:
                want[(day, *key)] = (balance, came, went, balance + came - went)
            balance += came - went
    got = billed(jobs.billing_working_days(spark, folder, date_from=start, date_to=end))
    assert got == want and got


def test_weekend_movement_counts_on_monday(spark):
    x = standard(spark)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-03"), 10)  # a Saturday
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-04"), -4, "Sale")
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-10"), 5)  # after the last working day of the window
    x.add("calendar_days", *[(dt.date(2026, 1, d), 2025, 10) for d in (1, 2, 3, 4, 5, 5, 7, 8, 9, 10)])  # the 6th is missing
    got = billed(jobs.billing_working_days(spark, x.df, date_from="2026-01-01", date_to="2026-01-10"))
    assert {k[0].day: v for k, v in got.items()} == {5: (0, 10, 4, 6), 7: (6, 0, 0, 6), 8: (6, 0, 0, 6), 9: (6, 0, 0, 6)}
    none = L.on_calendar(ReportWindow("2027-01-01", "2027-01-10"), x.df("calendar_days"))
    assert none.billing_days == ()
    assert L.roll_forward(L.qualifying_entries(x.ledger, x.items, x.lists, "billing_customers", none.date_to), none).count() == 0


FILTERS = [
    None,
    Filters(date_from="2026-06-01", date_to="2026-06-20"),
    Filters(customer_no="D0000001", uom="KG"),
    Filters(date_from="2027-01-01"),
]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
@pytest.mark.parametrize("filters", FILTERS)
def test_totals_equal_those_of_the_report(spark, size, filters):
    folder = data_dir(size)
    for name, daily, totals, top in (
        ("billing", jobs.billing_daily, jobs.billing_totals, jobs.billing_top_customers),
        ("billing2", jobs.billing_gu_daily, jobs.billing_gu_totals, jobs.billing_gu_top_customers),
    ):
        whole = jobs.report(spark, folder, name, filters).cache()
        for job, summary in ((daily, A.billing_daily), (totals, A.billing_totals), (top, A.billing_top_customers)):
            got, want = job(spark, folder, filters), summary(whole)
            assert got.dtypes == want.dtypes and got.collect() == want.collect()
        whole.unpersist()


def test_totals_make_no_row_per_day(spark):
    plan = jobs.billing_totals(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "sequence" not in plan and "Generate" not in plan


def test_totals_on_working_days(spark):
    x = standard(spark)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-03"), 10)
    x.entry("I4", "C2", "L1", "DRY", ts("2026-01-06"), -3, "Sale")
    w = L.on_calendar(ReportWindow("2026-01-01", "2026-01-12"), x.df("calendar_days"))
    w = ReportWindow(w.date_from, w.date_to, tuple(dt.date(2026, 1, d) for d in (1, 2, 5, 6, 7, 8, 9, 12)))
    rows = jobs.R.billing_report(x.ledger, x.items, x.depositors, x.units, x.lists, w)
    condensed = jobs.R.condensed_billing(x.ledger, x.items, x.depositors, x.lists, w)
    assert jobs.R.daily_totals(condensed, w).collect() == A.billing_daily(rows).collect()
    assert A.billing_totals(condensed).collect() == A.billing_totals(rows).collect()
