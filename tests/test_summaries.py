"""Summaries without a SQL statement: approximate totals, published reports, page ranges."""

import datetime as dt

from conftest import data_dir
from pyspark.sql import functions as F

from coldledger import jobs
from coldledger.operators import summaries as A
from coldledger.plans.params import default_page_range, rolling_window
from coldledger.plans.refresh import nightly_refresh, read_published


def test_approximate_totals_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = jobs.billing_totals(spark, folder).first()
    approx = jobs.billing_totals_approx(spark, folder).first()
    assert approx["total_in"] == exact["total_in"] and approx["total_out"] == exact["total_out"]
    for c in ("active_items", "active_customers"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]


def test_published_reports_equal_the_jobs(spark, tmp_path):
    folder = data_dir("odd")
    store = str(tmp_path / "store")
    nightly_refresh(spark, folder, store, rolling_window("2026-06-30"), ran_at=dt.datetime(2026, 7, 1, 3))
    for name, job in (("billing", jobs.billing_report), ("throughput", jobs.throughput_report),
                      ("item_master", jobs.item_master_report), ("billing2", jobs.billing_gu_report)):
        got = sorted(map(tuple, read_published(spark, store, name).collect()), key=repr)
        want = sorted(map(tuple, job(spark, folder).collect()), key=repr)
        assert got == want, name


def test_default_page_range():
    r = default_page_range("2026-06-30")
    assert (r.date_from, r.date_to, r.days) == (dt.date(2026, 5, 31), dt.date(2026, 6, 30), 31)


def test_totals_of_any_range_come_from_the_sketches(spark, tmp_path):
    folder, store = data_dir("sf0.001"), str(tmp_path)
    whole = jobs.billing_report(spark, folder)
    jobs.publishing.publish(spark, store, {"billing": whole.where("Date < '2026-06-01'")})
    jobs.publishing.replace_report(spark, store, "billing", whole)
    report = jobs.publishing.read_published(spark, store, "billing").cache()
    for start, end in (("2025-05-26", "2026-06-30"), ("2026-01-15", "2026-02-20"), ("2026-06-30", "2026-06-30"), ("2027-01-01", "2027-02-01")):
        exact = A.billing_totals(report.where(F.col("Date").between(start, end))).first()
        got = jobs.billing_range_totals(spark, None, start, end, store=store).first()
        assert got[:2] == exact[:2]
        assert all(abs((a or 0) - b) <= 0.05 * b for a, b in zip(got[2:], exact[2:], strict=True))
    months = {r["month"]: r["total_in"] for r in jobs.billing_totals_monthly(spark, folder).collect()}
    want = report.groupBy(F.trunc("Date", "month")).agg(F.sum("In Quantity")).collect()
    assert months == {r[0]: r[1] for r in want}
