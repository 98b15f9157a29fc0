"""An incremental refresh against full rebuilds, after new, late and repeated entries."""

import datetime as dt
import os

import pytest
from conftest import data_dir
from fixtures import D, standard, ts
from pyspark.sql import functions as F

from coldledger import jobs
from coldledger.plans.incremental import incremental_refresh, stretch_digests
from coldledger.plans.params import ReportWindow, rolling_window
from coldledger.plans.refresh import build_reports, nightly_refresh, publish, read_log, read_pointer, read_published
from coldledger.plans.registry import REPORTS, conform
from coldledger.sources.tables import Extract


def everything(df):
    return sorted(map(repr, df.collect()))


def rebuilt(spark, base_dir, window):
    return {n: everything(conform(df, REPORTS[n].schema)) for n, df in build_reports(spark, Extract(spark, base_dir), window).items()}


def published(spark, store):
    return {name: everything(read_published(spark, store, name)) for name in REPORTS}


def changes(df):
    return {(r["report"], r["report_date"] and r["report_date"].day): (r["rows"], r["change"]) for r in df.collect()}


def stock(spark):
    x = standard(spark)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-02"), 10)
    x.entry("I4", "G1", "L2", "DRY", ts("2026-01-03"), 7, pallets=1)
    x.add("daily_utilization", *[("NORTH", "C1", "L1", *map(D, (1, 2, 3, 10, 10, 10)), dt.date(2026, 1, d)) for d in range(1, 7)])
    x.add("sku_settings", ("L1", "I1", "", "C1", D(1), D(1), "KG"))
    return x


@pytest.mark.parametrize("billing_days", [None, tuple(dt.date(2026, 1, d) for d in (1, 2, 4, 5, 7, 8))])
def test_late_entries_rewrite_only_what_they_change(spark, tmp_path, billing_days):
    x, store = stock(spark), str(tmp_path)
    windows = [ReportWindow(dt.date(2026, 1, a), dt.date(2026, 1, b), billing_days) for a, b in ((1, 6), (2, 7), (2, 7), (2, 8))]
    first = changes(incremental_refresh(spark, x.df, store, windows[0]))
    assert {change for _, change in first.values()} == {"added"}
    x.entry("I4", "C2", "L1", "DRY", ts("2026-01-05"), 3)  # late, on a listed depositor
    x.entry("I4", "X9", "L1", "DRY", ts("2026-01-03"), 3)  # late, billed by no report
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-02"), 10, extracted=ts("2026-01-06"), entry_no=1)  # a repeat
    got = changes(incremental_refresh(spark, x.df, store, windows[1]))
    assert published(spark, store) == rebuilt(spark, x.df, windows[1])
    assert got["billing", 4][1] == "unchanged" and got["billing", 5] == (2, "changed") and got["billing", 7] == (2, "added")
    assert got["billing2", 5][1] == "unchanged" and got["billing2", 7][1] == "added"
    assert got["throughput", 3] == (2, "changed") and got["throughput", 2][1] == "unchanged" and got["throughput", 5][1] == "added"
    assert got["utilization", 1] == (0, "removed") and got["utilization", 2] == (1, "unchanged")
    assert got["item_master", None] == (1, "unchanged")
    held = read_pointer(spark, store)["reports"]["billing"]
    assert sorted(map(len, held.values())) == ([3, 3] if billing_days is None else [2, 2])
    again = changes(incremental_refresh(spark, x.df, store, windows[2]))
    assert {change for _, change in again.values()} == {"unchanged"}
    assert os.listdir(f"{store}/snapshots/{read_pointer(spark, store)['run']}") == ["item_master"]
    for job in (jobs.meta_customers, jobs.meta_locations, jobs.meta_base_uoms, jobs.customer_search):
        offered = job(spark, None, store=store)
        assert offered.collect() == job(spark, x.df, date_from="2026-01-02", date_to="2026-01-07").collect() or billing_days
        assert all(".choices/" in name for name in offered.inputFiles()) and (job is jobs.customer_search or offered.count())
    x.add("depositors", ("C3", "New"))  # a changed lookup table may touch any date
    x.rows["depositors"][0] = ("C1", "Acme Foods Ltd")
    x.rows["ledger_entries"].pop(0)  # and so may an entry that goes away
    got = changes(incremental_refresh(spark, x.df, store, windows[3]))
    assert published(spark, store) == rebuilt(spark, x.df, windows[3])
    assert got["billing", 5] == (2, "changed") and got["utilization", 2] == (1, "changed")
    log = read_log(spark, f"{store}/log").orderBy("id").collect()
    assert [r["status"] for r in log] == ["success"] * 4 and log[3]["billing_rows"] == read_published(spark, store, "billing").count()


def test_reports_of_a_full_refresh_are_carried_on(spark, tmp_path):
    folder, store = data_dir("sf0.001"), str(tmp_path)
    ledger = spark.read.parquet(f"{folder}/ledger_entries.parquet")
    known = F.col("extracted_at") < F.lit(dt.datetime(2026, 7, 1))

    def earlier(name):
        return ledger.where(known) if name == "ledger_entries" else spark.read.parquet(f"{folder}/{name}.parquet")

    nightly_refresh(spark, earlier, store, rolling_window("2026-06-29"))
    before = {r["Date"]: r["n"] for r in read_published(spark, store, "billing").groupBy("Date").agg(F.count("*").alias("n")).collect()}
    got = incremental_refresh(spark, folder, store, rolling_window("2026-06-30")).where("report = 'billing'").collect()
    assert {r["report_date"] for r in got if r["change"] == "removed"} == {min(before)}
    assert {r["report_date"] for r in got if r["change"] == "added"} == {dt.date(2026, 6, 30)}
    assert published(spark, store)["billing"] == rebuilt(spark, folder, rolling_window("2026-06-30"))["billing"]


def test_failure_keeps_what_is_published(spark, tmp_path):
    x, store = stock(spark), str(tmp_path)
    window = ReportWindow("2026-01-01", "2026-01-06")
    publish(spark, store, build_reports(spark, Extract(spark, x.df), window))
    before = read_pointer(spark, store)

    def stops(name):
        if name == "sku_settings":
            raise ConnectionError(name)
        return x.df(name)

    with pytest.raises(ConnectionError):
        incremental_refresh(spark, stops, store, window)
    assert read_pointer(spark, store) == before
    assert read_log(spark, f"{store}/log").first()["status"] == "failed"


def test_digests_by_date_do_not_depend_on_how_days_share_rows(spark):
    days = [dt.date(2026, 1, d) for d in (1, 2, 3)]
    together = stretch_digests(spark.createDataFrame([(days, "I1", 5)], "Dates array<date>, item string, n int"))
    apart = stretch_digests(spark.createDataFrame([([d], "I1", 5) for d in days], "Dates array<date>, item string, n int"))
    assert together == apart and sorted(together) == [d.isoformat() for d in days]
