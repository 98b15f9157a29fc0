"""Snapshot publishing, run log, freshness state and age wording."""

import datetime as dt
import os

import pytest
from conftest import data_dir
from fixtures import MiniExtract, standard, ts
from pyspark.sql import functions as F

from coldledger import jobs
from coldledger.operators.ledger import unique_by_repeats, unique_entries
from coldledger.operators.summaries import totals_of_days
from coldledger.plans import freshness, refresh
from coldledger.plans.params import DEFAULT_NOW, ReportWindow, rolling_window
from coldledger.plans.refresh import (append_log, current_snapshot, nightly_refresh, publish, read_log,
                                      read_published, replace_report)

NOW = dt.datetime(2026, 7, 1, 6, 0, 0)


def test_publish_switches_all_reports_at_once(spark, tmp_path):
    store = str(tmp_path / "store")
    folder = data_dir("sf0.001")
    first = {"throughput": jobs.throughput_report(spark, folder), "utilization": jobs.utilization_report(spark, folder)}
    run1 = publish(spark, store, first)
    assert current_snapshot(spark, store) == run1
    n1 = read_published(spark, store, "throughput").count()
    short = {"throughput": first["throughput"].limit(3), "utilization": first["utilization"].limit(2)}
    run2 = publish(spark, store, short)
    assert current_snapshot(spark, store) == run2
    assert read_published(spark, store, "throughput").count() == 3
    assert read_published(spark, store, "throughput", run1).count() == n1
    assert read_published(spark, store, "throughput").columns == first["throughput"].columns


def test_failed_refresh_keeps_previous_reports_and_logs_failure(spark, tmp_path):
    store = str(tmp_path / "store")
    folder = data_dir("sf0.001")
    counts = nightly_refresh(spark, folder, store, rolling_window("2026-06-30"), ran_at=NOW)
    good = current_snapshot(spark, store)
    assert {r["report"] for r in counts.collect()} == {"billing", "utilization", "item_master", "throughput", "billing2"}
    with pytest.raises(Exception):
        nightly_refresh(spark, str(tmp_path / "no-such-extract"), store, rolling_window("2026-06-30"), ran_at=NOW)
    assert current_snapshot(spark, store) == good
    log = read_log(spark, f"{store}/log").orderBy("id").collect()
    assert [(r["id"], r["status"]) for r in log] == [(1, "success"), (2, "failed")]
    assert log[1]["billing_rows"] is None and log[1]["error"]
    assert log[0]["billing_rows"] == read_published(spark, store, "billing").count()


def test_failure_while_counting_publishes_nothing(spark, tmp_path, monkeypatch):
    store, folder, message = str(tmp_path / "store"), data_dir("sf0.001"), "no count " * 1000
    publish(spark, store, {"throughput": jobs.throughput_report(spark, folder).limit(3)})
    before = current_snapshot(spark, store)

    def fail(*_):
        raise RuntimeError(message)

    monkeypatch.setattr(refresh, "written_counts", fail)
    with pytest.raises(RuntimeError):
        nightly_refresh(spark, folder, store, rolling_window("2026-06-30"), ran_at=NOW)
    assert current_snapshot(spark, store) == before and read_published(spark, store, "throughput").count() == 3
    assert [(r["status"], r["error"]) for r in read_log(spark, f"{store}/log").collect()] == [("failed", message)]


def test_replacing_one_report_writes_only_that_one(spark, tmp_path):
    store, folder = str(tmp_path / "store"), data_dir("sf0.001")
    rows = jobs.throughput_report(spark, folder)
    publish(spark, store, {"throughput": rows.limit(3), "utilization": jobs.utilization_report(spark, folder).limit(2)})
    run = replace_report(spark, store, "throughput", rows.limit(5))
    assert os.listdir(f"{store}/snapshots/{run}") == ["throughput"]
    assert read_published(spark, store, "throughput").count() == 5
    assert read_published(spark, store, "utilization").count() == 2


def test_log_append_gives_consecutive_ids(spark, tmp_path):
    path = str(tmp_path / "log")
    assert append_log(spark, path, NOW, "success", {"billing": 5}) == 1
    assert append_log(spark, path, NOW, "success", {"billing": 5}) == 2
    rows = read_log(spark, path).orderBy("id").collect()
    assert [r["id"] for r in rows] == [1, 2] and rows[0]["billing_rows"] == 5 and rows[0]["billing2_rows"] is None


@pytest.mark.parametrize("rows,state", [
    ([], "unknown"),
    ([(1, NOW - dt.timedelta(hours=1), "failed")], "fail"),
    ([(1, NOW - dt.timedelta(hours=1), "success (sample data)")], "fail"),
    ([(1, NOW - dt.timedelta(hours=31), "success")], "stale"),
    ([(1, NOW - dt.timedelta(hours=1), "success"), (2, NOW - dt.timedelta(hours=40), "success")], "stale"),
    ([(1, NOW - dt.timedelta(hours=1), "success")], "ok"),
])
def test_refresh_state(spark, rows, state):
    x = MiniExtract(spark)
    x.add("refresh_history", *[(i, t, s, None, None, None, None, None, None) for i, t, s in rows])
    got = freshness.refresh_state(x.refresh_history, NOW).collect()
    assert len(got) == 1 and got[0]["state"] == state


@pytest.mark.parametrize("ago,text", [
    (dt.timedelta(seconds=20), "just now"),
    (dt.timedelta(seconds=30), "1 min ago"),
    (dt.timedelta(minutes=59, seconds=29), "59 min ago"),
    (dt.timedelta(minutes=59, seconds=30), "1 hr ago"),
    (dt.timedelta(hours=23, minutes=29), "23 hr ago"),
    (dt.timedelta(hours=23, minutes=30), "yesterday"),
    (dt.timedelta(hours=36), "2 days ago"),
])
def test_age_text(spark, ago, text):
    df = spark.createDataFrame([(NOW - ago,)], "ran_at timestamp_ntz")
    assert df.select(freshness.age_text(F.col("ran_at"), NOW)).first()[0] == text


def test_default_now_is_used_by_job(spark):
    assert jobs.refresh_state(spark, data_dir("sf0.001"), DEFAULT_NOW).count() == 1


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_clean_ledger_holds_first_copies(spark, tmp_path, size):
    ledger = jobs.Extract(spark, data_dir(size)).ledger
    want = sorted(map(repr, unique_entries(ledger, ledger.columns).collect()))
    for most in (0, 10**6):
        clean = refresh.clean_ledger_table(spark, ledger, str(tmp_path / f"clean-{most}"), most_repeated=most)
        assert sorted(map(repr, clean.collect())) == want
    plan = unique_by_repeats(ledger, ledger.columns, ledger.select("entry_no").limit(5))._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan


def test_choices_are_not_gathered_in_one_task(spark, tmp_path):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")  # else a table as small as this one fits in one file
    try:
        run = publish(spark, str(tmp_path), {"throughput": jobs.throughput_report(spark, data_dir("sf0.001"))})
    finally:
        spark.conf.set(name, before)
    files = os.listdir(refresh._summary_path(str(tmp_path), run, "throughput", "choices"))
    assert sum(f.endswith(".parquet") for f in files) > 1


def test_published_throughput_lists_its_choices_from_several_tasks(spark, tmp_path):
    name, folder, store = "spark.sql.adaptive.coalescePartitions.enabled", data_dir("sf0.001"), str(tmp_path)
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        rows = jobs.publish_throughput(spark, folder, store)
    finally:
        spark.conf.set(name, before)
    listed = refresh.published_choices(spark, store, "throughput")
    assert len(listed.inputFiles()) > 1
    assert sorted(map(str, listed.collect())) == sorted(map(str, refresh.choices(rows, "throughput").collect()))


@pytest.mark.parametrize("billing_days", [None, tuple(dt.date(2026, 1, 28) + dt.timedelta(days=d) for d in (0, 1, 3, 4, 8, 9))])
def test_billing_is_stored_without_a_row_for_each_day(spark, tmp_path, billing_days):
    x, store, window = standard(spark), str(tmp_path), ReportWindow(dt.date(2026, 1, 27), dt.date(2026, 2, 8), billing_days)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-02"), 10)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-30"), -4, "Sale")
    x.entry("I4", "C2", "L2", "DRY", ts("2026-01-29"), 7, pallets=1)
    x.entry("I4", "C2", "L2", "DRY", ts("2026-02-05"), -7, "Sale", pallets=1)
    refresh.nightly_refresh(spark, x.df, store, window)
    rows = refresh.build_reports(spark, refresh.Extract(spark, x.df), window)["billing"]
    whole = sorted(map(str, refresh.conform(rows, refresh.REPORTS["billing"].schema).collect()))
    assert sorted(map(str, read_published(spark, store, "billing").collect())) == whole
    assert 0 < refresh.read_stretches(spark, store, "billing").count() < len(whole)
    listed = refresh.published_choices(spark, store, "billing")
    assert sorted(map(str, listed.collect())) == sorted(map(str, refresh.choices(rows, "billing").collect()))

    def totals(days):
        return sorted(map(str, totals_of_days(days, "Date").collect()))

    assert totals(refresh.published_days(spark, store, "billing")) == totals(refresh.day_figures(rows))
