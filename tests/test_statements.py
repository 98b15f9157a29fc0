"""Monthly statements, restated days, stock ageing, published headlines and the copied extract."""

import datetime as dt
from collections import defaultdict

import pytest
from conftest import data_dir
from fixtures import D, standard, ts
from pyspark.sql import functions as F

from coldledger import jobs
from coldledger.operators.ledger import KEYS
from coldledger.plans.extract import current_extract


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_statement_adds_up_the_daily_balances(spark, size):
    folder, month = data_dir(size), F.trunc("TxnDate", "month").alias("month")
    days = jobs.ledger_running(spark, folder).where("LocationCode IS NOT NULL AND StorageType IS NOT NULL")
    want = days.groupBy(month, *KEYS).agg(
        F.min_by("Opening", "TxnDate").alias("o"), F.sum("InQty").alias("i"), F.sum("OutQty").alias("u"),
        F.max_by("Closing", "TxnDate"), F.max("Closing"), F.sum("Closing"),
    ).where("o != 0 OR i != 0 OR u != 0")
    got = jobs.billing_monthly_statement(spark, folder).select(
        "month", "item_no", "customer_no", "location_code", "storage_type",
        "opening", "inward", "outward", "closing", "peak", "stock_days")
    got, want = sorted(map(tuple, got.collect())), sorted(map(tuple, want.collect()))
    assert got and got == want


def test_statement_by_hand(spark):
    x = standard(spark)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-30"), 96)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-02-02"), -48, "Sale")
    x.entry("I4", "C2", "L1", "DRY", ts("2026-02-27"), -5, "Sale")
    got = jobs.billing_monthly_statement(spark, x.df, date_from="2026-01-10", date_to="2026-02-28").drop("storage_type")
    assert sorted(map(tuple, got.collect())) == [
        (dt.date(2026, 1, 1), "C1", "Acme Foods", "L1", "I1", 0, 96, 0, 96, 96, 192, 4.0),
        (dt.date(2026, 2, 1), "C1", "Acme Foods", "L1", "I1", 96, 0, 48, 48, 96, 96 + 27 * 48, 29.0),
        (dt.date(2026, 2, 1), "C2", None, "L1", "I4", 0, 0, 5, -5, 0, -10, None),
    ]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_restatements_compare_two_reports(spark, size):
    folder, at = data_dir(size), dt.datetime(2026, 6, 1)

    def report(known):
        def read(name):
            rows = spark.read.parquet(f"{folder}/{name}.parquet")
            return rows.where(F.col("extracted_at") < F.lit(at)) if known and name == "ledger_entries" else rows

        rows = jobs.billing_report(spark, read, date_from="2025-05-26", date_to="2026-05-31").select(
            "Date", "Item_No", "Customer No", "Location Code", "StorageType", "Opening", "In Quantity", "Out Quantity", "Closing")
        return {tuple(r)[:5]: tuple(r)[5:] for r in rows.collect()}

    before, after, none = report(True), report(False), (0, 0, 0, 0)
    want = {k: (before.get(k, none), after.get(k, none)) for k in before.keys() | after.keys()}
    got = {tuple(r)[:5]: (tuple(r)[5::2], tuple(r)[6::2]) for r in jobs.billing_restatements(spark, folder).collect()}
    assert got == {k: v for k, v in want.items() if v[0] != v[1]}
    assert got or size == "odd"
    assert jobs.billing_restatements(spark, folder, dt.datetime(2027, 1, 1)).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_ageing_against_a_plain_count_back(spark, size):
    folder, as_of = data_dir(size), dt.date(2026, 6, 30)
    entries = {}
    for r in sorted(spark.read.parquet(f"{folder}/ledger_entries.parquet").collect(), key=lambda r: r["extracted_at"]):
        entries.setdefault(r["entry_no"], r)
    groups = defaultdict(list)
    for r in entries.values():
        if r["posting_date"].date() <= as_of:
            groups[r["item_no"], r["customer_no"], r["location_code"], r["storage_type"]].append(r)
    want = defaultdict(D(0).__class__)
    for key, rows in groups.items():
        open_ = sum(r["quantity"] for r in rows)
        for r in sorted(rows, key=lambda r: r["posting_date"].date(), reverse=True):
            part = min(max(r["quantity"], 0), max(open_, 0))
            if part:
                want[*key, r["posting_date"].date()] += part
                open_ -= part
    got = jobs.stock_ageing(spark, folder).collect()
    assert {tuple(r)[:5]: r["quantity_left"] for r in got} == want and len(got) == len(want)
    assert all(r["age_days"] == (as_of - r["received_on"]).days for r in got)


def test_headlines_come_from_the_published_reports(spark, tmp_path):
    x, store, window = standard(spark), str(tmp_path), {"date_from": "2026-01-01", "date_to": "2026-01-03"}
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-02"), 48)
    jobs.publishing.publish(spark, store, jobs.reports(spark, x.df, **window))
    got = {(r["page"], r["figure"]): r["value"] for r in jobs.published_headlines(spark, store).collect()}
    assert len(got) == 20
    assert got["billing", "total_in"] == 48 and got["billing", "active_items"] == 1
    assert got["billing2", "total_in"] is None and got["utilization", "frozen_pct"] is None


def test_jobs_run_on_the_copied_extract(spark, tmp_path):
    x, store, window = standard(spark), str(tmp_path), {"date_from": "2026-01-01", "date_to": "2026-01-31"}
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-02"), 48)
    assert jobs.source_extract(spark, x.df, store).count() == 8
    copied = jobs.billing_monthly_statement(spark, current_extract(spark, store), **window).collect()
    assert copied == jobs.billing_monthly_statement(spark, x.df, **window).collect() and len(copied) == 1


def test_repeated_extracts_equal_one_full_copy(spark, tmp_path):
    x, store, asked = standard(spark), str(tmp_path), []
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-02"), 48)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-20"), 5)

    def source(name):
        rows = x.df(name)
        return rows.withColumn("quantity", seen(F.col("entry_no"), F.col("quantity"))) if name == "ledger_entries" else rows

    counter = spark.sparkContext.accumulator(0)

    @F.udf("decimal(18,4)")
    def seen(entry_no, quantity):
        counter.add(1)
        return quantity

    for _ in range(3):
        jobs.source_extract(spark, source, store, overlap_days=5)
        asked.append(counter.value)
        copied = spark.read.parquet(f"{current_extract(spark, store)}/ledger_entries.parquet")
        assert sorted(map(tuple, copied.collect())) == sorted(map(tuple, x.ledger.collect()))
        # A late posting, and a row of a night already copied.
        x.entry("I4", "C2", "L2", "DRY", ts("2026-01-01"), 7, extracted=ts("2026-01-22"))
        x.entry("I4", "C2", "L2", "DRY", ts("2026-01-19"), 8, extracted=ts("2026-01-21"))
    assert asked == [2, 2 + 3, 2 + 3 + 5]  # the row of 3 January is asked for once


def test_failed_copy_leaves_the_previous_extract(spark, tmp_path):
    x, store = standard(spark), str(tmp_path)
    x.add("depositors", ("C1", "Acme Foods"))
    first = {r["table_name"]: tuple(r)[1:] for r in jobs.source_extract(spark, x.df, store).collect()}
    assert first["depositors"] == (4, 3) and first["ledger_entries"] == (0, 0) and len(first) == 8
    folder = current_extract(spark, store)

    def stops(name):
        if name == "unit_conversions":
            raise ConnectionError(name)
        return x.df(name)

    with pytest.raises(ConnectionError):
        jobs.source_extract(spark, stops, store)
    assert current_extract(spark, store) == folder
    again = jobs.source_extract(spark, folder, store)
    assert {r["table_name"]: tuple(r)[1:] for r in again.collect()} == first
    assert current_extract(spark, store) != folder


def test_restatements_keep_no_row_for_each_day_before_they_differ(spark):
    x = standard(spark)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-02"), 10, extracted=ts("2026-01-03"))
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-05-30"), 5, extracted=ts("2026-06-02"))
    days = jobs.billing_restatements(spark, x.df)
    assert sorted((r["txn_date"].day, r["closing_before"], r["closing_after"]) for r in days.collect()) == [(30, 10, 15), (31, 10, 15)]
    plan = days._jdf.queryExecution().optimizedPlan().toString()
    # Days are listed last, after everything that is grouped or sorted.
    assert plan.index("explode(") < plan.index("Window") and plan.count("explode(") == 1
