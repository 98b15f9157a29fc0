"""Physical plan shapes the jobs rely on at scale."""

import re

from conftest import data_dir

from coldledger.operators import ledger as L
from coldledger.operators import reports as R
from coldledger.plans.params import DEFAULT_WINDOW as W
from coldledger.sources.tables import Extract


def plan_text(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def shuffles(text: str) -> int:
    return len(re.findall(r"Exchange (?:hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", text))


def _clean(spark, tmp_path):
    x = Extract(spark, data_dir("sf0.001"))
    path = str(tmp_path / "clean")
    L.unique_entries(x.ledger, x.ledger.columns).write.parquet(path)
    return x, spark.read.parquet(path)


def test_billing_shuffles_only_twice_on_a_clean_ledger(spark, tmp_path):
    x, clean = _clean(spark, tmp_path)
    text = plan_text(R.billing_report(clean, x.items, x.depositors, x.units, x.lists, W, deduplicated=True))
    # one aggregation shuffle (after map-side partial sums) and one spread of segment rows;
    # dimension lists and lookups are broadcast
    assert shuffles(text.split("BroadcastExchange")[0]) <= 2
    assert "partial_sum" in text
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_window_bounds_reach_the_scan(spark, tmp_path):
    x, clean = _clean(spark, tmp_path)
    df = R.throughput_report(clean, x.sites, x.depositors, W, deduplicated=True)
    text = plan_text(df)
    assert "GreaterThanOrEqual(posting_date,2025-05-26T00:00)" in text
    assert "LessThan(posting_date,2026-07-01T00:00)" in text


def test_raw_extract_dedups_before_filtering(spark):
    x = Extract(spark, data_dir("sf0.001"))
    text = plan_text(L.qualifying_entries(x.ledger, x.items, x.lists, "billing_customers", W.date_to))
    agg = text.find("min_by")
    semi = text.find("LeftSemi")
    assert agg != -1 and semi != -1 and semi < agg  # the semi joins sit above the dedup in the tree


def test_large_ledgers_are_grouped_by_more_tasks(spark, monkeypatch):
    ledger = spark.read.parquet(f"{data_dir('sf0.001')}/ledger_entries.parquet")
    few = L.unique_entries(ledger, ledger.columns)
    monkeypatch.setattr(L, "ENTRY_BYTES_A_TASK", 1000)
    many = L.unique_entries(ledger, ledger.columns)
    assert many.rdd.getNumPartitions() == L.partitions_for(ledger) > 8
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))
