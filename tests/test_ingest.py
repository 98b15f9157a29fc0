"""Ledger validation, batch merges (cut-independence, idempotency, restarts) and dimension loads."""

import datetime as dt
import os

import pytest
from conftest import data_dir
from fixtures import MiniExtract, standard, ts
from pyspark.sql import functions as F

from coldledger import jobs
from coldledger.plans import ingest
from coldledger.plans.ingest import (CLEAN_COLUMNS, DimensionKeyError, first_copies, ingest_ledger,
                                     load_dimensions, merge_batches, merged_ledger)
from coldledger.sources.tables import SCHEMAS, SchemaMismatch, read_table


def _nightly_ledger(spark):
    x = standard(spark)
    night = [dt.datetime(2026, 1, d, 2, 0) for d in range(1, 7)]
    a = x.entry("I1", "C1", "L1", "FROZEN", ts("2025-12-31"), 5, extracted=night[0])
    x.entry("I1", "C1", "L1", "FROZEN", ts("2025-12-31"), 5, extracted=night[3], entry_no=a)  # re-delivered
    x.entry("I1", "C1", "L1", "FROZEN", ts("2025-12-31"), 5, extracted=night[0], entry_no=a)  # same-batch copy
    x.entry("I4", "C2", "L2", "DRY", ts("2025-12-01"), -3, "Sale", extracted=night[1])  # late
    x.entry("I4", "C2", "L2", "DRY", ts("2026-01-02"), 0, extracted=night[2])  # zero quantity
    x.entry("I4", "C2", "L2", "DRY", ts("2026-01-03"), 4, "purchase", extracted=night[3])  # unknown type
    x.entry("I1", None, "L1", "", ts("2026-01-04"), 2, "Transfer", extracted=night[4])
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-05"), 1, extracted=night[5])
    return x.ledger


def _rows(df):
    return sorted(tuple(r) for r in df.select(*CLEAN_COLUMNS, "first_extracted_at", "last_extracted_at").collect())


def test_batch_cuts_and_reruns_give_the_same_ledger(spark, tmp_path):
    ledger = _nightly_ledger(spark)
    once = str(tmp_path / "once")
    merge_batches(spark, once, ledger)
    want = _rows(merged_ledger(spark, once))
    assert len(want) == 4
    stepwise = str(tmp_path / "steps")
    for day in range(1, 7):
        merge_batches(spark, stepwise, ledger, through_day=dt.date(2026, 1, day))
    assert _rows(merged_ledger(spark, stepwise)) == want
    assert merge_batches(spark, stepwise, ledger) == []
    assert _rows(merged_ledger(spark, stepwise)) == want
    first = {r["entry_no"]: r for r in merged_ledger(spark, once).collect()}[1]
    assert first["first_extracted_at"] == dt.datetime(2026, 1, 1, 2) and first["last_extracted_at"] == dt.datetime(2026, 1, 4, 2)


def test_copies_that_differ_in_validity(spark, tmp_path):
    x = MiniExtract(spark)
    night = [dt.datetime(2026, 1, d, 2, 0) for d in range(1, 6)]
    # Made-up deliveries: the first copy of entry 1 is invalid, a later one of entry 2.
    x.entry("I1", "C1", "L1", "FROZEN", ts("2025-12-31"), 0, extracted=night[0], entry_no=1)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2025-12-31"), 5, extracted=night[1], entry_no=1)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2025-12-31"), 7, extracted=night[1], entry_no=2)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2025-12-31"), 0, extracted=night[3], entry_no=2)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2025-12-31"), 9, extracted=night[4], entry_no=3)
    merge_batches(spark, str(tmp_path / "once"), x.ledger)
    want = _rows(merged_ledger(spark, str(tmp_path / "once")))
    assert [(r[0], r[-2], r[-1]) for r in want] == [(2, night[1], night[3]), (3, night[4], night[4])]
    for most_runs in (30, 2):
        store = str(tmp_path / f"most-{most_runs}")
        for day in range(1, 6):
            merge_batches(spark, store, x.ledger, through_day=dt.date(2026, 1, day), most_runs=most_runs)
        assert _rows(merged_ledger(spark, store)) == want
        assert [(r["entry_no"], r["reason"]) for r in ingest.merged_quarantine(spark, store).collect()] == [(1, "zero_quantity")]
        assert merge_batches(spark, store, x.ledger) == []
        assert len(ingest._live_runs(spark, store)) == (4 if most_runs == 30 else 2)  # no rows on the third night


def test_a_night_delivered_in_parts_gives_the_same_ledger(spark, tmp_path):
    ledger = _nightly_ledger(spark).withColumn("extracted_at", F.lit(dt.datetime(2026, 1, 1, 2)).cast("timestamp_ntz"))
    once, parts = str(tmp_path / "once"), str(tmp_path / "parts")
    merge_batches(spark, once, ledger)
    odd = F.col("entry_no") % 2 == 1
    for delivery in (ledger.where(odd), ledger.where(~odd), ledger, ledger.where(odd)):
        merge_batches(spark, parts, delivery)
    assert _rows(merged_ledger(spark, parts)) == _rows(merged_ledger(spark, once))
    assert merge_batches(spark, parts, ledger) == []


def test_restart_after_partial_write(spark, tmp_path):
    ledger = _nightly_ledger(spark)
    store = str(tmp_path / "store")
    merge_batches(spark, store, ledger, through_day=dt.date(2026, 1, 3))
    # stand-in for a run killed mid-write: rows of night 4 on disk, no commit
    partial = first_copies(ledger.where(F.to_date("extracted_at") == dt.date(2026, 1, 4)))
    partial.where(F.col("reason").isNull()).select(
        *CLEAN_COLUMNS, "first_extracted_at", "last_extracted_at").write.parquet(f"{store}/entries/run=stopped")
    before = _rows(merged_ledger(spark, store))
    assert all(r[-2] < dt.datetime(2026, 1, 4) for r in before)  # uncommitted night not visible
    merge_batches(spark, store, ledger)
    clean = str(tmp_path / "clean")
    merge_batches(spark, clean, ledger)
    assert _rows(merged_ledger(spark, store)) == _rows(merged_ledger(spark, clean))


def test_ingest_splits_every_entry_once(spark, tmp_path):
    folder = data_dir("sf0.001")
    clean, quarantine = ingest_ledger(spark, read_table(spark, folder, "ledger_entries"), str(tmp_path / "a"))
    raw = read_table(spark, folder, "ledger_entries").select("entry_no").distinct()
    c = {r[0] for r in clean.select("entry_no").collect()}
    q = {r[0] for r in quarantine.select("entry_no").collect()}
    assert not (c & q) and (c | q) == {r[0] for r in raw.collect()}
    first_run = sorted(map(tuple, clean.collect()))
    again, _ = ingest_ledger(spark, read_table(spark, folder, "ledger_entries"), str(tmp_path / "a"))
    assert sorted(map(tuple, again.collect())) == first_run


def test_quarantine_reasons(spark, tmp_path):
    _, quarantine = ingest_ledger(spark, _nightly_ledger(spark), str(tmp_path / "q"))
    assert sorted(r["reason"] for r in quarantine.collect()) == ["unknown_entry_type", "zero_quantity"]


def test_strict_read_rejects_a_wrong_schema(spark, tmp_path):
    folder = str(tmp_path / "extract")
    spark.createDataFrame([(1, "x")], "entry_no string, item_no string").write.parquet(f"{folder}/ledger_entries.parquet")
    with pytest.raises(SchemaMismatch):
        jobs.ledger_ingest(spark, folder, str(tmp_path / "out"))


def test_dimension_load_fails_on_duplicate_unit_key(spark, tmp_path):
    x = standard(spark)
    x.add("unit_conversions", ("I1", "PALLET", None))
    x.add("calendar_days", (dt.date(2026, 1, 1), 2026, 10), (dt.date(2026, 1, 3), 2026, 10))
    folder = str(tmp_path / "extract")
    for name in SCHEMAS:
        x.df(name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    with pytest.raises(DimensionKeyError):
        load_dimensions(spark, folder, str(tmp_path / "dims"))
    fixed = MiniExtract(spark)
    fixed.rows = {k: v for k, v in x.rows.items()}
    fixed.rows["unit_conversions"] = [r for r in x.rows["unit_conversions"] if r[2] is not None]
    folder2 = str(tmp_path / "extract2")
    for name in SCHEMAS:
        fixed.df(name).write.parquet(os.path.join(folder2, f"{name}.parquet"))
    checks = {(r["table_name"], r["check"]): r["violations"] for r in load_dimensions(spark, folder2, str(tmp_path / "d2")).collect()}
    assert checks[("calendar_days", "missing_date")] == 1
    assert checks[("report_lists", "duplicate_key")] == 1
    assert checks[("unit_conversions", "duplicate_key")] == 0
