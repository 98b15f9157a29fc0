"""The ledger stream counts each entry once, across files, micro-batches and restarts."""

import datetime as dt
import os

import pyarrow.parquet as pq
from fixtures import standard, ts
from pyspark.sql import functions as F

from coldledger.operators import reports as R
from coldledger.plans.ingest import first_copies
from coldledger.plans.params import ReportWindow
from coldledger.streaming import ledger_stream
from coldledger.streaming.ledger_stream import (run_ledger_stream, stream_balance, stream_ledger,
                                                stream_throughput, unseen)


def _land(ledger, landing, nights):
    """Write each extract night as one file, stamped so the stream reads them in night order."""
    for night in nights:
        table = ledger.where(F.to_date("extracted_at") == night).toArrow()
        path = os.path.join(landing, f"{night.isoformat()}.parquet")
        pq.write_table(table, path)
        stamp = dt.datetime(night.year, night.month, night.day, 3, tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))


def test_stream_survives_restart_and_counts_entries_once(spark, tmp_path):
    x = standard(spark)
    nights = [dt.date(2026, 1, d) for d in range(1, 6)]
    rows = []
    for i, n in enumerate(nights):
        night = dt.datetime.combine(n, dt.time(2))
        rows.append(x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-01") + dt.timedelta(days=i), 10 + i,
                            pallets=1, extracted=night))
        rows.append(x.entry("I4", "C2", "L2", "DRY", ts("2025-12-01"), -2, "Sale", pallets=-0.5, extracted=night))
    # re-deliveries of the first two entries in later nights
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-01"), 10, pallets=1,
            extracted=dt.datetime(2026, 1, 4, 2), entry_no=rows[0])
    x.entry("I4", "C2", "L2", "DRY", ts("2025-12-01"), -2, "Sale", pallets=-0.5,
            extracted=dt.datetime(2026, 1, 5, 2), entry_no=rows[1])
    ledger = x.ledger
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    store = str(tmp_path / "store")
    _land(ledger, landing, nights[:2])
    run_ledger_stream(spark, landing, store, max_files_per_trigger=1)
    _land(ledger, landing, nights[2:])
    run_ledger_stream(spark, landing, store, max_files_per_trigger=2)  # restart from the checkpoint

    got = sorted(tuple(r) for r in stream_ledger(spark, store).collect())
    want = first_copies(ledger).where(F.col("reason").isNull()).select(
        "entry_no", "item_no", "customer_no", "location_code", "storage_type", "posting_date", "entry_type",
        "quantity", "quantity_in_pallets", "document_no", F.col("first_extracted_at").alias("extracted_at"))
    assert got == sorted(tuple(r) for r in want.collect())

    bal = {r["item_no"]: r for r in stream_balance(spark, store).collect()}
    assert bal["I1"]["balance"] == sum(10 + i for i in range(5)) and bal["I1"]["entries"] == 5
    assert bal["I4"]["balance"] == -10 and bal["I4"]["outward"] == 10

    w = ReportWindow(dt.date(2025, 11, 1), dt.date(2026, 1, 31))
    live = stream_throughput(spark, store, w, x.sites, x.depositors)
    batch = R.throughput_report(ledger, x.sites, x.depositors, w)
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, batch.collect()))


def test_stored_history_is_not_shuffled(spark, tmp_path):
    spark.range(100_000).select(F.col("id").alias("entry_no")).write.parquet(str(tmp_path / "stored"))
    spark.range(99_990, 100_010).select(F.col("id").alias("entry_no")).write.parquet(str(tmp_path / "batch"))
    new = unseen(spark.read.parquet(str(tmp_path / "batch")), spark.read.parquet(str(tmp_path / "stored")))
    plan = new._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin [entry_no" in plan and "LeftSemi" in plan
    assert sorted(r[0] for r in new.collect()) == list(range(100_000, 100_010))


def test_large_batches_are_not_broadcast(spark, tmp_path):
    spark.range(100_000).select(F.col("id").alias("entry_no")).write.parquet(str(tmp_path / "stored"))
    spark.range(99_990, 100_010).select(F.col("id").alias("entry_no")).write.parquet(str(tmp_path / "batch"))
    new = unseen(spark.read.parquet(str(tmp_path / "batch")), spark.read.parquet(str(tmp_path / "stored")), few=False)
    assert "Broadcast" not in new._jdf.queryExecution().sparkPlan().toString()
    assert sorted(r[0] for r in new.collect()) == list(range(100_000, 100_010))


def _redelivered(spark, tmp_path, monkeypatch):
    """An entry that comes again with a second night, whose batch counts as large."""
    monkeypatch.setattr(ledger_stream, "MOST_SENT", 1)
    x, nights = standard(spark), [dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
    first, second = (dt.datetime.combine(n, dt.time(2)) for n in nights)
    no = x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-01"), 10, pallets=1, extracted=first)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-01"), 10, pallets=1, extracted=second, entry_no=no)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-02"), 5, pallets=1, extracted=second)
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    os.makedirs(landing)
    _land(x.ledger, landing, nights)
    sent = []
    kept = ledger_stream.unseen
    monkeypatch.setattr(ledger_stream, "unseen", lambda batch, stored, few: sent.append(few) or kept(batch, stored, few))
    run_ledger_stream(spark, landing, store, max_files_per_trigger=1)
    assert sent == [False]
    return store, first, second


def test_balance_counts_repeats_once_in_large_batches(spark, tmp_path, monkeypatch):
    store, _, _ = _redelivered(spark, tmp_path, monkeypatch)
    assert [(r["balance"], r["entries"]) for r in stream_balance(spark, store).collect()] == [(15, 2)]


def test_ledger_keeps_first_arrivals_in_large_batches(spark, tmp_path, monkeypatch):
    store, first, second = _redelivered(spark, tmp_path, monkeypatch)
    assert sorted((r["quantity"], r["extracted_at"]) for r in stream_ledger(spark, store).collect()) == [(5, second), (10, first)]


def test_files_of_a_batch_do_not_grow_with_its_tasks(spark, tmp_path):
    x, night = standard(spark), dt.date(2026, 1, 1)
    for band in range(3):
        for i in range(40):
            x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-01"), 1, pallets=1, extracted=dt.datetime.combine(night, dt.time(2)),
                    entry_no=(band << ledger_stream.BAND_BITS) + i)
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    os.makedirs(landing)
    _land(x.ledger, landing, [night])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small data keeps its eight tasks
    try:
        run_ledger_stream(spark, landing, store)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    bands = sorted(f.parent.name for f in (tmp_path / "store" / "entries").rglob("*.parquet"))
    assert bands == ["band=0", "band=1", "band=2"]
    assert [(r["balance"], r["entries"]) for r in stream_balance(spark, store).collect()] == [(120, 120)]


def test_only_files_of_touched_bands_are_listed(spark, tmp_path):
    path = str(tmp_path / "entries")
    rows = spark.range(12).select(F.col("id").alias("entry_no"), (F.col("id") % 2).alias("epoch"), F.expr("id div 4").alias("band"))
    rows.write.partitionBy("epoch", "band").parquet(path)
    stored = ledger_stream.stored_numbers(spark, path, [1, 2, 7], 1)
    assert {f.split("/")[-2] for f in stored.inputFiles()} == {"band=1", "band=2"}
    assert sorted(r[0] for r in stored.collect()) == [4, 6, 8, 10]
    assert ledger_stream.stored_numbers(spark, path, [7], 1).collect() == []


def test_batch_of_repeats_changes_nothing(spark, tmp_path):
    x, nights = standard(spark), [dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
    first, second = (dt.datetime.combine(n, dt.time(2)) for n in nights)
    no = x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-01"), 10, pallets=1, extracted=first)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-01"), 10, pallets=1, extracted=second, entry_no=no)
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    os.makedirs(landing)
    _land(x.ledger, landing, nights)
    run_ledger_stream(spark, landing, store, max_files_per_trigger=1)
    assert [(r["balance"], r["entries"]) for r in stream_balance(spark, store).collect()] == [(10, 1)]
    assert [r["extracted_at"] for r in stream_ledger(spark, store).collect()] == [first]
