"""CSV text rules, distributed line numbering and the single-file writer."""

import csv
import datetime as dt
import io
import os
from decimal import Decimal

import pytest
from conftest import data_dir

from coldledger import jobs
from coldledger.plans.registry import REPORTS, order_columns


@pytest.fixture
def many_parts(spark):
    """Small results are written as several files."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_gu_export_stores_only_lines(spark, monkeypatch):
    stored, frame = [], type(spark.range(1))
    kept = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda rows, eager=True: stored.append(rows.columns) or kept(rows, eager))
    folder = data_dir("sf0.001")
    lines = jobs.billing_gu_csv(spark, folder)
    assert stored == [["line", "_at"]]
    assert lines.count() == jobs.billing_gu_report(spark, folder).count() + 1


def test_throughput_csv_round_trips(spark, tmp_path):
    folder = data_dir("sf0.001")
    report = jobs.throughput_report(spark, folder)
    path = str(tmp_path / "throughput.csv")
    lines = jobs.throughput_csv(spark, folder, path=path)
    rows = lines.orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == list(range(len(rows)))
    assert rows[0]["line"] == ",".join(REPORTS["throughput"].columns)
    raw = open(path, "rb").read()
    assert raw.startswith(b"\xef\xbb\xbf") and raw.endswith(b"\r\n")
    text = raw[3:].decode("utf-8")
    assert text.count("\r\n") == len(rows)
    parsed = list(csv.reader(io.StringIO(text, newline="")))
    assert parsed[0] == REPORTS["throughput"].columns
    expected = report.orderBy(*order_columns(REPORTS["throughput"])).collect()
    assert len(parsed) - 1 == len(expected)
    for cells, row in zip(parsed[1:], expected):
        assert dt.date.fromisoformat(cells[0]) == row["Posting_Date"]
        # NULL and the empty string both print as an empty cell
        assert [c or None for c in cells[1:7]] == [row[c] or None for c in REPORTS["throughput"].columns[1:7]]
        assert [Decimal(c) for c in cells[7:]] == [row[c] for c in REPORTS["throughput"].columns[7:]]
