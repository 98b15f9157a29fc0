"""Every job that has a DuckDB statement returns the same rows as the statement."""

import pytest
from conftest import data_dir
from oracle import diff, run_sql

from coldledger import jobs
from coldledger.sql import oracle_texts

STATEMENTS = oracle_texts()

# The odd tables (NULLs, repeated rows, re-deliveries that differ) are checked on
# the jobs that read the raw ledger or the repeated feeds directly.
ODD = ["ledger_combos", "ledger_daily_movement", "ledger_prior_balance", "throughput_report", "throughput_lines",
       "stock_on_hand", "join_allowlist_semi", "uom_conversion", "late_entry_window", "date_normalize", "ledger_ingest",
       "ledger_quarantine", "utilization_ingest", "dimension_load", "calendar_gaps"]


def _check(spark, name, folder):
    df = getattr(jobs, name)(spark, folder)
    problems = diff(df.collect(), run_sql(folder, STATEMENTS[name]))
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_smallest_extract(spark, name):
    _check(spark, name, data_dir("sf0.001"))
