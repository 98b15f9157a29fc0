"""Roll-forward rules on hand-built ledgers, and the segment form against a brute force."""

import datetime as dt
import random
from decimal import Decimal

from conftest import data_dir
from fixtures import standard, ts
from pyspark.sql import functions as F

from coldledger import jobs
from coldledger.operators import ledger as L
from coldledger.operators import reports as R
from coldledger.plans.params import ReportWindow

W = ReportWindow(dt.date(2026, 1, 1), dt.date(2026, 1, 10))


def billing(x, window=W):
    return R.billing_report(x.ledger, x.items, x.depositors, x.units, x.lists, window)


def rows_by_day(df, item="I1"):
    return {r["Date"]: r for r in df.where(F.col("Item_No") == item).collect()}


def test_first_issue_without_stock_is_suppressed_then_shows_negative_opening(spark):
    x = standard(spark)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-03"), -5, "Sale")
    got = rows_by_day(billing(x))
    assert dt.date(2026, 1, 3) not in got  # opening 0 + in 0: suppressed
    assert got[dt.date(2026, 1, 4)]["Opening"] == Decimal("-5")
    assert got[dt.date(2026, 1, 10)]["Closing"] == Decimal("-5")


def test_movement_and_reversal_same_day_keeps_row(spark):
    x = standard(spark)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-02"), 5)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-02"), -5, "Sale")
    got = rows_by_day(billing(x))
    assert set(got) == {dt.date(2026, 1, 2)}
    r = got[dt.date(2026, 1, 2)]
    assert (r["Opening"], r["In Quantity"], r["Out Quantity"], r["Closing"]) == (0, 5, 5, 0)


def test_null_storage_type_and_blocked_items_never_bill(spark):
    x = standard(spark)
    x.entry("I1", "C1", "L1", None, ts("2026-01-02"), 5)
    x.entry("I1", "C1", None, "FROZEN", ts("2026-01-02"), 5)
    x.entry("I2", "C1", "L1", "CHILLED", ts("2026-01-02"), 5)
    x.entry("I3", "C1", "L1", "DRY", ts("2026-01-02"), 5)
    x.entry("I9", "C1", "L1", "DRY", ts("2026-01-02"), 5)  # no item card
    assert billing(x).count() == 0
    # throughput has no such filters
    tp = R.throughput_report(x.ledger, x.sites, x.depositors, W)
    assert tp.agg(F.sum("Inward_Qty")).first()[0] == Decimal("25.00")


def test_only_prior_history_carries_on_every_day(spark):
    x = standard(spark)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2025-12-01"), 10)
    got = rows_by_day(billing(x))
    assert len(got) == W.days
    assert all(r["Opening"] == r["Closing"] == 10 and r["In Quantity"] == 0 for r in got.values())


def test_prior_netting_to_zero_gives_combo_but_no_rows(spark):
    x = standard(spark)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2025-12-01"), 10)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2025-12-05"), -10, "Sale")
    entries = L.qualifying_entries(x.ledger, x.items, x.lists, "billing_customers", W.date_to)
    assert L.combos(entries, W).count() == 1
    assert L.prior_balance(entries, W).first()["PriorBalance"] == 0
    assert billing(x).count() == 0


def test_time_of_day_on_last_day_is_included(spark):
    x = standard(spark)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-10", 22), 7)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-11", 1), 100)
    got = rows_by_day(billing(x))
    assert got[dt.date(2026, 1, 10)]["In Quantity"] == 7
    assert got[dt.date(2026, 1, 10)]["Closing"] == 7


def test_pallet_conversion_missing_and_zero(spark):
    x = standard(spark)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-10"), 24)
    x.entry("I4", "C1", "L1", "DRY", ts("2026-01-10"), 24)
    got = {r["Item_No"]: r for r in billing(x).collect()}
    assert got["I1"]["Item Conversion"] == 48 and got["I1"]["Cl pal"] == 0.5
    assert got["I4"]["Item Conversion"] == 0 and got["I4"]["Cl pal"] is None
    assert got["I1"]["Status"] == "Active" and got["I1"]["Customer Name"] == "Acme Foods"


def test_repeated_entry_counts_once_with_first_copy(spark):
    x = standard(spark)
    no = x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-05"), 10, extracted=ts("2026-01-06"))
    # made-up later re-delivery that differs: the first copy is the entry's value
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-05"), 99, extracted=ts("2026-01-09"), entry_no=no)
    got = rows_by_day(billing(x))
    assert got[dt.date(2026, 1, 10)]["Closing"] == 10


def test_gu_report_has_three_unit_blocks(spark):
    x = standard(spark)
    x.entry("I1", "G1", "L1", "FROZEN", ts("2026-01-10"), 24)
    gu = R.billing_gu_report(x.ledger, x.items, x.depositors, x.units, x.lists, W).collect()
    assert len(gu) == 1
    r = gu[0]
    assert (r["Cl Pal"], r["Cl BillKg"], r["Cl Case"]) == (0.5, 240.0, 2.0)


def _brute_force(entries, window):
    """Per combo and day, straight from the definition (direct form, NULL keys unmatched)."""
    prior, moves, combos = {}, {}, set()
    for e in entries:
        key = e[:4]
        day = e[4]
        if day > window.date_to:
            continue
        combos.add(key)
        if any(k is None for k in key):
            continue
        if day < window.date_from:
            prior[key] = prior.get(key, 0) + e[5]
        else:
            m = moves.setdefault((key, day), [0, 0, 0])
            q = e[5]
            m[0] += q if q > 0 else 0
            m[1] += -q if q < 0 else 0
            m[2] += q
    out = {}
    for key in combos:
        bal = prior.get(key, 0)
        day = window.date_from
        while day <= window.date_to:
            i, o, n = moves.get((key, day), [0, 0, 0])
            opening = bal
            bal += n
            if opening + i + o + bal != 0:
                out[(key, day)] = (opening, i, o, bal)
            day += dt.timedelta(days=1)
    return out


def test_segment_form_equals_brute_force(spark):
    rnd = random.Random(7)
    x = standard(spark)
    raw = []
    for _ in range(300):
        key = (rnd.choice(["I1", "I4"]), rnd.choice(["C1", "C2"]), rnd.choice(["L1", "L2", None]),
               rnd.choice(["FROZEN", "DRY", None, ""]))
        day = dt.date(2025, 12, 20) + dt.timedelta(days=rnd.randint(0, 30))
        qty = Decimal(rnd.randint(-30, 30)) / 4
        no = x.entry(*key, dt.datetime.combine(day, dt.time(rnd.randint(0, 23))), qty, rnd.choice(["Purchase", "Sale"]))
        raw.append((*key, day, qty))
        if rnd.random() < 0.1:  # exact re-delivery
            x.entry(*key, dt.datetime.combine(day, dt.time(0)), qty, extracted=dt.datetime(2026, 3, 1), entry_no=no)
    want = _brute_force(raw, W)
    got = {}
    for r in billing(x).collect():
        key = (r["Item_No"], r["Customer No"], r["Location Code"], r["StorageType"])
        got[(key, r["Date"])] = (r["Opening"], r["In Quantity"], r["Out Quantity"], r["Closing"])
    assert got == want
    assert len(got) > 50


def test_spine_has_every_combo_and_day(spark):
    rnd = random.Random(3)
    x = standard(spark)
    for _ in range(60):
        x.entry("I1", rnd.choice(["C1", "C2"]), rnd.choice(["L1", None]), rnd.choice(["FROZEN", None]),
                dt.datetime(2025, 12, 25) + dt.timedelta(days=rnd.randint(0, 20)), rnd.randint(-5, 5) or 1)
    entries = L.qualifying_entries(x.ledger, x.items, x.lists, "billing_customers", W.date_to)
    n_combos = L.combos(entries, W).count()
    run = L.running(entries, W)
    assert run.count() == n_combos * W.days
    bad = run.where(F.col("Closing") != F.col("Opening") + F.col("InQty") - F.col("OutQty")).count()
    assert bad == 0
    nulls = run.where(F.col("LocationCode").isNull() | F.col("StorageType").isNull())
    assert nulls.where((F.col("NetQty") != 0) | (F.col("PriorBalance") != 0) | (F.col("CumNet") != 0)).count() == 0


def test_invariant_check_counts_violations(spark):
    from coldledger.operators.checks import balance_invariants

    x = standard(spark)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2025-12-20"), 8)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-04"), -3, "Sale")
    rep = billing(x)
    entries = L.qualifying_entries(x.ledger, x.items, x.lists, "billing_customers", W.date_to)
    clean = {r["check"]: (r["violations"], r["rows_checked"]) for r in balance_invariants(rep, entries).collect()}
    assert clean == {"closing_rule": (0, 10), "day_chain": (0, 9), "ledger_match": (0, 10)}
    # made-up corruption: one closing off by one on the 5th
    bad = rep.withColumn("Closing", F.when(F.col("Date") == dt.date(2026, 1, 5), F.col("Closing") + 1)
                         .otherwise(F.col("Closing")))
    got = {r["check"]: r["violations"] for r in balance_invariants(bad, entries).collect()}
    assert got == {"closing_rule": 1, "day_chain": 1, "ledger_match": 1}


def test_raw_between_leaves_out_later_movement_on_last_day(spark):
    x = standard(spark)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-10", 0), 3)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-10", 9), 7)
    whole = rows_by_day(billing(x))[dt.date(2026, 1, 10)]
    raw = rows_by_day(R.billing_report(x.ledger, x.items, x.depositors, x.units, x.lists, W, raw_between=True))
    assert whole["In Quantity"] == 10 and raw[dt.date(2026, 1, 10)]["In Quantity"] == 3


def test_collation_matches_codes_ignoring_case_and_trailing_blanks(spark):
    x = standard(spark)
    x.entry("I1", "c1  ", "L1", "FROZEN", ts("2026-01-10"), 6)  # made-up code with case and blank variants
    assert billing(x).count() == 0
    loose = R.billing_report(x.ledger, x.items, x.depositors, x.units, x.lists, W, collation="UTF8_LCASE_RTRIM")
    assert [r["In Quantity"] for r in loose.collect()] == [6]


def test_invariants_do_not_shuffle_daily_rows(spark):
    plan = jobs.balance_invariant_check(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    union = next(i for i, line in enumerate(lines) if "- Union" in line)
    window = max(i for i, line in enumerate(lines[:union]) if "Window [" in line)
    assert not [line for line in lines[window:union] if "Exchange" in line]


def test_entries_of_other_depositors_are_not_shuffled(spark, tmp_path):
    x = standard(spark).add("report_lists", ("billing_customers", "c1"))
    x.lists.write.parquet(str(tmp_path / "lists"))  # stored, so its size is known
    lists = spark.read.parquet(str(tmp_path / "lists"))
    first, second = ts("2026-01-03"), ts("2026-01-04")
    moved = x.entry("I1", "G1", "L1", "FROZEN", ts("2026-01-02"), 5, extracted=first)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-02"), 5, extracted=second, entry_no=moved)
    kept = x.entry("I1", "C1", "L1", "FROZEN", ts("2026-01-02"), 7, extracted=first)
    x.entry("I1", "G1", "L1", "FROZEN", ts("2026-01-02"), 7, extracted=second, entry_no=kept)
    for collation in (None, "UTF8_LCASE"):
        entries = L.qualifying_entries(x.ledger, x.items, lists, "billing_customers", W.date_to, collation=collation)
        assert [(r["entry_no"], r["CustomerNo"], r["quantity"]) for r in entries.collect()] == [(kept, "C1", 7)]
        plan = entries._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("min_by") < plan.index("Join LeftOuter")  # marked before copies are brought together
