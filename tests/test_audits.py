"""Audits, minimum charges and the dock forecast against plain day-by-day counts."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from fixtures import D, standard, ts

from coldledger import jobs

START, END = dt.date(2026, 3, 10), dt.date(2026, 6, 30)
DAYS = [START + dt.timedelta(k) for k in range((END - START).days + 1)]


class Tables:
    """The tables as Python rows, each ledger entry once by its first delivered copy."""

    def __init__(self, spark, folder):
        self.read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
        first = {}
        for r in sorted(self.read("ledger_entries"), key=lambda r: r["extracted_at"]):
            first.setdefault(r["entry_no"], r)
        self.entries = [r for r in first.values() if r["posting_date"].date() <= END]
        self.lists = defaultdict(set)
        for r in self.read("report_lists"):
            self.lists[r["list_name"]].add(r["code"])
        self.open_items = {r["item_no"] for r in self.read("stock_items") if r["blocked"] == 0}
        self.cards = {r["item_no"] for r in self.read("stock_items")}

    def moves(self, *keys):
        """Net quantity by group and day."""
        found = defaultdict(Counter)
        for r in self.entries:
            found[tuple(r[k] for k in keys)][r["posting_date"].date()] += r["quantity"]
        return found


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def given(request, spark):
    folder = data_dir(request.param)
    return folder, Tables(spark, folder)


def balances(moves):
    """Balance of each day of the window."""
    balance, found = sum((q for d, q in moves.items() if d < START), D(0)), {}
    for day in DAYS:
        balance += moves.get(day, 0)
        found[day] = balance
    return found


def test_negative_periods(spark, given):
    folder, t = given
    want = {}
    for key, moves in t.moves("item_no", "customer_no", "location_code", "storage_type").items():
        balance, run = D(0), None
        for day in (min(moves) + dt.timedelta(k) for k in range((END - min(moves)).days + 1)):
            balance += moves.get(day, 0)
            if balance < 0:
                run = run or [day, day, balance]
                run[1:] = day, min(run[2], balance)
                want[(*key, run[0])] = (run[1], (day - run[0]).days + 1, run[2], day == END)
            else:
                run = None
    got = jobs.negative_stock_periods(spark, folder).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == want and len(got) == len(want) > 0


def test_minimum_billing(spark, given):
    folder, t = given
    agreed = Counter()
    for r in t.read("sku_settings"):
        if r["customer_no"] in t.lists["billing_customers"] and r["item_no"] in t.open_items and r["min_billable_quantity"] is not None:
            agreed[r["customer_no"], r["location_code"], r["item_no"]] += r["min_billable_quantity"]
    moves, want = t.moves("customer_no", "location_code", "item_no"), defaultdict(lambda: [0, 0, D(0), D(0), D(0)])
    for key, least in agreed.items():
        for day, balance in balances(moves.get(key, {})).items():
            stock, row = max(balance, D(0)), want[(day.replace(day=1), *key)]
            row[:] = row[0] + 1, least, row[2] + stock, row[3] + max(stock, least), row[4] + max(stock, least) - stock
    got = jobs.minimum_billing(spark, folder, date_from=START, date_to=END).collect()
    assert {tuple(r)[:4]: list(r)[4:] for r in got} == want and len(got) == len(want) > 0


def test_space_reconciliation(spark, given):
    folder, t = given
    space, stock = defaultdict(lambda: D(0)), set()
    for r in set(t.read("daily_utilization")):
        for chamber in ("FROZEN", "CHILLED", "DRY"):
            space[r["primary_customer_no"], r["code"], chamber, r["on_date"]] += r[chamber.lower()] or 0
    for (_, *key), moves in t.moves("item_no", "customer_no", "location_code", "storage_type").items():
        if all(key) and key[2] in ("FROZEN", "CHILLED", "DRY"):
            stock |= {(*key, day) for day, balance in balances(moves).items() if balance > 0}
    used = {key for key, amount in space.items() if amount > 0 and all(key) and START <= key[3] <= END}
    want = defaultdict(lambda: [0, 0, 0])
    for *key, day in used | stock:
        row, key = want[(day.replace(day=1), *key)], (*key, day)
        row[:] = row[0] + (key in used), row[1] + (key in stock), row[2] + (key in used and key in stock)
    got = jobs.space_reconciliation(spark, folder, date_from=START, date_to=END).collect()
    assert {tuple(r)[:4]: list(r)[4:] for r in got} == want and len(got) == len(want) > 0


def test_space_and_stock_are_joined_by_month(spark, given):
    plan = jobs.space_reconciliation(spark, given[0], date_from=START, date_to=END)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join FullOuter" in line]
    assert len(joins) == 1 and "month" in joins[0] and "day" not in joins[0]


def test_billing_coverage(spark, given):
    folder, t = given
    names = {r["customer_no"]: r["name"] for r in t.read("depositors")}
    billing, gu = t.lists["billing_customers"], t.lists["billing_gu_customers"]
    want = defaultdict(lambda: [None, 0, D(0), D(0), D(0)])
    for r in t.entries:
        c, q = r["customer_no"], r["quantity"]
        outcome = (
            "no_depositor" if not c else "not_listed" if c not in billing | gu else "no_item_card" if r["item_no"] not in t.cards
            else "item_not_open" if r["item_no"] not in t.open_items
            else "no_place" if r["location_code"] is None or r["storage_type"] is None
            else "billed_twice" if c in billing & gu else "billing" if c in billing else "billing_gu"
        )
        now, row = r["posting_date"].date() >= START, want[c, outcome]
        row[:] = names.get(c), row[1] + 1, row[2] + q, row[3] + max(q, 0) * now, row[4] + max(-q, 0) * now
    got = jobs.billing_coverage(spark, folder, date_from=START, date_to=END).collect()
    assert {tuple(r)[:2]: list(r)[2:] for r in got} == want and len(got) == len(want)


def test_forecast_is_no_worse_than_the_mean_day(spark):
    folder, first = data_dir("sf0.01"), jobs.DEFAULT_FORECAST_DAY
    t = Tables(spark, folder)
    last = first + dt.timedelta(27)
    midnight = dt.datetime(first.year, first.month, first.day)
    for column, kind in (("inward_pallets", "Purchase"), ("outward_pallets", "Sale")):
        actual, mean = Counter(), Counter()
        for r in t.entries:
            day, pallets = r["posting_date"].date(), float(r["quantity_in_pallets"] or 0)
            if r["entry_type"] == kind and first <= day <= last:
                actual[r["location_code"], day] += pallets
            if r["entry_type"] == kind and first - dt.timedelta(364) <= day < first and r["extracted_at"] < midnight:
                mean[r["location_code"]] += pallets / 364
        rows = jobs.dock_forecast(spark, folder).collect()
        assert len(rows) == 28 * len({r["location_code"] for r in rows})
        error = sum((r[column] - actual[r["location_code"], r["day"]]) ** 2 for r in rows)
        plain = sum((mean[r["location_code"]] - actual[r["location_code"], r["day"]]) ** 2 for r in rows)
        assert error <= 1.02 * plain


def test_forecast_ignores_later_deliveries(spark):
    x = standard(spark)
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-06-01"), 96, pallets=364)
    before = sorted(map(tuple, jobs.dock_forecast(spark, x.df).collect()))
    x.entry("I1", "C1", "L1", "FROZEN", ts("2026-06-02"), 96, pallets=9, extracted=ts("2026-06-03"))
    assert sorted(map(tuple, jobs.dock_forecast(spark, x.df).collect())) == before
    monday = {r[0]: r[2] for r in before if r[1] == dt.date(2026, 6, 8)}
    assert monday == {"L1": 4.0, "L2": 0.0}
