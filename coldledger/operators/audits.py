"""Comparisons that find what invoices would get wrong: stock below zero, stock nobody is charged
for, and space use that the ledger doesn't explain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldledger.operators import ledger as L
from coldledger.operators.joins import broadcast_if_small, list_codes, lookup
from coldledger.plans.params import BILLING_CUSTOMERS, BILLING_GU_CUSTOMERS, ReportWindow

PLACE = ["item_no", "customer_no", "location_code", "storage_type"]
CHAMBERS = ("FROZEN", "CHILLED", "DRY")

# What becomes of an entry, in the order the reasons are looked for.
OUTCOMES = ("no_depositor", "not_listed", "no_item_card", "item_not_open", "no_place", "billed_twice", "billing", "billing_gu")


def daily_balances(ledger: DataFrame, keys: list[str], until: dt.date, since: dt.date | None = None) -> DataFrame:
    """Per group and day with entries: the balance ``bal`` that holds from ``day`` to ``until_day``.

    Each entry counts once. Everything before ``since`` is summed up on the day before it. Amounts
    are in 1/10000 units and are added up by day before a window sees them, so a group has at most
    one row a day there. NULL and '' are values of their own.
    """
    rows = L.unique_entries(ledger, [*keys, "posting_date", "quantity"])
    day = F.to_date("posting_date")
    if since is not None:
        day = F.greatest(day, F.lit(since - dt.timedelta(days=1)))
    days = rows.where(F.to_date("posting_date") <= F.lit(until)).groupBy(*keys, day.alias("day")).agg(
        F.sum(L.to_units(F.col("quantity"))).alias("net"))
    group = Window.partitionBy(*keys).orderBy("day")
    following = F.coalesce(F.lead("day").over(group), F.lit(until + dt.timedelta(days=1)))
    return days.select(
        *keys, "day", F.date_sub(following, 1).alias("until_day"),
        F.sum("net").over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("bal"),
    )


def negative_periods(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """The longest unbroken runs of days on which a group's balance is below zero."""
    group = Window.partitionBy(*PLACE).orderBy("day")
    starts = (F.col("bal") < 0) & (F.coalesce(F.lag("bal").over(group), F.lit(0)) >= 0)
    run = F.sum(F.col("starts").cast("int")).over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = daily_balances(ledger, PLACE, as_of).withColumn("starts", starts).withColumn("run", run).where("bal < 0")
    runs = days.groupBy(*PLACE, "run").agg(
        F.min("day").alias("started_on"), F.max("until_day").alias("ended_on"), F.min("bal").alias("lowest"))
    return runs.select(
        *PLACE, "started_on", "ended_on", (F.datediff("ended_on", "started_on") + 1).alias("days"),
        L.from_units(F.col("lowest"), L.BALANCE).alias("lowest_balance"), (F.col("ended_on") == F.lit(as_of)).alias("still_open"),
    )


def billing_coverage(ledger: DataFrame, items: DataFrame, depositors: DataFrame, lists: DataFrame, window: ReportWindow) -> DataFrame:
    """Per depositor and outcome: which billing report charges the entries, or why none does."""
    rows = L.unique_entries(ledger, ["item_no", "customer_no", "location_code", "storage_type", "posting_date", "quantity"])
    rows = rows.where(F.to_date("posting_date") <= F.lit(window.date_to))
    for name, flag in ((BILLING_CUSTOMERS, "listed"), (BILLING_GU_CUSTOMERS, "listed_gu")):
        rows = lookup(rows, list_codes(lists, name, "customer_no").withColumn(flag, F.lit(True)), "customer_no")
    cards = items.groupBy("item_no").agg(F.lit(True).alias("card"), F.max(F.col("blocked") == 0).alias("open"))
    rows = lookup(rows, cards, "item_no")
    reasons = [
        F.col("customer_no").isNull() | (F.col("customer_no") == ""),
        F.col("listed").isNull() & F.col("listed_gu").isNull(),
        F.col("card").isNull(),
        ~F.coalesce("open", F.lit(False)),
        F.col("location_code").isNull() | F.col("storage_type").isNull(),
        F.col("listed") & F.col("listed_gu"),
        F.col("listed"),
        F.lit(True),
    ]
    outcome = F.coalesce(*[F.when(reason, F.lit(name)) for reason, name in zip(reasons, OUTCOMES, strict=True)])
    q, zero = F.col("quantity"), F.lit(0)
    inside = F.to_date("posting_date") >= F.lit(window.date_from)
    sums = rows.groupBy("customer_no", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(q).cast(L.BALANCE).alias("balance"),
        F.sum(F.when(inside & (q > 0), q).otherwise(zero)).cast(L.BALANCE).alias("in_quantity"),
        F.sum(F.when(inside & (q < 0), -q).otherwise(zero)).cast(L.BALANCE).alias("out_quantity"),
    )
    names = depositors.select("customer_no", F.col("name").alias("customer_name"))
    return lookup(sums, names, "customer_no").select(
        "customer_no", "outcome", "customer_name", "entries", "balance", "in_quantity", "out_quantity")


def _given(column: str):
    return F.col(column).isNotNull() & (F.col(column) != "")


def space_reconciliation(utilization: DataFrame, ledger: DataFrame, window: ReportWindow) -> DataFrame:
    """Per month, depositor, site and chamber: days with space in use, with stock in the ledger, and with both.

    Whether any item has stock is counted by a sweep: each stretch with stock adds one on its first
    day and takes it off after its last. So a site sees one row a day, however many items it holds.
    The days of a month are then compared as bits of one number, a row a month.
    """
    keys = ["customer_no", "location_code", "storage_type"]
    d_from, d_to = F.lit(window.date_from), F.lit(window.date_to)
    used = utilization.distinct().where(F.col("on_date").between(d_from, d_to)).select(
        F.col("primary_customer_no").alias("customer_no"), F.col("code").alias("location_code"), F.col("on_date").alias("day"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("storage_type"), F.col(c.lower()).alias("space")) for c in CHAMBERS])))
    space = used.where(_given("customer_no") & _given("location_code")).groupBy(*keys, "day").agg(F.sum("space").alias("space"))
    bit = F.lit(1).cast("bigint")
    space = space.where("space > 0").groupBy(F.trunc("day", "month").alias("month"), *keys).agg(
        F.bit_or(F.call_function("shiftleft", bit, F.dayofmonth("day") - 1)).alias("space"))

    held = daily_balances(ledger, PLACE, window.date_to, window.date_from).where("bal > 0").where(
        _given("customer_no") & _given("location_code") & F.col("storage_type").isin(*CHAMBERS))
    start = F.greatest("day", d_from)
    held = held.select(*keys, start.alias("start"), "until_day").where("start <= until_day")
    changes = F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("more")),
                      F.struct(F.date_add("until_day", 1).alias("day"), F.lit(-1).alias("more")))
    by_day = held.select(*keys, F.inline(changes)).groupBy(*keys, "day").agg(F.sum("more").alias("more"))
    place = Window.partitionBy(*keys).orderBy("day")
    counted = by_day.select(
        *keys, "day", F.sum("more").over(place.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("items"),
        F.date_sub(F.lead("day").over(place), 1).alias("last_day"))
    months = F.sequence(F.trunc("day", "month"), F.col("last_day"), F.expr("interval 1 month"))
    first = F.greatest("day", "month")
    n_days = F.datediff(F.least("last_day", F.last_day("month")), first) + 1
    held_days = F.call_function("shiftleft", F.call_function("shiftleft", bit, n_days) - 1, F.dayofmonth(first) - 1)
    stock = counted.where("items > 0").select("*", F.explode(months).alias("month")).groupBy("month", *keys).agg(
        F.bit_or(held_days).alias("stock"))

    both = space.join(stock, ["month", *keys], "full")
    space_days, stock_days = (F.coalesce(c, F.lit(0).cast("bigint")) for c in ("space", "stock"))
    return both.select(
        "month", *keys,
        F.bit_count(space_days).cast("int").alias("space_days"),
        F.bit_count(stock_days).cast("int").alias("stock_days"),
        F.bit_count(space_days.bitwiseAND(stock_days)).cast("int").alias("both_days"),
    )


def minimum_billing(
    ledger: DataFrame, items: DataFrame, skus: DataFrame, lists: DataFrame, window: ReportWindow, list_name: str = BILLING_CUSTOMERS
) -> DataFrame:
    """Per month and agreement: stock-days, and those to charge if stock below the agreed minimum counts as the minimum."""
    keys = ["customer_no", "location_code", "item_no"]
    day_before = window.date_from - dt.timedelta(days=1)
    allow = broadcast_if_small(list_codes(lists, list_name, "customer_no"))
    cards = broadcast_if_small(items.where("blocked = 0").select("item_no").distinct())
    agreed = skus.where(F.col("min_billable_quantity").isNotNull() & F.col("location_code").isNotNull())
    agreed = agreed.join(allow, "customer_no", "left_semi").join(cards, "item_no", "left_semi").groupBy(*keys).agg(
        F.sum(L.to_units(F.col("min_billable_quantity"))).alias("least"))
    balances = daily_balances(ledger, keys, window.date_to, window.date_from)
    # An agreement without any stock still has its months, and so have the days before its first entry.
    first = agreed.select(*keys, F.lit(day_before).alias("day"), F.lit(0).cast("bigint").alias("bal"))
    group = Window.partitionBy(*keys).orderBy("day")
    days = balances.select(*keys, "day", "bal").join(broadcast_if_small(agreed.select(*keys)), keys, "left_semi").unionByName(first)
    days = days.groupBy(*keys, "day").agg(F.sum("bal").alias("bal")).select(
        *keys, F.greatest("day", F.lit(window.date_from)).alias("start"), "bal",
        F.date_sub(F.coalesce(F.lead("day").over(group), F.lit(window.date_to + dt.timedelta(days=1))), 1).alias("end"))
    months = F.sequence(F.trunc("start", "month"), F.col("end"), F.expr("interval 1 month"))
    parts = days.where("start <= end").select("*", F.explode(months).alias("month"))
    n = F.datediff(F.least("end", F.last_day("month")), F.greatest("start", "month")) + 1
    stock = F.greatest("bal", F.lit(0).cast("bigint"))
    sums = parts.join(broadcast_if_small(agreed), keys).groupBy("month", *keys).agg(
        F.sum(n).cast("int").alias("days"), F.max("least").alias("least"), F.sum(stock * n).alias("stock_days"),
        F.sum(F.greatest(stock, "least") * n).alias("billable_days"))
    return sums.select(
        "month", *keys, "days", L.from_units(F.col("least"), L.SUM_QTY).alias("min_quantity"),
        *[L.from_units(F.col(c), L.BALANCE).alias(c) for c in ("stock_days", "billable_days")],
        L.from_units(F.col("billable_days") - F.col("stock_days"), L.BALANCE).alias("shortfall_days"))
