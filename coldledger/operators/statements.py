"""What invoices rest on: monthly statements, restated days, and the age of the stock."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldledger.operators import ledger as L
from coldledger.operators.joins import lookup
from coldledger.operators.units import factor_columns, per_unit
from coldledger.plans.params import BILLING_CUSTOMERS, ReportWindow

_COMBO_NAMES = dict(zip(L.KEYS, ("item_no", "customer_no", "location_code", "storage_type"), strict=True))


def monthly_statement(entries: DataFrame, depositors: DataFrame, units: DataFrame) -> DataFrame:
    """Name the depositor of each monthly balance and express its stock-days in pallets.

    ``entries`` are monthly balances as :func:`coldledger.operators.ledger.monthly_balances` gives
    them. Pallet-days are NULL for items without a usable pallet factor.
    """
    names = depositors.select(F.col("customer_no").alias("CustomerNo"), F.col("name").alias("customer_name"))
    rows = lookup(lookup(entries, names, "CustomerNo", "left"), factor_columns(units, [("PALLET", "_pallet")]), "ItemNo", "left")
    return rows.select(
        F.col("Month").alias("month"),
        F.col("CustomerNo").alias("customer_no"),
        "customer_name",
        F.col("LocationCode").alias("location_code"),
        F.col("StorageType").alias("storage_type"),
        F.col("ItemNo").alias("item_no"),
        F.col("Opening").alias("opening"),
        F.col("InQty").alias("inward"),
        F.col("OutQty").alias("outward"),
        F.col("Closing").alias("closing"),
        F.col("Peak").alias("peak"),
        F.col("StockDays").alias("stock_days"),
        per_unit(F.col("StockDays"), F.col("_pallet")).alias("pallet_days"),
    )


def restatements(
    ledger: DataFrame,
    items: DataFrame,
    lists: DataFrame,
    window: ReportWindow,
    invoiced_at: dt.datetime,
    list_name: str = BILLING_CUSTOMERS,
) -> DataFrame:
    """Billing days of ``window`` whose figures differ between what was known at ``invoiced_at`` and now.

    An entry counts from its first delivery, so a repeat delivered later changes nothing. A day that
    one version lacks counts as zeros there. Both versions' balances are kept side by side from one
    day with entries to the next, so only days that differ become rows.
    """
    columns = ["item_no", "customer_no", "location_code", "storage_type", "posting_date", "quantity", "delivered_at"]
    once = L.unique_entries(ledger.withColumn("delivered_at", F.col("extracted_at")), columns)
    entries = L.qualifying_entries(once, items, lists, list_name, window.date_to, deduplicated=True, also=("delivered_at",))
    d_from, one_day = F.lit(window.date_from), dt.timedelta(days=1)
    q, zero = L.to_units(F.col("quantity")), F.lit(0).cast("bigint")
    versions = {"before": F.col("delivered_at") < F.lit(invoiced_at), "after": F.lit(True)}
    event_day = F.greatest(F.col("TxnDay"), F.lit(window.date_from - one_day)).alias("EventDay")
    events = L.on_billing_days(entries, window).dropna(subset=L.KEYS).groupBy(*L.KEYS, event_day).agg(*[
        F.sum(F.when(known & counts, amount).otherwise(zero)).alias(f"{name}_{version}")
        for version, known in versions.items() for name, counts, amount in (("in", q > 0, q), ("out", q < 0, -q))
    ])
    by_combo = Window.partitionBy(*L.KEYS).orderBy("EventDay")
    to_date = by_combo.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balances = events.select(
        "*", *[F.sum(F.col(f"in_{v}") - F.col(f"out_{v}")).over(to_date).alias(f"bal_{v}") for v in versions],
        F.date_sub(F.coalesce(F.lead("EventDay").over(by_combo), F.lit(window.date_to + one_day)), 1).alias("last"))

    names = [f"{figure}_{v}" for figure in ("opening", "in", "out", "closing") for v in versions]
    moving, still = {}, {}
    for v in versions:
        inward, outward, bal = F.col(f"in_{v}"), F.col(f"out_{v}"), F.col(f"bal_{v}")
        opening = bal - inward + outward
        # A day with neither opening stock nor inward movement isn't billed.
        for figure, value in (("opening", opening), ("in", inward), ("out", outward), ("closing", bal)):
            moving[f"{figure}_{v}"] = F.when(opening + inward != 0, value).otherwise(zero)
            still[f"{figure}_{v}"] = bal if figure in ("opening", "closing") else zero

    def differ(figures: dict[str, F.Column]) -> F.Column:
        return reduce(or_, [figures[f"{f}_before"] != figures[f"{f}_after"] for f in ("opening", "in", "out", "closing")])

    def stretch(days: F.Column, figures: dict[str, F.Column]) -> F.Column:
        return F.when(differ(figures), F.struct(days.alias("days"), *[figures[n].alias(n) for n in names]))

    own_day = F.when(F.col("EventDay") >= d_from, F.array("EventDay")).otherwise(F.array().cast("array<date>"))
    following = L.list_days(window, F.greatest(F.date_add("EventDay", 1), d_from), F.col("last"))
    found = F.filter(F.array(stretch(own_day, moving), stretch(following, still)), lambda s: s.isNotNull())
    kinds = {"opening": L.BALANCE, "in": L.SUM_QTY, "out": L.SUM_QTY, "closing": L.BALANCE}
    amounts = [L.from_units(F.col(n), kinds[n.split("_")[0]]).alias(n) for n in names]
    return balances.select(*L.KEYS, F.inline(found)).select(*L.KEYS, "days", *amounts).select(
        F.explode("days").alias("txn_date"), *[F.col(k).alias(v) for k, v in _COMBO_NAMES.items()], *names)


def stock_ageing(ledger: DataFrame, as_of: dt.date, deduplicated: bool = False) -> DataFrame:
    """What is left of each receipt day's stock on ``as_of``, if the oldest stock leaves first.

    The balance of an item, depositor, location and storage type (NULL is a value of its own) is
    what came in last: receipts are counted back from ``as_of`` until they reach it. Groups
    without a positive balance have no rows. The ledger is summed by day before the window sees it.
    """
    keys = list(_COMBO_NAMES.values())
    rows = ledger if deduplicated else L.unique_entries(ledger, [*keys, "posting_date", "quantity"])
    q = L.to_units(F.col("quantity"))
    days = (
        rows.where(F.to_date("posting_date") <= F.lit(as_of))
        .groupBy(*keys, F.to_date("posting_date").alias("received_on"))
        .agg(F.sum(F.greatest(q, F.lit(0).cast("bigint"))).alias("received"), F.sum(q).alias("net"))
    )
    group = Window.partitionBy(*keys)
    to_date = group.orderBy(F.desc("received_on")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = days.select(
        "*", F.sum("net").over(group).alias("balance"), F.sum("received").over(to_date).alias("received_since")
    )
    left = F.least(F.col("received"), F.col("balance") - (F.col("received_since") - F.col("received")))
    return counted.withColumn("left", left).where((F.col("balance") > 0) & (F.col("left") > 0)).select(
        *keys, "received_on", F.datediff(F.lit(as_of), "received_on").alias("age_days"),
        L.from_units(F.col("left"), L.BALANCE).alias("quantity_left"),
    )
