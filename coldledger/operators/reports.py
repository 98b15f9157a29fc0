"""The five nightly reports: billing, billing GU, throughput, utilization, item master.

Each builder takes the extract tables as DataFrames and returns the report with its
declared column names, order and types (see :mod:`coldledger.plans.registry`).
Aggregations run on codes first and dimension names are looked up afterwards on the
aggregated rows, so lookups never touch raw ledger volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldledger.operators import ledger as L
from coldledger.operators.joins import broadcast_if_small, list_codes, lookup
from coldledger.operators.units import (
    BILLING_GU_UOM_COLUMNS,
    BILLING_UOM_COLUMNS,
    CONV,
    factor_columns,
    per_unit,
    uom_pivot,
)
from coldledger.plans.params import (
    BILLING_CUSTOMERS,
    BILLING_GU_CUSTOMERS,
    EXCLUDED_ITEMS,
    EXCLUDED_LOCATIONS,
    ReportWindow,
)

THROUGHPUT_AMOUNT = T.DecimalType(36, 2)
ONE_DAY = dt.timedelta(days=1)

# Fixed text of the item master's first column; callers may pass their company name.
DEFAULT_ITEM_MASTER_LABEL = "Item Master"


def _midnight(day: dt.date) -> F.Column:
    return F.lit(dt.datetime(day.year, day.month, day.day))


# ---------------------------------------------------------------------------
# Billing (roll-forward) reports
# ---------------------------------------------------------------------------


def billing_report(
    ledger: DataFrame,
    items: DataFrame,
    depositors: DataFrame,
    units: DataFrame,
    lists: DataFrame,
    window: ReportWindow,
    list_name: str = BILLING_CUSTOMERS,
    uom_columns=BILLING_UOM_COLUMNS,
    deduplicated: bool = False,
    raw_between: bool = False,
    collation: str | None = None,
    stretches: bool = False,
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Daily opening / in / out / closing stock per billed combo, with unit conversions.

    ``list_name`` selects the depositor allow-list; ``uom_columns`` lists, per unit
    code, the factor column and the four converted quantity columns. The billing
    report uses pallets only; the GU variant pallets, billing kilograms and cases.
    Set ``deduplicated`` when ``ledger`` already holds each entry once; see
    :func:`coldledger.operators.ledger.qualifying_entries` for ``raw_between`` and
    ``collation``. With ``stretches`` the days of a month that differ in nothing else are one row,
    listed in its ``Dates``. ``arrange`` may filter and sort the rows before quantities are converted,
    so that a sort doesn't carry the converted ones.
    """
    entries = L.qualifying_entries(ledger, items, lists, list_name, window.date_to, deduplicated, raw_between,
                                   collation)
    item_dim = items.select(
        F.col("item_no").alias("ItemNo"),
        F.col("description").alias("Item Name"),
        F.col("base_unit_of_measure").alias("Base UOM"),
        F.col("blocked").alias("_blocked"),
    )
    cust_dim = depositors.select(F.col("customer_no").alias("CustomerNo"), F.col("name").alias("Customer Name"))
    factors = factor_columns(units, [(code, f"_f{i}") for i, (code, *_rest) in enumerate(uom_columns)])

    def enrich(seg: DataFrame) -> DataFrame:
        seg = lookup(seg, item_dim, "ItemNo", "inner")
        seg = lookup(seg, cust_dim, "CustomerNo", "left")
        return lookup(seg, factors, "ItemNo", "left")

    if stretches:
        rows, date = L.roll_stretches(entries, window, enrich), F.col("TxnDates").alias("Dates")
    else:
        rows, date = L.roll_forward(entries, window, all_days=False, enrich=enrich), F.col("TxnDate").alias("Date")
    rows = rows.select(
        date,
        F.col("ItemNo").alias("Item_No"),
        F.col("`Item Name`"),
        F.col("`Base UOM`"),
        F.col("StorageType"),
        F.col("LocationCode").alias("Location Code"),
        F.col("Opening"),
        F.col("InQty").alias("In Quantity"),
        F.col("OutQty").alias("Out Quantity"),
        F.col("Closing"),
        F.when(F.col("_blocked") == 1, F.lit("Non Active")).otherwise(F.lit("Active")).alias("Status"),
        F.col("CustomerNo").alias("Customer No"),
        F.col("`Customer Name`"),
        *[F.col(f"_f{i}") for i in range(len(uom_columns))],
    )
    if arrange:
        rows = arrange(rows)
    conv_cols = []
    for i, (_code, conv_name, op_name, in_name, out_name, cl_name) in enumerate(uom_columns):
        f = F.col(f"_f{i}")
        conv_cols += [
            F.coalesce(f, F.lit(0).cast("decimal(18,4)")).alias(conv_name),
            per_unit(F.col("Opening"), f).alias(op_name),
            per_unit(F.col("`In Quantity`"), f).alias(in_name),
            per_unit(F.col("`Out Quantity`"), f).alias(out_name),
            per_unit(F.col("Closing"), f).alias(cl_name),
        ]
    return rows.select(*[F.col(f"`{c}`") for c in rows.columns if not c.startswith("_f")], *conv_cols)


def condensed_billing(
    ledger: DataFrame,
    items: DataFrame,
    depositors: DataFrame,
    lists: DataFrame,
    window: ReportWindow,
    list_name: str = BILLING_CUSTOMERS,
) -> DataFrame:
    """The billing report with the days of equal balance of a combo added up in one row.

    Carries the report's columns apart from the date and the conversions, so whatever only sums
    rows or lists distinct values gives the same over it. ``stretch`` holds what
    :func:`daily_totals` needs to tell the days apart again.
    """
    entries = L.qualifying_entries(ledger, items, lists, list_name, window.date_to)
    rows = L.billed_stretches(entries, window)
    item_dim = items.select(F.col("item_no").alias("ItemNo"), F.col("base_unit_of_measure").alias("Base UOM"))
    names = depositors.select(F.col("customer_no").alias("CustomerNo"), F.col("name").alias("Customer Name"))
    rows = lookup(lookup(rows, item_dim, "ItemNo", "inner"), names, "CustomerNo", "left")
    # Sums over many days and combos outgrow 64 bits.
    wide, zero = "decimal(38,0)", F.lit(0).cast("bigint")
    bal = F.col("bal").cast("decimal(19,0)")
    moved = {c: F.when(F.col("moved"), F.col(c)).otherwise(zero) for c in ("i", "o")}
    closing = F.when(F.col("moved"), bal).otherwise(F.lit(0)) + bal * F.col("n_days").cast("decimal(6,0)")
    return rows.select(
        F.col("ItemNo").alias("Item_No"),
        F.col("`Base UOM`"),
        F.col("StorageType"),
        F.col("LocationCode").alias("Location Code"),
        F.col("CustomerNo").alias("Customer No"),
        F.col("`Customer Name`"),
        L.from_units(moved["i"], L.BALANCE).alias("In Quantity"),
        L.from_units(moved["o"], L.BALANCE).alias("Out Quantity"),
        L.from_units(closing.cast(wide), L.BALANCE).alias("Closing"),
        F.struct("EventDay", "moved", "i", "o", "bal", "start", "end", "n_days").alias("stretch"),
    )


def daily_totals(condensed: DataFrame, window: ReportWindow) -> DataFrame:
    """Per report day: summed inward, outward and closing stock, by day ascending.

    A sweep: a stretch adds its balance on its first day and takes it away after its last, so
    what is summed up are two changes a stretch, however many days it lasts. Days without a billed
    row are left out.
    """
    s = "stretch."
    held, moved = F.col(s + "n_days") > 0, F.col(s + "moved")
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")

    def change(when: F.Column, day: F.Column, sign: int) -> F.Column:
        return F.when(when, F.struct(day.alias("day"), zero.alias("i"), zero.alias("o"), zero.alias("now"), zero.alias("rows_now"),
                                     (sign * F.col(s + "bal")).alias("level"), (sign * one).alias("rows")))

    event = F.when(moved, F.struct(F.col(s + "EventDay").alias("day"), F.col(s + "i").alias("i"), F.col(s + "o").alias("o"),
                                   F.col(s + "bal").alias("now"), one.alias("rows_now"), zero.alias("level"), zero.alias("rows")))
    changes = F.array(event, change(held, F.col(s + "start"), 1), change(held, F.date_add(F.col(s + "end"), 1), -1))
    amounts = ["i", "o", "now", "rows_now", "level", "rows"]
    by_day = condensed.select(F.inline(F.filter(changes, lambda c: c.isNotNull()))).groupBy("day").agg(
        *[F.sum(F.col(c).cast("decimal(19,0)")).alias(c) for c in amounts])
    # One row per day from here on: at most the window's days and the one after.
    spark = condensed.sparkSession
    days = spark.range(1).select(F.explode(L.list_days(window, F.lit(window.date_from), F.lit(window.date_to))).alias("day"))
    to_date = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = by_day.join(days.withColumn("billed", F.lit(True)), "day", "full").select(
        "day", "billed", *[F.coalesce(c, F.lit(0)).alias(c) for c in amounts[:4]],
        *[F.coalesce(F.sum(c).over(to_date), F.lit(0)).alias(c) for c in amounts[4:]])
    return swept.where(F.col("billed") & (F.col("rows_now") + F.col("rows") > 0)).select(
        F.col("day").alias("txn_date"),
        L.from_units(F.col("i"), L.BALANCE).alias("in_qty"),
        L.from_units(F.col("o"), L.BALANCE).alias("out_qty"),
        L.from_units(F.col("now") + F.col("level"), L.BALANCE).alias("closing"),
    ).orderBy("txn_date")


def billing_gu_report(
    ledger, items, depositors, units, lists, window, deduplicated=False, stretches=False, arrange=None
) -> DataFrame:
    """Billing report for the GU allow-list with pallet, billing-kg and case conversions."""
    return billing_report(
        ledger, items, depositors, units, lists, window,
        list_name=BILLING_GU_CUSTOMERS, uom_columns=BILLING_GU_UOM_COLUMNS, deduplicated=deduplicated, stretches=stretches,
        arrange=arrange,
    )


# ---------------------------------------------------------------------------
# Throughput
# ---------------------------------------------------------------------------


def window_entries(ledger: DataFrame, window: ReportWindow, columns: list[str], deduplicated: bool = False) -> DataFrame:
    """Ledger entries (each once) whose posting day lies in the window.

    The bounds are written on the raw timestamp so that, on a cleaned ledger, they
    reach the Parquet scan.
    """
    rows = ledger.select("entry_no", *columns) if deduplicated else L.unique_entries(ledger, columns)
    return rows.where(
        (F.col("posting_date") >= _midnight(window.date_from))
        & (F.col("posting_date") < _midnight(window.date_to + ONE_DAY))
    )


def _by_type(entry_type: str, value: str) -> F.Column:
    return F.sum(F.when(F.col("entry_type") == entry_type, F.col(value)))


def throughput_lines(ledger, sites, depositors, window, deduplicated=False) -> DataFrame:
    """Movement per posting timestamp, location, depositor, item, entry type and storage type."""
    cols = ["posting_date", "location_code", "customer_no", "item_no", "entry_type", "storage_type",
            "quantity", "quantity_in_pallets"]
    rows = window_entries(ledger, window, cols, deduplicated)
    agg = rows.groupBy(
        F.col("posting_date").alias("Posting_Date"),
        F.col("location_code").alias("Location_Code"),
        F.col("customer_no").alias("Customer_No"),
        F.col("item_no").alias("Item_No"),
        F.col("entry_type").alias("Entry_Type"),
        F.col("storage_type").alias("StorageType"),
    ).agg(
        _by_type("Purchase", "quantity").alias("Inward_Qty"),
        _by_type("Sale", "quantity").alias("Outward_Qty"),
        _by_type("Purchase", "quantity_in_pallets").alias("Inward_Pallet"),
        _by_type("Sale", "quantity_in_pallets").alias("Outward_Pallet"),
    )
    site_dim = sites.select(
        F.col("code").alias("Location_Code"),
        F.col("location_name").alias("Location_Name"),
        F.col("territory_code").alias("Region"),
    )
    cust_dim = depositors.select(F.col("customer_no").alias("Customer_No"), F.col("name").alias("Customer_name"))
    out = lookup(lookup(agg, site_dim, "Location_Code"), cust_dim, "Customer_No")
    return out.select(
        "Posting_Date", "Location_Code", "Location_Name", "Region", "StorageType", "Customer_No",
        "Item_No", "Entry_Type", "Customer_name",
        *[F.col(c).cast("decimal(28,4)").alias(c) for c in ("Inward_Qty", "Outward_Qty", "Inward_Pallet", "Outward_Pallet")],
    )


def throughput_sums(rows: DataFrame) -> DataFrame:
    """Unrounded daily sums per (day, location, storage type, depositor) of entries.

    ``rows`` has posting_date, location_code, storage_type, customer_no, entry_type,
    quantity and quantity_in_pallets. Depositors NULL or '' are left out.
    """
    return (
        rows.where(F.col("customer_no").isNotNull() & (F.col("customer_no") != ""))
        .groupBy(
            F.to_date("posting_date").alias("Posting_Date"),
            F.col("location_code").alias("Location_Code"),
            F.col("storage_type").alias("StorageType"),
            F.col("customer_no").alias("Customer_No"),
        )
        .agg(
            _by_type("Purchase", "quantity").alias("Inward_Qty"),
            _by_type("Sale", "quantity").alias("Outward_Qty"),
            _by_type("Purchase", "quantity_in_pallets").alias("Inward_Pallet"),
            _by_type("Sale", "quantity_in_pallets").alias("Outward_Pallet"),
        )
    )


THROUGHPUT_MEASURES = ["Inward_Qty", "Outward_Qty", "Inward_Pallet", "Outward_Pallet"]


def finish_throughput(sums: DataFrame, sites: DataFrame, depositors: DataFrame) -> DataFrame:
    """Round the daily sums (0 when nothing to sum) and attach location and depositor names."""
    site_dim = sites.select(
        F.col("code").alias("Location_Code"),
        F.col("location_name").alias("Location_Name"),
        F.col("territory_code").alias("Region"),
    )
    cust_dim = depositors.select(F.col("customer_no").alias("Customer_No"), F.col("name").alias("Customer_name"))
    out = lookup(lookup(sums, site_dim, "Location_Code"), cust_dim, "Customer_No")
    return out.select(
        "Posting_Date", "Location_Code", "Location_Name", "Region", "StorageType", "Customer_No", "Customer_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast(THROUGHPUT_AMOUNT).alias(c) for c in THROUGHPUT_MEASURES],
    )


def throughput_report(ledger, sites, depositors, window, deduplicated=False) -> DataFrame:
    """Daily inward/outward quantity and pallets per depositor, location, region and storage type.

    Outward keeps the ledger's sign (sales are negative). Entry types other than
    Purchase and Sale still create a row, with zeros.
    """
    cols = ["posting_date", "location_code", "storage_type", "customer_no", "entry_type",
            "quantity", "quantity_in_pallets"]
    rows = window_entries(ledger, window, cols, deduplicated)
    return finish_throughput(throughput_sums(rows), sites, depositors)


# ---------------------------------------------------------------------------
# Utilization
# ---------------------------------------------------------------------------


def utilization_report(utilization: DataFrame, depositors: DataFrame, sites: DataFrame, window: ReportWindow) -> DataFrame:
    """Daily used space and capacity per site and depositor, one row per feed row."""
    rows = utilization.where(F.col("on_date").between(F.lit(window.date_from), F.lit(window.date_to)))
    cust_dim = depositors.select(F.col("customer_no").alias("primary_customer_no"), F.col("name").alias("Customer_Name"))
    site_dim = sites.select(F.col("code"), F.col("location_name").alias("Location_Name"))
    out = lookup(lookup(rows, cust_dim, "primary_customer_no"), site_dim, "code")
    return out.select(
        F.col("region").alias("Region"),
        F.col("primary_customer_no").alias("Primary_Customer_No"),
        "Customer_Name",
        F.col("code").alias("Code"),
        "Location_Name",
        F.col("frozen").alias("Frozen"),
        F.col("frozen_capacity").alias("Frozen_Capacity"),
        F.col("chilled").alias("Chilled"),
        F.col("chilled_capacity").alias("Chilled_Capacity"),
        F.col("dry").alias("DRY"),
        F.col("dry_capacity").alias("Dry_Capacity"),
        F.col("on_date").alias("OnDate"),
    )


# ---------------------------------------------------------------------------
# Item master
# ---------------------------------------------------------------------------


def stock_on_hand(ledger: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Summed quantity per item and depositor over the whole ledger (NULL and '' separate)."""
    cols = ["item_no", "customer_no", "quantity"]
    rows = ledger.select("entry_no", *cols) if deduplicated else L.unique_entries(ledger, cols)
    return rows.groupBy(
        F.col("item_no").alias("ItemNo"), F.col("customer_no").alias("PrimaryCustomerNo")
    ).agg(F.sum("quantity").cast("decimal(28,4)").alias("Quantity"))


def excluded_skus(skus: DataFrame, lists: DataFrame) -> DataFrame:
    """SKUs left after removing excluded locations and excluded items (exact code match).

    Like ``NOT IN``, a SKU whose location or item is NULL is removed too.
    """
    loc = broadcast_if_small(list_codes(lists, EXCLUDED_LOCATIONS, "location_code"))
    itm = broadcast_if_small(list_codes(lists, EXCLUDED_ITEMS, "item_no"))
    return (
        skus.where(F.col("location_code").isNotNull() & F.col("item_no").isNotNull())
        .join(loc, "location_code", "left_anti")
        .join(itm, "item_no", "left_anti")
    )


ITEM_MASTER_GROUP = [
    "LocationCode", "Customer", "Location", "Customer Name", "ItemNo", "_bcq", "BillingCategoryUOM",
    "Storage_Type", "Unit_Price", "Base_Unit_of_Measure", "Item Name", "_qty",
]


def item_master_report(
    skus: DataFrame,
    ledger: DataFrame,
    items: DataFrame,
    depositors: DataFrame,
    sites: DataFrame,
    units: DataFrame,
    lists: DataFrame,
    label: str = DEFAULT_ITEM_MASTER_LABEL,
    deduplicated: bool = False,
) -> DataFrame:
    """Item master: SKUs with names, stock on hand, unit factors and summed minimum billable quantity.

    Stock on hand is per item and depositor, so it repeats on each location row of
    the same pair. Depositors without a name are left out.
    """
    sku = excluded_skus(skus, lists).select(
        F.col("location_code").alias("LocationCode"),
        F.col("customer_no").alias("Customer"),
        F.col("item_no").alias("ItemNo"),
        "min_billable_quantity",
        F.col("billing_category_qty").alias("_bcq"),
        F.col("billing_category_uom").alias("BillingCategoryUOM"),
    )
    site_dim = sites.select(F.col("code").alias("LocationCode"), F.col("location_name").alias("Location"))
    cust_dim = depositors.where(F.col("name").isNotNull()).select(
        F.col("customer_no").alias("Customer"), F.col("name").alias("Customer Name")
    )
    item_dim = items.select(
        F.col("item_no").alias("ItemNo"),
        F.col("storage_type").alias("Storage_Type"),
        F.col("unit_price").alias("Unit_Price"),
        F.col("base_unit_of_measure").alias("Base_Unit_of_Measure"),
        F.col("description").alias("Item Name"),
    )
    soh = stock_on_hand(ledger, deduplicated).select(
        "ItemNo", F.col("PrimaryCustomerNo").alias("Customer"), F.col("Quantity").alias("_qty")
    )
    pivot = uom_pivot(units)
    conv_names = [c for c in pivot.columns if c != "ItemNo"]

    rows = lookup(sku, site_dim, "LocationCode")
    rows = lookup(rows, cust_dim, "Customer", "inner")
    rows = lookup(rows, item_dim, "ItemNo")
    rows = rows.join(soh, ["ItemNo", "Customer"], "left")
    rows = lookup(rows, pivot, "ItemNo")
    grouped = rows.groupBy(*[F.col(f"`{c}`") for c in ITEM_MASTER_GROUP + conv_names]).agg(
        F.sum("min_billable_quantity").cast("decimal(28,4)").alias("Min_Billable Quantity")
    )
    qty = F.coalesce(F.col("_qty"), F.lit(0).cast("decimal(28,4)"))
    qty_in_pal = F.coalesce(
        (F.col("_qty") / F.nullif(F.col("PalletConv"), F.lit(0))).cast(CONV), F.lit(0).cast(CONV)
    )
    return grouped.select(
        F.lit(label).alias("Report"),
        "LocationCode",
        "Location",
        "Customer",
        "`Customer Name`",
        "ItemNo",
        "`Item Name`",
        "Base_Unit_of_Measure",
        qty.alias("Quantity"),
        "Storage_Type",
        "PalletConv",
        F.col("_bcq").cast(CONV).alias("Billing Category Qty"),
        "BillingCategoryUOM",
        "KGConv", "CASEConv", "CRATEConv", "BILLKGConv", "BAGConv", "BOXConv", "DRUMConv",
        "NOSConv", "PCSConv", "PKTConv", "BOTTLEConv", "BUCKETConv", "EACHConv",
        "Unit_Price",
        qty_in_pal.alias("Qty in Pal"),
        "`Min_Billable Quantity`",
    )
