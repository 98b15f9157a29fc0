"""Units of measure: per-item conversion factors and quantities expressed in other units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONV = T.DecimalType(19, 2)

# Unit codes of the item master and the column each one fills, in report order.
ITEM_MASTER_UOM_COLUMNS = [
    ("PALLET", "PalletConv"),
    ("KG", "KGConv"),
    ("CASE", "CASEConv"),
    ("CRATE", "CRATEConv"),
    ("BILL KG", "BILLKGConv"),
    ("BAG", "BAGConv"),
    ("BOTTLE", "BOTTLEConv"),
    ("BOX", "BOXConv"),
    ("BUCKET", "BUCKETConv"),
    ("DRUM", "DRUMConv"),
    ("EACH", "EACHConv"),
    ("NOS", "NOSConv"),
    ("PCS", "PCSConv"),
    ("PKT", "PKTConv"),
]

# Billing report: one unit, the pallet. Columns: factor, opening, in, out, closing.
BILLING_UOM_COLUMNS = [
    ("PALLET", "Item Conversion", "Op Pal", "In Pal", "Out Pal", "Cl pal"),
]

# GU billing report: pallets, billing kilograms and cases.
BILLING_GU_UOM_COLUMNS = [
    ("PALLET", "PALLET Conv", "Op Pal", "In Pal", "Out Pal", "Cl Pal"),
    ("BILL KG", "BILLKG Conv", "Op BillKg", "In BillKg", "Out BillKg", "Cl BillKg"),
    ("CASE", "CASE Conv", "Op Case", "In Case", "Out Case", "Cl Case"),
]


def factor_columns(units: DataFrame, codes: list[tuple[str, str]], cast_to: T.DataType | None = None) -> DataFrame:
    """One row per item with the factor of each listed unit code as its own column.

    ``codes`` pairs an exact unit code with its output column. The largest factor
    wins if an item lists a code twice, so the result never fans out a join.
    Columns: ItemNo and the output columns (NULL where the item lacks the code).
    """
    q = F.col("qty_per_unit_of_measure")
    if cast_to is not None:
        q = q.cast(cast_to)
    wanted = [c for c, _ in codes]
    return (
        units.where(F.col("code").isin(wanted))
        .groupBy(F.col("item_no").alias("ItemNo"))
        .agg(*[F.max(F.when(F.col("code") == code, q)).alias(name) for code, name in codes])
    )


def uom_pivot(units: DataFrame) -> DataFrame:
    """Item master unit table: every item of the unit table, fourteen factor columns.

    Factors are rounded half away from zero to two decimals; items carrying only
    other codes still get a row with all factors NULL.
    """
    q = F.col("qty_per_unit_of_measure").cast(CONV)
    return units.groupBy(F.col("item_no").alias("ItemNo")).agg(
        *[F.max(F.when(F.col("code") == code, q)).alias(name) for code, name in ITEM_MASTER_UOM_COLUMNS]
    )


def per_unit(qty: F.Column, factor: F.Column) -> F.Column:
    """``qty`` expressed in a unit of ``factor`` base units; NULL when the factor is 0 or missing.

    Both sides are divided as doubles: the result is reported as a double, and an
    exact decimal quotient would be cut to six decimals by decimal division rules.
    """
    return qty.cast("double") / F.nullif(factor, F.lit(0)).cast("double")


def duplicate_check(units: DataFrame) -> DataFrame:
    """Per unit code: rows, distinct items, rows that would fan out a join, zero factors."""
    return units.groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("item_no").alias("items"),
        (F.count(F.lit(1)) - F.countDistinct("item_no")).alias("duplicate_rows"),
        F.count(F.when(F.col("qty_per_unit_of_measure") == 0, 1)).alias("zero_factor"),
    )
