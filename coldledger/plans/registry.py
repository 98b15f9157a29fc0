"""Report registry: declared columns, filter columns and page order of each report.

The five reports are published under the names used in the refresh log
(billing, utilization, item_master, throughput, billing2). Shared filters map onto
report columns here, and a filter a report has no column for is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
DBL = T.DoubleType()
Q = T.DecimalType(18, 4)
SUM = T.DecimalType(28, 4)
BAL = T.DecimalType(38, 4)
CONV = T.DecimalType(19, 2)
AMT = T.DecimalType(36, 2)


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_BILLING_HEAD = [
    ("Date", D), ("Item_No", S), ("Item Name", S), ("Base UOM", S), ("StorageType", S), ("Location Code", S),
    ("Opening", BAL), ("In Quantity", SUM), ("Out Quantity", SUM), ("Closing", BAL), ("Status", S),
    ("Customer No", S), ("Customer Name", S),
]


def _conv_block(conv: str, op: str, inn: str, out: str, cl: str):
    return [(conv, Q), (op, DBL), (inn, DBL), (out, DBL), (cl, DBL)]


BILLING = _schema(*_BILLING_HEAD, *_conv_block("Item Conversion", "Op Pal", "In Pal", "Out Pal", "Cl pal"))

BILLING2 = _schema(
    *_BILLING_HEAD,
    *_conv_block("PALLET Conv", "Op Pal", "In Pal", "Out Pal", "Cl Pal"),
    *_conv_block("BILLKG Conv", "Op BillKg", "In BillKg", "Out BillKg", "Cl BillKg"),
    *_conv_block("CASE Conv", "Op Case", "In Case", "Out Case", "Cl Case"),
)

UTILIZATION = _schema(
    ("Region", S), ("Primary_Customer_No", S), ("Customer_Name", S), ("Code", S), ("Location_Name", S),
    ("Frozen", Q), ("Frozen_Capacity", Q), ("Chilled", Q), ("Chilled_Capacity", Q), ("DRY", Q),
    ("Dry_Capacity", Q), ("OnDate", D),
)

ITEM_MASTER = _schema(
    ("Report", S), ("LocationCode", S), ("Location", S), ("Customer", S), ("Customer Name", S), ("ItemNo", S),
    ("Item Name", S), ("Base_Unit_of_Measure", S), ("Quantity", SUM), ("Storage_Type", S), ("PalletConv", CONV),
    ("Billing Category Qty", CONV), ("BillingCategoryUOM", S), ("KGConv", CONV), ("CASEConv", CONV),
    ("CRATEConv", CONV), ("BILLKGConv", CONV), ("BAGConv", CONV), ("BOXConv", CONV), ("DRUMConv", CONV),
    ("NOSConv", CONV), ("PCSConv", CONV), ("PKTConv", CONV), ("BOTTLEConv", CONV), ("BUCKETConv", CONV),
    ("EACHConv", CONV), ("Unit_Price", T.DecimalType(18, 2)), ("Qty in Pal", CONV), ("Min_Billable Quantity", SUM),
)

THROUGHPUT = _schema(
    ("Posting_Date", D), ("Location_Code", S), ("Location_Name", S), ("Region", S), ("StorageType", S),
    ("Customer_No", S), ("Customer_name", S), ("Inward_Qty", AMT), ("Outward_Qty", AMT),
    ("Inward_Pallet", AMT), ("Outward_Pallet", AMT),
)

REFRESH_LOG = _schema(
    ("id", T.LongType()), ("ran_at", T.TimestampNTZType()), ("status", S), ("billing_rows", T.LongType()),
    ("utilization_rows", T.LongType()), ("item_master_rows", T.LongType()), ("throughput_rows", T.LongType()),
    ("billing2_rows", T.LongType()), ("error", S),
)


@dataclass(frozen=True)
class ReportSpec:
    """Where the shared filters land in a report and how its pages are ordered."""

    name: str
    schema: T.StructType
    date_col: str | None
    customer_col: str
    location_col: str
    uom_col: str | None = None
    # Page order: (column, descending) pairs; ties broken by the listed columns, NULLs first.
    order: tuple = field(default_factory=tuple)
    default_limit: int = 500

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


REPORTS: dict[str, ReportSpec] = {
    "billing": ReportSpec(
        "billing", BILLING, "Date", "Customer No", "Location Code",
        order=(("Date", True), ("Item_No", False), ("StorageType", False), ("Location Code", False),
               ("Customer No", False)),
    ),
    "utilization": ReportSpec(
        "utilization", UTILIZATION, "OnDate", "Primary_Customer_No", "Code",
        order=(("OnDate", True), ("Code", False), ("Primary_Customer_No", False), ("Region", False),
               ("Frozen", False), ("Chilled", False), ("DRY", False)),
        default_limit=2000,
    ),
    "item_master": ReportSpec(
        "item_master", ITEM_MASTER, None, "Customer", "LocationCode",
        order=(("Item Name", False),) + tuple((c, False) for c in ITEM_MASTER.fieldNames() if c != "Item Name"),
    ),
    "throughput": ReportSpec(
        "throughput", THROUGHPUT, "Posting_Date", "Customer_No", "Location_Code",
        order=(("Posting_Date", True), ("Location_Code", False), ("StorageType", False), ("Customer_No", False)),
    ),
    "billing2": ReportSpec(
        "billing2", BILLING2, "Date", "Customer No", "Location Code", uom_col="Base UOM",
        order=(("Date", True), ("Item_No", False), ("StorageType", False), ("Location Code", False),
               ("Customer No", False)),
    ),
}

REPORT_NAMES = list(REPORTS)


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def order_columns(spec: ReportSpec) -> list[Column]:
    """Sort expressions of a report's page order (descending NULLs last, ascending NULLs first)."""
    return [_c(c).desc_nulls_last() if desc else _c(c).asc_nulls_first() for c, desc in spec.order]


@dataclass(frozen=True)
class Filters:
    """Shared report filters; ``None`` or '' means the filter is not applied."""

    date_from: object = None
    date_to: object = None
    customer_no: str | None = None
    location_code: str | None = None
    uom: str | None = None


def _given(v) -> bool:
    return v is not None and v != ""


def apply_filters(df: DataFrame, spec: ReportSpec, filters: Filters | None) -> DataFrame:
    """Apply the shared filters a report has columns for; skip the others."""
    if filters is None:
        return df
    preds = []
    if spec.date_col and _given(filters.date_from):
        preds.append(_c(spec.date_col) >= F.lit(filters.date_from).cast("date"))
    if spec.date_col and _given(filters.date_to):
        preds.append(_c(spec.date_col) <= F.lit(filters.date_to).cast("date"))
    if _given(filters.customer_no):
        preds.append(_c(spec.customer_col) == F.lit(filters.customer_no))
    if _given(filters.location_code):
        preds.append(_c(spec.location_col) == F.lit(filters.location_code))
    if spec.uom_col and _given(filters.uom):
        preds.append(_c(spec.uom_col) == F.lit(filters.uom))
    for p in preds:
        df = df.where(p)
    return df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit ``df`` to ``schema`` by column name: missing columns become NULL, extras are dropped,
    order and types follow the declaration."""
    have = set(df.columns)
    return df.select(
        [
            (_c(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def resolve_limit(limit, default: int) -> int:
    """Page size of a detail request: default for missing, 0 or non-numbers; negatives rejected."""
    if limit is None:
        return default
    try:
        n = int(float(limit))
    except (TypeError, ValueError):
        return default
    if n != n or n == 0:
        return default
    if n < 0:
        raise ValueError(f"negative limit {limit!r}")
    return n
