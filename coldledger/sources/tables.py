"""Declared schemas of the nightly ERP extract and readers that enforce them.

Every report reads its inputs through :func:`read_table`, so the column names and
types below are the single place where the extract layout is written down. In
production the same tables arrive from the ERP through ``spark.read.jdbc``
(see :func:`read_jdbc_table`); in development they are Parquet files, one per table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fields(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


QTY = T.DecimalType(18, 4)
PRICE = T.DecimalType(18, 2)
TS = T.TimestampNTZType()

LEDGER_ENTRIES = _fields(
    ("entry_no", T.LongType()),
    ("item_no", T.StringType()),
    ("customer_no", T.StringType()),
    ("location_code", T.StringType()),
    ("storage_type", T.StringType()),
    ("posting_date", TS),
    ("entry_type", T.StringType()),
    ("quantity", QTY),
    ("quantity_in_pallets", QTY),
    ("document_no", T.StringType()),
    ("extracted_at", TS),
)

STOCK_ITEMS = _fields(
    ("item_no", T.StringType()),
    ("description", T.StringType()),
    ("base_unit_of_measure", T.StringType()),
    ("storage_type", T.StringType()),
    ("unit_price", PRICE),
    ("blocked", T.IntegerType()),
)

DEPOSITORS = _fields(("customer_no", T.StringType()), ("name", T.StringType()))

WAREHOUSE_SITES = _fields(
    ("code", T.StringType()),
    ("location_name", T.StringType()),
    ("territory_code", T.StringType()),
)

UNIT_CONVERSIONS = _fields(
    ("item_no", T.StringType()),
    ("code", T.StringType()),
    ("qty_per_unit_of_measure", QTY),
)

SKU_SETTINGS = _fields(
    ("location_code", T.StringType()),
    ("item_no", T.StringType()),
    ("variant_code", T.StringType()),
    ("customer_no", T.StringType()),
    ("min_billable_quantity", QTY),
    ("billing_category_qty", QTY),
    ("billing_category_uom", T.StringType()),
)

DAILY_UTILIZATION = _fields(
    ("region", T.StringType()),
    ("primary_customer_no", T.StringType()),
    ("code", T.StringType()),
    ("frozen", QTY),
    ("frozen_capacity", QTY),
    ("chilled", QTY),
    ("chilled_capacity", QTY),
    ("dry", QTY),
    ("dry_capacity", QTY),
    ("on_date", T.DateType()),
)

REPORT_LISTS = _fields(("list_name", T.StringType()), ("code", T.StringType()))

CALENDAR_DAYS = _fields(
    ("cal_date", T.DateType()),
    ("fiscal_year", T.IntegerType()),
    ("fiscal_month", T.IntegerType()),
)

REFRESH_HISTORY = _fields(
    ("id", T.LongType()),
    ("ran_at", TS),
    ("status", T.StringType()),
    ("billing_rows", T.LongType()),
    ("utilization_rows", T.LongType()),
    ("item_master_rows", T.LongType()),
    ("throughput_rows", T.LongType()),
    ("billing2_rows", T.LongType()),
    ("error", T.StringType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "ledger_entries": LEDGER_ENTRIES,
    "stock_items": STOCK_ITEMS,
    "depositors": DEPOSITORS,
    "warehouse_sites": WAREHOUSE_SITES,
    "unit_conversions": UNIT_CONVERSIONS,
    "sku_settings": SKU_SETTINGS,
    "daily_utilization": DAILY_UTILIZATION,
    "report_lists": REPORT_LISTS,
    "calendar_days": CALENDAR_DAYS,
    "refresh_history": REFRESH_HISTORY,
}


class SchemaMismatch(ValueError):
    """The stored file does not carry the declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present with its type.

    Only the Parquet footers are read to get ``actual``; no data is scanned.
    """
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name}: {have[f.name].simpleString()} != {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


# Where jobs read from: the folder of a delivery, or a function from table name to DataFrame.
Source = str | Callable[[str], DataFrame]


def read_table(spark: SparkSession, base_dir: Source, name: str, strict: bool = False) -> DataFrame:
    """Read one extract table with its declared schema, from a folder or through a reader.

    With ``strict=True`` the file's own schema is compared first and a mismatch
    fails the read instead of silently producing NULL columns.
    """
    declared = SCHEMAS[name]
    if callable(base_dir):
        df = base_dir(name)
        if strict:
            check_schema(df.schema, declared, name)
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])
    path = table_path(base_dir, name)
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    source_table: str,
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read an extract table straight from the ERP database over JDBC.

    Large tables should be read in parallel slices of ``partition_column``
    (the posting date for the ledger); the result is cast to the declared schema.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source_table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def jdbc_reader(spark: SparkSession, url: str, source_tables: dict[str, str], slices: dict[str, dict] | None = None,
                properties: dict | None = None) -> Callable[[str], DataFrame]:
    """A reader for :class:`Extract` and all jobs that takes each table from the ERP database.

    ``source_tables`` maps table names to the database's; ``slices`` holds, for tables to be
    read in parallel, the partition options of :func:`read_jdbc_table`.
    """

    def read(name: str) -> DataFrame:
        return read_jdbc_table(spark, url, name, source_tables[name], properties=properties, **(slices or {}).get(name, {}))

    return read


class Extract:
    """The extract tables of one delivery (a folder or a reader), read lazily with their schemas."""

    def __init__(self, spark: SparkSession, base_dir: Source):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def ledger(self) -> DataFrame:
        return self.table("ledger_entries")

    @property
    def items(self) -> DataFrame:
        return self.table("stock_items")

    @property
    def depositors(self) -> DataFrame:
        return self.table("depositors")

    @property
    def sites(self) -> DataFrame:
        return self.table("warehouse_sites")

    @property
    def units(self) -> DataFrame:
        return self.table("unit_conversions")

    @property
    def skus(self) -> DataFrame:
        return self.table("sku_settings")

    @property
    def utilization(self) -> DataFrame:
        return self.table("daily_utilization")

    @property
    def lists(self) -> DataFrame:
        return self.table("report_lists")

    @property
    def calendar(self) -> DataFrame:
        return self.table("calendar_days")

    @property
    def refresh_history(self) -> DataFrame:
        return self.table("refresh_history")
