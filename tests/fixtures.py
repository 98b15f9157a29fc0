"""Small hand-built extracts: every table of the delivery, with only the rows a test needs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from coldledger.sources import tables as T


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def ts(day: str, hour: int = 0) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


class MiniExtract:
    """Builds the ten extract tables from Python rows; missing tables are empty."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.rows: dict[str, list[tuple]] = {name: [] for name in T.SCHEMAS}
        self._next_entry = 1

    def add(self, table: str, *rows: tuple) -> "MiniExtract":
        self.rows[table].extend(rows)
        return self

    def entry(self, item, customer, location, storage, posted: dt.datetime, qty, entry_type="Purchase",
              pallets=None, extracted: dt.datetime | None = None, entry_no: int | None = None) -> int:
        no = entry_no if entry_no is not None else self._next_entry
        self._next_entry = max(self._next_entry, no + 1)
        self.rows["ledger_entries"].append((
            no, item, customer, location, storage, posted, entry_type, D(qty), D(pallets), f"DOC-{no}",
            extracted or posted + dt.timedelta(days=1),
        ))
        return no

    def df(self, table: str) -> DataFrame:
        return self.spark.createDataFrame(self.rows[table], T.SCHEMAS[table])

    @property
    def ledger(self):
        return self.df("ledger_entries")

    @property
    def items(self):
        return self.df("stock_items")

    @property
    def depositors(self):
        return self.df("depositors")

    @property
    def sites(self):
        return self.df("warehouse_sites")

    @property
    def units(self):
        return self.df("unit_conversions")

    @property
    def skus(self):
        return self.df("sku_settings")

    @property
    def utilization(self):
        return self.df("daily_utilization")

    @property
    def lists(self):
        return self.df("report_lists")

    @property
    def refresh_history(self):
        return self.df("refresh_history")


def standard(spark: SparkSession) -> MiniExtract:
    """Three items (one blocked, one with unknown blocked state), two depositors on the
    billing list, one GU depositor, two sites; pallet factors 48, 0 and missing."""
    x = MiniExtract(spark)
    x.add("stock_items",
          ("I1", "Peas 1 kg", "KG", "FROZEN", D("2.50"), 0),
          ("I2", "Milk 1 l", "PCS", "CHILLED", D("1.10"), 1),
          ("I3", "Rice 5 kg", "BAG", "DRY", None, None),
          ("I4", "Oil 1 l", "PCS", "DRY", D("3.00"), 0))
    x.add("depositors", ("C1", "Acme Foods"), ("C2", None), ("G1", "Gu Trading"))
    x.add("warehouse_sites", ("L1", "North Store", "NORTH"), ("L2", "South Store", None))
    x.add("unit_conversions",
          ("I1", "PALLET", D(48)), ("I1", "CASE", D(12)), ("I1", "BILL KG", D("0.1")),
          ("I4", "PALLET", D(0)), ("I4", "KG", D("0.9")))
    x.add("report_lists",
          ("billing_customers", "C1"), ("billing_customers", "C2"), ("billing_customers", "C1"),
          ("billing_gu_customers", "G1"), ("excluded_locations", "L2"), ("excluded_items", "I3"))
    return x
