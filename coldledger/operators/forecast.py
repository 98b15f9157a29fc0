"""Expected inward and outward pallets of each site, to plan dock staff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldledger.operators import ledger as L
from coldledger.operators.joins import broadcast_if_small

# Whole weeks of a year, so every weekday is seen equally often.
HISTORY_DAYS = 364
# How far a weekday's own mean counts against the mean of all days.
WEEKDAY_SHARE = 0.5
DIRECTIONS = {"inward_pallets": "Purchase", "outward_pallets": "Sale"}


def dock_forecast(ledger: DataFrame, sites: DataFrame, first_day: dt.date, days: int = 28) -> DataFrame:
    """Pallets per site and day for ``days`` days from ``first_day`` on.

    Between the site's mean day of the last year and that of the same weekday. Only what was
    delivered before ``first_day`` is used, so the forecast can be repeated later. Days without
    entries count as zero, and sites without entries get zeros.
    """
    start = first_day - dt.timedelta(days=HISTORY_DAYS)
    known = ledger.where(F.col("extracted_at") < F.lit(dt.datetime(first_day.year, first_day.month, first_day.day)))
    rows = L.unique_entries(known, ["location_code", "posting_date", "entry_type", "quantity_in_pallets"])
    day = F.to_date("posting_date")
    rows = rows.where((day >= F.lit(start)) & (day < F.lit(first_day)))
    pallets = F.col("quantity_in_pallets").cast("double")
    by_weekday = rows.groupBy("location_code", F.weekday(day).alias("weekday")).agg(*[
        F.sum(F.when(F.col("entry_type") == kind, pallets)).alias(name) for name, kind in DIRECTIONS.items()])
    overall = by_weekday.groupBy("location_code").agg(*[F.sum(name).alias(f"all_{name}") for name in DIRECTIONS])
    ahead = F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days=days - 1)))
    wanted = sites.select(F.col("code").alias("location_code")).distinct().select("location_code", F.explode(ahead).alias("day"))
    wanted = wanted.withColumn("weekday", F.weekday("day"))
    found = wanted.join(broadcast_if_small(by_weekday), ["location_code", "weekday"], "left").join(
        broadcast_if_small(overall), "location_code", "left")

    def expected(name: str) -> F.Column:
        own = F.coalesce(name, F.lit(0.0)) * 7 / HISTORY_DAYS
        every = F.coalesce(f"all_{name}", F.lit(0.0)) / HISTORY_DAYS
        return (WEEKDAY_SHARE * own + (1 - WEEKDAY_SHARE) * every).alias(name)

    return found.select("location_code", "day", *map(expected, DIRECTIONS))
