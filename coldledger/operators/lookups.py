"""Filter choices (depositors, locations, base units) and the depositor type-ahead search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldledger.operators.summaries import numbered


def _c(name: str):
    return F.col(f"`{name}`")


def _pairs(df: DataFrame, no: str, name: str) -> DataFrame:
    return df.select(_c(no).alias("customer_no"), _c(name).alias("customer_name"))


def meta_customers(billing: DataFrame, utilization: DataFrame, throughput: DataFrame, billing2: DataFrame) -> DataFrame:
    """Distinct (number, name) pairs of depositors appearing in four reports, by name (NULL first)."""
    pairs = (
        _pairs(billing, "Customer No", "Customer Name").where(F.col("customer_no").isNotNull())
        .unionByName(_pairs(utilization, "Primary_Customer_No", "Customer_Name").where(F.col("customer_no").isNotNull()))
        .unionByName(
            _pairs(throughput, "Customer_No", "Customer_name").where(
                F.col("customer_no").isNotNull() & (F.col("customer_no") != "")
            )
        )
        .unionByName(_pairs(billing2, "Customer No", "Customer Name"))
        .distinct()
    )
    return pairs.orderBy(F.col("customer_name").asc_nulls_first(), F.col("customer_no").asc_nulls_first())


def meta_locations(billing, utilization, item_master, throughput, billing2) -> DataFrame:
    """Distinct non-NULL location codes of all five reports, ascending."""
    cols = [
        billing.select(_c("Location Code").alias("location_code")),
        utilization.select(_c("Code").alias("location_code")),
        item_master.select(_c("LocationCode").alias("location_code")),
        throughput.select(_c("Location_Code").alias("location_code")),
        billing2.select(_c("Location Code").alias("location_code")),
    ]
    u = cols[0]
    for c in cols[1:]:
        u = u.unionByName(c)
    return u.where(F.col("location_code").isNotNull()).distinct().orderBy("location_code")


def meta_base_uoms(billing2: DataFrame) -> DataFrame:
    """Distinct base units of the GU report, neither NULL nor '', ascending."""
    return (
        billing2.select(_c("Base UOM").alias("uom"))
        .where(F.col("uom").isNotNull() & (F.col("uom") != ""))
        .distinct()
        .orderBy("uom")
    )


def customer_search(candidates: DataFrame, q: str | None, limit: int = 60) -> DataFrame:
    """Type-ahead search over depositor choices: first ``limit`` matches with their rank.

    The query is trimmed and lower-cased; it matches when it is a substring of the
    lower-cased name or number. A blank query matches every candidate. Candidates
    keep the filter-list order (name ascending, NULL first, then number).
    """
    t = (q or "").strip().lower()
    rows = candidates
    if t:
        needle = F.lit(t)
        hit = F.coalesce(F.lower("customer_name").contains(needle), F.lit(False)) | F.coalesce(
            F.lower("customer_no").contains(needle), F.lit(False)
        )
        rows = rows.where(hit)
    order = [F.col("customer_name").asc_nulls_first(), F.col("customer_no").asc_nulls_first()]
    out = numbered(rows.select("customer_no", "customer_name"), order, limit, name="rank")
    return out.select("rank", "customer_no", "customer_name")
