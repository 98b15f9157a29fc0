"""Join helpers: dimension lookups broadcast only when their size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension sides below this estimated size are broadcast; larger ones fall back
# to a shuffle join (which adaptive execution may still convert at run time).
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (from file sizes and projections; no job runs)."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return BROADCAST_LIMIT_BYTES + 1


def input_bytes(df: DataFrame) -> int:
    """Size of the tables that ``df`` reads, as Catalyst knows it; unlike estimates after joins it can be relied on."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is at most ``limit_bytes``."""
    return F.broadcast(df) if estimated_bytes(df) <= limit_bytes else df


def lookup(df: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a dimension (unique on ``on``) onto ``df``, broadcasting it if small."""
    return df.join(broadcast_if_small(dim), on=on, how=how)


def list_codes(lists: DataFrame, list_name: str, alias: str) -> DataFrame:
    """Codes of one parameter list, each once."""
    return lists.where(F.col("list_name") == list_name).select(F.col("code").alias(alias)).distinct()
