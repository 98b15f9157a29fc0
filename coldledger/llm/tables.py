"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger.operators.joins import broadcast_if_small
from coldledger.session import checkpoint_root

# A side of a join with at most this many narrow rows is broadcast.
BROADCAST_ROWS = 200_000


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Let ``checkpoint()`` write to the folder that ``spark.checkpoint.dir`` names."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder; later steps read it from there."""
    use_shared_checkpoints(df.sparkSession)
    return df.checkpoint(eager=True)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_bytes(column: str) -> Column:
    """UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def finite_vector(column: str) -> Column:
    """Whether a vector is there and holds only finite components."""
    infinite = F.lit(float("inf"))
    return F.col(column).isNotNull() & ~F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite))


def unit_draw(*columns: Column) -> Column:
    """A number in [0, 1) that depends on nothing but the values given."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0**-53)


def keep_ids(docs: DataFrame, ids: DataFrame, id_col: str, how: str = "left_semi") -> DataFrame:
    return docs.join(broadcast_if_small(ids), id_col, how)


def until_stable(step: Callable[[DataFrame], DataFrame], state: DataFrame, digest: Callable[[DataFrame], object]) -> DataFrame:
    """Repeat ``step``, saving each state, until its digest no longer changes."""
    seen = digest(state)
    while True:
        state = saved(step(state))
        now = digest(state)
        if now == seen:
            return state
        seen = now
