"""Assign rows to shards by jump consistent hashing, in DataFrame functions only.

A key jumps from shard to shard with growing strides until the next jump would leave
the range; where it stands is its shard. No table of shards is kept, and one shard more
moves only the keys whose next jump lands exactly on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Nearly all keys need about ln(shards) jumps; the rare rest runs on in a second loop.
USUAL_JUMPS = 40


def _next_jump(key: Column, at: Column) -> Column:
    """Where ``key`` jumps from shard ``at``: the draw depends on the key and the shard alone."""
    draw = F.shiftrightunsigned(F.xxhash64(key, at), 33) + F.lit(1)
    return F.floor((at + F.lit(1)) * F.lit(float(1 << 31)) / draw).cast("long")


def _jumps(start: Column, key: Column, shards: int, times: int) -> Column:
    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        moved = F.struct(
            F.when(at < shards, at).otherwise(state["shard"]).alias("shard"),
            at.alias("grown"),
            _next_jump(key, at).alias("next"),
        )
        return F.when(at <= shards, moved).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), F.lit(times)), start, jump)


def jump_shard(key: Column, shards: int) -> Column:
    """Struct of ``shard`` (among ``shards``) and ``grown`` (among one more); null keys hash like any value."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("shard"), zero.alias("grown"), zero.alias("next"))
    if shards <= USUAL_JUMPS:
        return _jumps(start, key, shards, shards + 1)
    usual = _jumps(start, key, shards, USUAL_JUMPS)
    return F.when(usual["next"] > shards, usual).otherwise(_jumps(usual, key, shards, shards + 1))


def assign_shards(df: DataFrame, key_col: str, shards: int) -> DataFrame:
    """``df`` with integer columns ``shard`` and ``grown_shard``; columns of these names are replaced.

    Rows never move between tasks. Equal keys share a shard; a null key is a key of its own.
    """
    place = jump_shard(F.col(key_col), shards)
    return (
        df.withColumn("grown_shard", place)
        .withColumn("shard", F.col("grown_shard.shard").cast("int"))
        .withColumn("grown_shard", F.col("grown_shard.grown").cast("int"))
    )


def number_slots(df: DataFrame, key_col: str, groups: int = 1024) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each shard, without gaps.

    Rows are numbered within ``groups`` hash groups of each shard; group sizes, summed in
    order, give each group its first number. So no task holds a whole shard. Rows with the
    same key are numbered in any order.
    """
    group = F.pmod(F.xxhash64(F.col(key_col)), F.lit(groups)).cast("int")
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        df.groupBy("shard", group.alias("_group"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("shard", "_group", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "_group").orderBy(key_col))
    # At most shards x groups rows, whatever the input's size.
    return (
        df.withColumn("_group", group)
        .withColumn("_within", within)
        .join(F.broadcast(firsts), ["shard", "_group"])
        .withColumn("slot", F.col("_first") + F.col("_within") - 1)
        .drop("_group", "_within", "_first")
    )
