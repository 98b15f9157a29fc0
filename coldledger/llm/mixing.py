"""Mix sources to target weights by Pareto order sampling.

A source that should supply ``r`` times its words gives every document ``floor(r)`` certain
copies. The rest is a fixed-size sample of unequal probabilities: documents are ranked by their
random odds divided by their odds of inclusion, and the first ones fill the source's remaining words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldledger.llm.tables import BROADCAST_ROWS, saved, unit_draw

# Ranks are first summed in this many bands of each source; only one band is then ranked row by row.
BANDS = 4096
# After the ranked sample, later passes fill what is left with documents that still fit.
PASSES = 3

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def by_length(size: Column) -> Column:
    """Odds that grow with each doubling of a text: long ones are scarce and show how texts hang together."""
    return F.log2(size + 2)


def source_key(source: Column) -> Column:
    """A join key that never is null: null is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def cyclic_weights(docs: DataFrame, source_col: str, cycle: Sequence[float]) -> DataFrame:
    """Weights for the sources in code-point order, null last, repeating ``cycle``; a row for each source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return (
        docs.select(F.col(source_col).alias("source")).distinct()
        .select("source", F.get(weights, place % len(cycle)).alias("weight"))
    )


def source_targets(sizes: DataFrame, max_repeat: float) -> DataFrame:
    """Share all words by weight; no source gets over ``max_repeat`` times its own.

    ``sizes`` has a row for each source: source_key, source_size, weight, _scale. Sources are sorted by
    the level at which they are full, so running sums give the level that uses up every word.
    """
    by_level = Window.orderBy("_full_at", "source_key")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    full = F.lit(float(max_repeat)) * F.col("source_size")
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_full").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        sizes.where("weight > 0")
        .withColumn("_full", full)
        .withColumn("_full_at", F.col("_full") / F.col("weight"))
        .withColumn("_level", level)
        .withColumn("_first", F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "source_key", "_level")))
        .withColumn("_level", F.min("_first").over(everything)["_level"])
        .withColumn("target", F.least("_full", F.coalesce(F.col("weight") * F.col("_level"), F.col("_full"))))
        .select("source_key", "source_size", "target", "_scale")
    )


def _picked(passes: int) -> Column:
    """Whether one of the first ``passes`` passes took the document; each left its limits in the source's row."""
    took = [
        (F.col("_size") <= F.col(f"_most{i}"))
        & ((F.col("_band") < F.col(f"_edge{i}")) | (F.col("_rank") <= F.col(f"_cut{i}")))
        for i in range(passes)
    ]
    return reduce(lambda a, b: a | b, took, F.lit(False))


def _sample(rows: DataFrame, plan: DataFrame, side: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add to each source's row the rank up to which documents are taken, for each pass."""
    upto = Window.partitionBy("source_key").orderBy("_band")
    within = Window.partitionBy("source_key").orderBy("_rank").rangeBetween(Window.unboundedPreceding, 0)
    for i in range(PASSES):
        plan = plan.withColumn(f"_most{i}", F.lit(float("inf")) if i == 0 else F.col("_gap"))
        left = _ranked(rows.join(side(plan), "source_key").where((F.col("_share") > 0) & F.col("_odds").isNotNull()))
        left = left.where((F.col("_size") <= F.col(f"_most{i}")) & ~_picked(i))
        bands = (
            left.groupBy("source_key", "_band").agg(F.sum("_size").alias("_sum"), F.first("_gap").alias("_gap"))
            .withColumn("_upto", F.sum("_sum").over(upto))
        )
        over = F.col("_upto") > F.col("_gap")
        edges = bands.groupBy("source_key").agg(
            F.coalesce(F.min(F.when(over, F.col("_band"))), F.lit(BANDS)).alias(f"_edge{i}"),
            F.coalesce(F.max(F.when(~over, F.col("_upto"))), F.lit(0)).alias("_before"),
        )
        # Documents of equal rank are taken together or not at all.
        cuts = (
            left.join(side(edges), "source_key").where(F.col("_band") == F.col(f"_edge{i}"))
            .withColumn("_upto", F.col("_before") + F.sum("_size").over(within))
            .where(F.col("_upto") <= F.col("_gap"))
            .groupBy("source_key").agg(F.max("_rank").alias(f"_cut{i}"), F.max("_upto").alias("_upto"))
        )
        plan = saved(
            plan.join(side(edges), "source_key", "left").join(side(cuts), "source_key", "left")
            .withColumn(f"_edge{i}", F.coalesce(f"_edge{i}", F.lit(0)))
            .withColumn(f"_cut{i}", F.coalesce(f"_cut{i}", F.lit(-1.0)))
            .withColumn("_gap", F.col("_gap") - F.coalesce("_upto", "_before", F.lit(0)))
            .drop("_before", "_upto")
        )
    return plan


def _ranked(rows: DataFrame) -> DataFrame:
    """Pareto ranks: random odds over odds of inclusion.

    What makes the chances of a source add up to its share is one factor for all its documents.
    The order doesn't depend on it, so only the documents' own odds are divided out.
    """
    rank = F.col("_odds") * F.col("_scale")
    band = F.when(rank.isNotNull(), F.least(F.floor(BANDS * (1 - 1 / (1 + rank))).cast("int"), F.lit(BANDS - 1)))
    return rows.withColumn("_rank", rank).withColumn("_band", band)


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    max_repeat: float = 3.0,
    seed: int = 17,
    prefer: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to ``docs``; such columns are replaced.

    ``weights`` has a row for each source (source, weight); sources without a positive weight
    supply nothing. ``copies`` says how often the mix holds the document. Beyond the copies that
    all documents of a source get, a document's odds of one more grow with ``prefer``; where that is
    null or not above 0 there is none, and without it all odds are equal. Draws depend on the
    seed and the id, so reruns agree, and rows that repeat an id are taken together. Documents
    stay where they are: only ids, sizes and a row for each source are shuffled.
    """
    draw = unit_draw(F.lit(seed), F.col(id_col))
    liking = F.lit(1.0) if prefer is None else prefer.cast("double")
    liking = F.when((liking > 0) & (liking < float("inf")), liking)
    drawn = (source_key(F.col(source_col)).alias("source_key"), size.alias("_size"), (draw / (1 - draw) / liking).alias("_odds"))
    rows = saved(docs.select(*drawn, liking.alias("_liking")))
    # Ranks are scaled by a power of two, which changes no digit of them, to fill the bands evenly.
    scale = F.pow(F.lit(2.0), F.round(F.log2(F.avg("_liking"))))
    sizes = rows.groupBy("source_key").agg(F.sum("_size").alias("source_size"), F.coalesce(scale, F.lit(1.0)).alias("_scale"))
    weighted = sizes.join(weights.select(source_key(F.col("source")).alias("source_key"), "weight"), "source_key")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = saved(
        source_targets(weighted, max_repeat)
        .withColumn("_whole", F.floor(ratio + 1e-9).cast("int"))
        .withColumn("_share", F.greatest(ratio - F.col("_whole"), F.lit(0.0)))
        .withColumn("_gap", F.col("_share") * F.col("source_size"))
    )
    side = F.broadcast if plan.count() <= BROADCAST_ROWS else (lambda df: df)
    plan = _sample(rows, plan, side)
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    placed = docs.select(*own, *drawn)
    copies = F.col("_whole") + F.when((F.col("_share") > 0) & _picked(PASSES), 1).otherwise(0)
    return _ranked(placed.join(side(plan), "source_key", "left")).select(
        *own,
        F.col("_size").alias("size"),
        F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        F.coalesce(copies, F.lit(0)).alias("copies"),
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as ``copies`` says."""
    return mixed.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).drop("copies")
