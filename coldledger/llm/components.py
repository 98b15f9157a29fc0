"""Connected components of a graph whose links never leave the cluster.

Two steps alternate: every node ties its larger neighbours to its smallest one, then itself
and its smaller neighbours to the smallest. Paths fold up, and each component ends as a star
around its smallest node. Smallest neighbours are pre-aggregated before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldledger.llm.tables import saved, until_stable


def _tie_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _tie_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).union(others).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """For links (a, b): each node ``a`` that isn't the smallest of its component, and that one as ``b``."""

    def digest(state: DataFrame) -> object:
        return state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    # Saved first: every step reads its links several times, and finding them may be costly.
    return until_stable(lambda state: _tie_smaller(_tie_larger(state)), saved(links), digest)
