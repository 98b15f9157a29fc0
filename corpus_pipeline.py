"""Prepare a text corpus for training: clean, deduplicate, decontaminate, mix and shard it.

Each stage takes the documents that the one before kept, written as Parquet, and returns
documents with the same columns; the last adds the shard. Null texts count as empty ones. Documents
without an id, or with an id that others have too, are judged like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger.llm.decontamination import find_items
from coldledger.llm.language_id import UNKNOWN, fit_languages, identify_languages
from coldledger.llm.mixing import by_length, cyclic_weights, mix_sources, repeated, word_count
from coldledger.llm.queries import SHARDS, SOURCE_WEIGHTS
from coldledger.llm.sharding import assign_shards
from coldledger.llm.simhash_dedup import drop_near_duplicates
from coldledger.llm.tables import table
from coldledger.session import new_work_dir


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those whose language stays undecided.

    Languages are learned from the labelled documents. If there are none, nothing else is dropped.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_languages(docs, model)
    return judged.where((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, words=3, max_bits=2).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = find_items(docs, table(spark, sf_dir, "benchmark"))
    return found.where(F.size("matches") == 0).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or sample documents so that each source supplies its share of the words."""
    weights = cyclic_weights(docs, "source", SOURCE_WEIGHTS)
    size = word_count(F.col("text"))
    return repeated(mix_sources(docs, size, weights, prefer=by_length(size))).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Say in which shard each document belongs."""
    return assign_shards(docs, "doc_id", SHARDS).select(*docs.columns, "shard")


STAGES = [
    ("language identification", keep_readable),
    ("near copies", drop_copies),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written below the shared checkpoint folder."""
    docs, folder = table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
