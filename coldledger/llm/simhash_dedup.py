"""Near-duplicate documents: SimHash fingerprints that differ in few bits.

Fingerprints within distance ``d`` meet halfway: each emits every variant of itself within
half of ``d``, and two that are close enough share a variant. Shuffled on variants, all that
meet there are linked to one of them, so a crowd of near copies makes a star, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldledger.llm.components import component_roots
from coldledger.llm.tables import keep_ids, saved, text_bytes

BITS = 64
SEED = 42
# Shingles of a very long text are counted in pieces of so many.
PIECE = 1 << 16


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 of each run of ``words`` words, A-Z lower-cased, joined by single spaces."""
    line = b" ".join(text.lower().split())
    if not line:
        return np.empty(0, np.uint64)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.append(gaps, len(line))
    last = max(len(starts) - words + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(words, len(ends)) - 1 :].tolist(), strict=True)
    return np.fromiter((xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans), np.uint64, last)


def majority_bits(hashes: np.ndarray) -> int:
    """A bit is 1 if it is 1 in over half the hashes; no hashes give 0. As a signed 64-bit number."""
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), PIECE):
        piece = np.ascontiguousarray(hashes[at : at + PIECE], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(piece, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int) -> Column:
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([majority_bits(shingle_hashes(t, words)) for t in texts], dtype="int64")

    return simhash(text)


def _variants(fingerprint_col: Column, distance: int) -> Column:
    """Array of (variant, flips) for all values within ``distance`` bits."""
    masks = [0]
    for flips in range(1, distance + 1):
        masks += [sum(1 << bit for bit in bits) for bits in combinations(range(BITS), flips)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    flipped = F.array(*[F.lit(m).cast("long") for m in signed])
    return F.transform(flipped, lambda m: F.struct(fingerprint_col.bitwiseXOR(m).alias("variant"), F.bit_count(m).alias("flips")))


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all ``id`` whose ``fingerprint`` differ in at most ``max_bits`` bits.

    Where variants meet, the smallest id within the smaller half-distance is the centre; all
    others there are within ``max_bits`` of it, and each close pair meets at some variant.
    """
    inner, outer = max_bits // 2, max_bits - max_bits // 2
    met = prints.select("id", "fingerprint", F.explode(_variants(F.col("fingerprint"), outer)).alias("v")).select(
        "id", "fingerprint", F.col("v.variant").alias("variant"), F.col("v.flips").alias("flips")
    )
    centre = F.min(F.when(F.col("flips") <= inner, F.struct("id", "fingerprint"))).over(Window.partitionBy("variant"))
    return (
        met.withColumn("centre", centre)
        .where((F.col("id") != F.col("centre.id")))
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("centre.fingerprint"))) <= max_bits)
        .select(F.col("id").alias("a"), F.col("centre.id").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """For each row: its id, ``fingerprint`` (a long) and ``component_id``, the smallest id linked to it.

    Texts without words, null ones included, have fingerprint 0 and are linked like others.
    Rows without an id take part; ``component_id`` is null only if all rows linked lack one.
    Other columns take no part. Each fingerprint enters the search once, however many
    documents share it.
    """
    prints = saved(docs.select(F.col(id_col).alias("id"), fingerprint(text_bytes(text_col), words).alias("fingerprint")))
    first = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("least")))
    # Fingerprints stand for their documents in the search: none is null or occurs twice.
    roots = component_roots(close_links(first.select(F.col("fingerprint").alias("id"), "fingerprint"), max_bits))
    placed = first.join(roots, first["fingerprint"] == roots["a"], "left").select(
        "fingerprint", "least", F.coalesce("b", "fingerprint").alias("root")
    )
    smallest = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    component = placed.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without near copies: the document with the smallest id of each group stays.

    If ids are missing or repeat, rows are numbered anew for the search, and one row of each group stays.
    """
    odd = docs.groupBy(id_col).count().where(F.col(id_col).isNull() | (F.col("count") > 1))
    if not odd.isEmpty():
        numbered = saved(docs.withColumn("_row", F.monotonically_increasing_id()))
        return drop_near_duplicates(numbered, "_row", **options).drop("_row")
    groups = near_duplicates(docs, id_col, **options)
    return keep_ids(docs, saved(groups.where(F.col(id_col) == F.col("component_id")).select(id_col)), id_col)
