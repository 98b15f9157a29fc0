"""Find benchmark items in documents.

A document is cut into windows as long as the items, wherever it shares a shingle with one
(windows without a shared shingle have similarity 0). Each window's SimHash is looked up in
a multi-index: fingerprints are cut into one block more than the bits that may differ, so
all items within that radius agree with the window in some block. Exact weighted-shingle
similarity then decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldledger.llm.tables import text_bytes

# Letters and digits stay, A-Z lower-cased; other ASCII characters part words.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
MIX = np.uint64(0x9E3779B97F4A7C15)
# A similarity of 0.8 makes about 10 of 64 bits differ; three deviations more lose no such pair.
RADIUS = 20
# Benchmark text that one pass over the documents holds in each task.
PASS_BYTES = 8 << 20

MATCH_TYPE = "array<struct<item_id:bigint,start:int,words:int,similarity:double>>"


def shingles(text: bytes, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` words; a shorter text is one shingle, no words give none."""
    words = text.translate(FOLD).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = (runs ^ hashes[k : k + len(runs)]) * MIX
        runs ^= runs >> np.uint64(29)
    return runs


def simhash(hashes: np.ndarray) -> int:
    bits = np.unpackbits(np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all shingles, each weighing as often as it occurs."""
    values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = np.bincount(place[: len(a)], minlength=len(values))
    right = np.bincount(place[len(a) :], minlength=len(values))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


@dataclass
class ItemIndex:
    """Benchmark items by shingle and by blocks of their fingerprints."""

    size: int
    radius: int
    threshold: float

    def fill(self, items: list[tuple[int, bytes]]) -> ItemIndex:
        self.items = [(i, s) for i, text in items if len(s := shingles(text, self.size))]
        self.known = np.concatenate([s for _, s in self.items] or [np.empty(0, np.uint64)])
        self.windows = np.array([(at, len(s)) for _, s in self.items for at in range(len(s))], np.int64).reshape(-1, 2)
        order = np.argsort(self.known, kind="stable")
        self.known, self.windows = self.known[order], self.windows[order]
        cuts = np.linspace(0, 64, self.radius + 2).astype(int)
        self.parts = [(int(a), (1 << int(b - a)) - 1) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        self.prints = [simhash(s) for _, s in self.items]
        self.blocks: dict[tuple[int, int], list[int]] = {}
        for n, fp in enumerate(self.prints):
            for key in self.keys(fp):
                self.blocks.setdefault(key, []).append(n)
        return self

    def keys(self, fp: int) -> list[tuple[int, int]]:
        return [(k, fp >> at & mask) for k, (at, mask) in enumerate(self.parts)]

    def item_windows(self, text: np.ndarray) -> np.ndarray:
        """Start and length, in shingles, of every item-sized window that would align a shared shingle."""
        first = np.searchsorted(self.known, text, "left")
        hits = np.searchsorted(self.known, text, "right") - first
        at = np.repeat(np.arange(len(text)), hits)
        if not len(at):
            return np.empty((0, 2), np.int64)
        entry = np.arange(len(at)) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(first, hits)
        start = np.clip(at - self.windows[entry, 0], 0, None)
        return np.unique(np.column_stack([start, np.minimum(self.windows[entry, 1], len(text) - start)]), axis=0)

    def find(self, text: bytes) -> list[tuple[int, int, int, float]]:
        """The best window of each item that ``text`` holds: item, start, length, similarity."""
        own, best = shingles(text, self.size), {}
        for start, length in self.item_windows(own).tolist():
            window = own[start : start + length]
            fp = simhash(window)
            for n in {n for key in self.keys(fp) for n in self.blocks.get(key, ())}:
                if (fp ^ self.prints[n]).bit_count() <= self.radius:
                    alike = weighted_similarity(window, self.items[n][1])
                    item = self.items[n][0]
                    if alike >= self.threshold and alike > best.get(item, (0, 0, 0))[2]:
                        best[item] = (start, length, alike)
        return [(item, *best[item]) for item in sorted(best, key=lambda i: (i is None, i or 0))]


def _matcher(index: Broadcast, size: int, radius: int, threshold: float):
    names = ("item_id", "start", "words", "similarity")

    @F.pandas_udf(MATCH_TYPE)
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = ItemIndex(size, radius, threshold).fill(index.value)
        for texts in batches:
            yield pd.Series([[dict(zip(names, m, strict=True)) for m in known.find(t)] for t in texts])

    return match


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    size: int = 5,
    threshold: float = 0.8,
    radius: int = RADIUS,
) -> DataFrame:
    """Add ``matches`` to ``docs``: items whose text occurs there, with start and length in shingles.

    Documents stay in their tasks. Of the benchmark, each pass holds ``PASS_BYTES`` of text; a
    larger one takes more passes. Null and empty texts, of documents or items, match nothing.
    Repeated items are reported under each id, and those without an id together under null. A column named ``matches`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), text_bytes(item_text_col).alias("text"))
    held = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = held // PASS_BYTES + 1
    found = docs.withColumn("matches", F.array().cast(MATCH_TYPE))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == k)
        index = spark.sparkContext.broadcast([(r.id, bytes(r.text)) for r in part.toLocalIterator()])

        match = _matcher(index, size, radius, threshold)
        found = found.withColumn("matches", F.concat("matches", match(text_bytes(text_col))))
    return found
