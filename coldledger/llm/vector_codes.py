"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

The codebooks are learned by Lloyd's rounds whose members stay where they are. An owner holds the
parts of one (position, entry, salt). In each round it finds the nearest entry for the members it
has and adds up those it keeps; only parts that change their entry go through the shuffle, to an
owner of the new one. The salt spreads an entry that holds a large share of all parts.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldledger.llm.tables import finite_vector

SCALE = 1024
# Scaled components are cut off here, so that all squared distances are exact in double precision.
LARGEST = 1 << 20
# About how many members an owner has at most, and how many bytes a task holds.
OWNED = 1 << 16
TASK_BYTES = 64 << 20
# Members that are compared with a codebook at once.
SLAB = 4096

Member = tuple[int, np.ndarray]


@dataclass
class Codebooks:
    """Integer entries by part position, entry and place in the part."""

    entries: np.ndarray

    def nearest(self, position: int, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry for each part (the lower of equally near ones), and the squared distance."""
        book = self.entries[position].astype("f8")
        index, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        for at in range(0, len(parts), SLAB):
            x = parts[at : at + SLAB].astype("f8")
            far = (x * x).sum(axis=1)[:, None] - 2 * (x @ book.T) + (book * book).sum(axis=1)
            index[at : at + SLAB] = far.argmin(axis=1)
            error[at : at + SLAB] = far.min(axis=1)
        return index, error

    def text(self) -> str:
        """All components as decimal numbers, joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def scaled(vectors: Iterable[np.ndarray], width: int) -> np.ndarray:
    """floor(1024 x) for each component; shorter vectors end in zeros."""
    rows = list(vectors)
    out = np.zeros((len(rows), width), np.int32)
    for i, v in enumerate(rows):
        out[i, : len(v)] = np.clip(np.floor(np.asarray(v, "f8") * SCALE), -LARGEST, LARGEST)
    return out


def in_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """(position, row, place in the part)"""
    return vectors.reshape(len(vectors), parts, vectors.shape[1] // parts).transpose(1, 0, 2)


class Owners:
    """Where the members of each (position, entry, salt) live."""

    def __init__(self, parts: int, entries: int, salts: int):
        self.parts, self.entries, self.salts = parts, entries, salts

    def key(self, position: int, entry: int, salt: int) -> int:
        return (position * self.entries + entry) * self.salts + salt

    def place(self, key: int) -> tuple[int, int, int]:
        entry, salt = divmod(key, self.salts)
        return (*divmod(entry, self.entries), salt)

    def send(self, position: int, salt: int, entry: np.ndarray, members: np.ndarray) -> Iterator[Member]:
        """Members by owner of their entry."""
        order = np.argsort(entry, kind="stable")
        found, starts = np.unique(entry[order], return_index=True)
        for e, a, b in zip(found.tolist(), starts, np.append(starts[1:], len(order)), strict=False):
            yield self.key(position, e, salt), members[order[a:b]]


def _merged(pieces: Iterator[Member]) -> Iterator[Member]:
    held: dict[int, list[np.ndarray]] = {}
    for key, members in pieces:
        held.setdefault(key, []).append(members)
    for key, members in held.items():
        yield key, np.concatenate(members) if len(members) > 1 else members[0]


def _replaced(owned: RDD, owners: Owners, books: Codebooks) -> Codebooks:
    """Entries moved to the floor of their members' mean; those without members stay."""
    width = books.entries.shape[2]

    def add_up(residents: Iterator[Member]) -> Iterator[np.ndarray]:
        sums = np.zeros((owners.parts, owners.entries, width + 1), np.int64)
        for key, members in residents:
            position, entry, _ = owners.place(key)
            sums[position, entry, :width] += members.sum(axis=0, dtype=np.int64)
            sums[position, entry, width] += len(members)
        yield sums

    total = owned.mapPartitions(add_up).treeReduce(np.add)
    count = total[:, :, width:]
    return Codebooks(np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books.entries))


def learn_codebooks(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4
) -> Codebooks:
    """Codebooks after so many rounds over all vectors, starting from those with the smallest ids.

    What goes through Spark's driver is one set of codebooks a round, whatever the number of vectors.
    """
    vectors = vectors.where(finite_vector(vector_col)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    count, longest = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = -(-(longest or 0) // parts) * parts
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    books = Codebooks(in_parts(scaled((r["vector"] for r in first), width), parts).astype(np.int64))
    if not width or not count:
        return books
    start, owners = books, Owners(parts, len(first), max(1, math.ceil(count / OWNED)))
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, math.ceil(count * width * 4 / TASK_BYTES))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for salt, batch in enumerate(batches, TaskContext.get().partitionId()):
            sent = [
                (key, pickle.dumps(some))
                for position, members in enumerate(in_parts(scaled(batch["vector"], width), parts))
                for key, some in owners.send(position, salt % owners.salts, start.nearest(position, members)[0], members)
            ]
            yield pd.DataFrame(sent, columns=["key", "members"])

    dealt = vectors.select("vector").mapInPandas(deal, "key long, members binary").rdd
    judged, before = dealt.map(lambda r: (r["key"], pickle.loads(r["members"]))), None
    owned = judged.partitionBy(tasks).mapPartitions(_merged, preservesPartitioning=True)
    for k in range(rounds):
        # Reads what was judged the round before, so that can go once this round's is written.
        learned = _replaced(owned, owners, books)
        if before:
            before.unpersist()
        books = learned
        if k + 1 < rounds:
            before, judged = (judged if k else None), _judged(owned, owners, books)
            owned = _moved(judged, owned.getNumPartitions())
    if rounds > 1:
        judged.unpersist()
    return books


def _judged(owned: RDD, owners: Owners, books: Codebooks) -> RDD:
    """Members with the key of the owner they need now; most need the one they have."""

    def judge(residents: Iterator[Member]) -> Iterator[tuple[bool, Member]]:
        for key, members in residents:
            position, entry, salt = owners.place(key)
            nearest = books.nearest(position, members)[0]
            away = nearest != entry
            if not away.all():
                yield False, (key, members[~away])
            for moved in owners.send(position, salt, nearest[away], members[away]):
                yield True, moved

    return owned.mapPartitions(judge, preservesPartitioning=True).persist(StorageLevel.DISK_ONLY)


def _moved(judged: RDD, tasks: int) -> RDD:
    """All members with their owners; only those that change it are shuffled."""

    def some(moving: bool) -> RDD:
        return judged.mapPartitions(lambda rows: (m for moves, m in rows if moves == moving), preservesPartitioning=not moving)

    return some(False).union(some(True).partitionBy(tasks)).mapPartitions(_merged, preservesPartitioning=True)


def encode_vectors(
    vectors: DataFrame, books: Codebooks, vector_col: str = "embedding", code_col: str = "code", error_col: str = "error"
) -> DataFrame:
    """Usable rows with the entry index of each part (an array) and the squared distance to these entries.

    Rows whose vector is null or holds null or non-finite components are left out; vectors longer
    than the codebooks are cut, shorter ones end in zeros.
    """
    parts, _, width = books.entries.shape

    @F.pandas_udf("code array<int>, error long")
    def encode(column: pd.Series) -> pd.DataFrame:
        members = in_parts(scaled((v[: parts * width] for v in column), parts * width), parts)
        found = [books.nearest(position, m) for position, m in enumerate(members)]
        codes = np.stack([index for index, _ in found], axis=1).astype(np.int32)
        return pd.DataFrame({"code": list(codes), "error": sum(error for _, error in found)})

    coded = vectors.where(finite_vector(vector_col)).withColumn(code_col, encode(vector_col))
    return coded.withColumn(error_col, F.col(f"{code_col}.error")).withColumn(code_col, F.col(f"{code_col}.code"))
