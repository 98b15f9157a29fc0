"""Nearest neighbours by learned partitions.

A bounded sample of vectors gives a graph of nearest neighbours, which is halved again and
again into parts of equal size with few links between them. A small classifier learns which
part a vector belongs to. It places every vector, and sends each query to its most probable
parts, where exact inner products rank the vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldledger.llm.tables import saved

LINKS = 12
# Vectors and queries that meet in one task at most, about.
CHUNK = 8192


def neighbour_graph(x: np.ndarray, links: int) -> np.ndarray:
    """For each row, the rows with the largest cosine."""
    near = x @ x.T
    np.fill_diagonal(near, -np.inf)
    return np.argpartition(-near, min(links, len(x) - 2), axis=1)[:, :links]


def halve(graph: np.ndarray, nodes: np.ndarray, draw: np.random.Generator, steps: int = 80) -> tuple[np.ndarray, np.ndarray]:
    """Split nodes at the median of the graph's slowest smooth vector, so that few links are cut."""
    place = np.full(len(graph), -1)
    place[nodes] = np.arange(len(nodes))
    ends = place[graph[nodes]]
    inside = ends >= 0
    a, b = np.repeat(np.arange(len(nodes)), inside.sum(axis=1)), ends[inside]
    degree = np.maximum(np.bincount(a, minlength=len(nodes)) + np.bincount(b, minlength=len(nodes)), 1)
    v = draw.standard_normal(len(nodes))
    for _ in range(steps):
        v -= (v * degree).sum() / degree.sum()
        v /= np.linalg.norm(v) or 1
        moved = np.bincount(a, v[b], len(nodes)) + np.bincount(b, v[a], len(nodes))
        v = (v + moved / degree) / 2
    order = np.argsort(v, kind="stable")
    return nodes[order[: len(nodes) // 2]], nodes[order[len(nodes) // 2 :]]


def balanced_parts(graph: np.ndarray, parts: int, seed: int) -> np.ndarray:
    """Part number of each node; ``parts`` is a power of two, and parts differ by one node at most in size."""
    draw, groups = np.random.default_rng(seed), [np.arange(len(graph))]
    while len(groups) < parts:
        groups = [half for g in groups for half in halve(graph, g, draw)]
    label = np.empty(len(graph), int)
    for k, g in enumerate(groups):
        label[g] = k
    return label


def part_chances(x: np.ndarray, parts: int, seed: int) -> np.ndarray:
    """Where each vector and its neighbours lie: half the weight on its own part, half on theirs."""
    if parts == 1:
        return np.ones((len(x), 1))
    graph = neighbour_graph(x, LINKS)
    own = np.eye(parts)[balanced_parts(graph, parts, seed)]
    return (own + own[graph].mean(axis=1)) / 2


@dataclass
class Router:
    """A network with one hidden layer, from a vector to the probability of each part."""

    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.w1 + self.b1, 0) @ self.w2 + self.b2


def unit(x: np.ndarray) -> np.ndarray:
    largest = np.abs(x).max(axis=1, keepdims=True)  # first, so that squares neither vanish nor overflow
    x = x / largest
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_router(x: np.ndarray, near: np.ndarray, seed: int, hidden: int = 128, rounds: int = 10) -> Router:
    """Learn each vector's probabilities ``near`` by Adam steps on cross-entropy, over shuffled batches."""
    parts = near.shape[1]
    draw = np.random.default_rng(seed)
    net = [draw.standard_normal((x.shape[1], hidden)) * np.sqrt(2 / x.shape[1]), np.zeros(hidden), np.zeros((hidden, parts)), np.zeros(parts)]
    first, second, step = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net], 0
    for _ in range(rounds):
        for rows in np.array_split(draw.permutation(len(x)), max(len(x) // 128, 1)):
            inner = np.maximum(x[rows] @ net[0] + net[1], 0)
            out = inner @ net[2] + net[3]
            out = np.exp(out - out.max(axis=1, keepdims=True))
            out /= out.sum(axis=1, keepdims=True)
            out = (out - near[rows]) / len(rows)
            back = (out @ net[2].T) * (inner > 0)
            step += 1
            for i, g in enumerate((x[rows].T @ back, back.sum(axis=0), inner.T @ out, out.sum(axis=0))):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                net[i] = net[i] - 0.003 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return Router(*net)


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, is_query: Column) -> DataFrame:
    """(id, vector, is_query) of vectors that are not null, empty or zero and hold only finite numbers."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = df.select(F.col(id_col).alias("id"), v.alias("vector"), is_query.alias("is_query"))
    return rows.where(finite & F.exists("vector", lambda c: c != 0))


def nearest_in(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows with the largest inner product for each query; ties go to the smaller id.

    Of equal vectors only the ``k + 1`` smallest ids can be among them, so others are passed over.
    """
    rows = rows.sort_values("id", kind="stable")
    vectors = np.stack(rows["vector"].to_numpy())
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    keep = pd.Series(same.ravel()).groupby(same.ravel()).cumcount().to_numpy() <= k
    vectors, ids = vectors[keep], rows["id"].to_numpy()[keep]
    asked, names = np.stack(queries["vector"].to_numpy()), queries["id"].to_numpy()
    found = []
    for at in range(0, len(asked), 512):
        rough = asked[at : at + 512] @ vectors.T
        least = -np.partition(-rough, min(k, len(ids) - 1), axis=1)[:, min(k, len(ids) - 1)]
        slack = 1e-9 * (np.abs(rough).max(axis=1) + 1e-300)
        for i, near in enumerate(rough >= (least - slack)[:, None]):
            near = np.flatnonzero(near)
            near = near[ids[near] != names[at + i]]
            exact = np.einsum("ij,j->i", vectors[near], asked[at + i])
            best = np.lexsort((ids[near], -exact))[:k]
            found.append(pd.DataFrame({"query_id": names[at + i], "id": ids[near][best], "score": exact[best]}))
    return pd.concat(found)


def pieces(rows: int) -> int:
    return max(1, -(-rows // CHUNK))


def search(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    sample: int = 4096,
    parts: int = 16,
    probes: int = 13,
    seed: int = 3,
) -> DataFrame:
    """``query_id, rank, <id_col>, score`` of the ``k`` nearest rows found for each row where ``is_query`` holds.

    ``sample`` vectors at most, drawn by a hash of the id, teach the partition; all are indexed.
    Vectors spread evenly in all directions need most of the parts for a recall of 0.95, which the
    default gives; clustered ones need few. A query goes to its ``probes`` most probable parts, and on until these hold plenty of rows.
    Vectors that are null, zero, not finite, or of another length than most take no part. A row
    is never its own neighbour; if there are fewer than ``k`` others, all are returned. Parts
    and the queries sent to them are dealt in chunks, so no task holds a whole part.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, id_col, vector_col, is_query)
    drawn = usable.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").collect()
    lengths = [len(r.vector) for r in drawn]
    if not drawn:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    width = max(sorted(set(lengths)), key=lengths.count)
    x = unit(np.array([r.vector for r in drawn if len(r.vector) == width]))
    while parts > 1 and len(x) < 32 * parts:
        parts //= 2
    router = fit_router(x, part_chances(x, parts, seed), seed)

    @F.pandas_udf("array<int>")
    def by_chance(v: pd.Series) -> pd.Series:
        """Part numbers, the most probable first."""
        if not len(v):
            return pd.Series([], dtype=object)
        return pd.Series(list(np.argsort(-router.scores(unit(np.stack(v.to_numpy()))), axis=1, kind="stable").astype("int32")))

    placed = saved(usable.where(F.size("vector") == width).withColumn("parts", by_chance("vector")))
    held = {r.part: r.rows for r in placed.groupBy(F.col("parts")[0].alias("part")).agg(F.count("id").alias("rows")).collect()}
    plenty = min(8 * k, sum(held.values()))

    # A part's rows, added up along a query's list; the part is asked while fewer than plenty stand before it.
    rows_of = F.array(*[F.lit(held.get(p, 0)) for p in range(parts)])
    before = lambda i: F.aggregate(F.slice("parts", 1, i), F.lit(0), lambda s, p: s + F.get(rows_of, p))
    asked = F.filter("parts", lambda p, i: (i < probes) | (before(i) < plenty))
    sent = placed.where("is_query").select("id", "vector", F.explode(asked).alias("part"))
    asks = {r.part: r.rows for r in sent.groupBy("part").agg(F.count("id").alias("rows")).collect()}
    chunks = F.array(*[F.lit(pieces(held.get(p, 0))) for p in range(parts)])
    blocks = F.array(*[F.lit(pieces(asks.get(p, 0))) for p in range(parts)])

    def dealt(rows: DataFrame, own: str, ways: Column, other: str, copies: Column) -> DataFrame:
        """Each row in one of its own side's pieces, and there once for every piece of the other side."""
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.get(ways, F.col("part"))).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.get(copies, F.col("part")) - 1))
        )

    index = placed.select("id", "vector", F.col("parts")[0].alias("part"))
    together = ("part", "chunk", "block")
    near = (
        dealt(sent, "block", blocks, "chunk", chunks).groupBy(*together)
        .cogroup(dealt(index, "chunk", chunks, "block", blocks).groupBy(*together))
        .applyInPandas(
            lambda q, rows: nearest_in(q, rows, k) if len(q) and len(rows) else pd.DataFrame({"query_id": [], "id": [], "score": []}),
            "query_id long, id long, score double",
        )
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (
        near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
