"""Near copies among vectors: all pairs with the same label and at least a given cosine.

Unit vectors are rotated and split into blocks. The squared distance of a close pair is the sum of
its distances in the blocks, so it is within its proportional share in at least one of them. Each
block is joined by range on its own few dimensions, and exact cosines decide about the pairs found.

A label with many vectors is cut into cells, by the signs of a block's first coordinates. A vector
also enters the cells within half the range of it; a pair counts in the cell that holds its middle,
in the first block that finds it, so partial results simply add up and no pair is passed on.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldledger.llm.components import component_roots
from coldledger.llm.tables import BROADCAST_ROWS, finite_vector, saved

BLOCKS = 8
# Vectors of one label, or of one cell, that are joined in one task.
CELL = 1 << 14
# Rows that a sweep compares with all in their range at once, and pairs that are checked at once.
STRIP = 256
PAIRS = 1 << 16
# Room for rounding when pairs are looked for; the pairs found are checked exactly.
SLACK = 1e-9

KEYS = ["label", "block", "cell", "tile", "other_tile"]


def unit_vectors(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def rotated(x: np.ndarray, seed: int = 5) -> np.ndarray:
    """Random signs, then a Walsh-Hadamard transform: distances stay, and each row depends on nothing else."""
    width = 1 << (x.shape[1] - 1).bit_length()
    y = np.zeros((len(x), width))
    y[:, : x.shape[1]] = x * np.random.default_rng(seed).choice((-1.0, 1.0), x.shape[1])
    step = 1
    while step < width:
        pairs = y.reshape(len(y), -1, 2, step)
        y = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(y), width)
        step *= 2
    return y / math.sqrt(width)


class Subspaces:
    """Blocks of equal width of rotated vectors, and the squared distance that each may hold of a close pair."""

    def __init__(self, width: int, least: float):
        self.count = min(BLOCKS, width)
        self.width = width // self.count
        self.budget = 2 * (1 - least) / self.count + SLACK
        self.reach = math.sqrt(self.budget)

    def part(self, y: np.ndarray, block: int) -> np.ndarray:
        return y[:, block * self.width : (block + 1) * self.width]

    def near(self, y: np.ndarray, a: np.ndarray, b: np.ndarray, block: int) -> np.ndarray:
        z = self.part(y, block)
        return ((z[a] - z[b]) ** 2).sum(axis=1) <= self.budget


def signs(z: np.ndarray, bits: int) -> np.ndarray:
    return (z[:, :bits] >= 0) @ (1 << np.arange(bits))


def cells(z: np.ndarray, bits: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell): the cells that lie within ``reach`` of each row."""
    flips = np.arange(1 << bits)
    chosen = (flips[:, None] >> np.arange(bits)) & 1
    row, flip = np.nonzero((z[:, :bits] ** 2) @ chosen.T <= reach * reach + SLACK)
    return row, signs(z, bits)[row] ^ flips[flip]


def in_range(z: np.ndarray, budget: float, reach: float):
    """Pairs of rows (a, b) within the budget, or hardly beyond it: a sweep along the first coordinate."""
    order = np.argsort(z[:, 0], kind="stable")
    z = z[order]
    ends = np.searchsorted(z[:, 0], z[:, 0] + reach + SLACK, side="right")
    size = (z * z).sum(axis=1)
    for at in range(0, len(z), STRIP):
        to = min(at + STRIP, len(z))
        far = size[at:to, None] + size[at : ends[to - 1]] - 2 * (z[at:to] @ z[at : ends[to - 1]].T)
        a, b = np.nonzero(far <= budget + SLACK)
        a, b = a[a < b] + at, b[a < b] + at
        for k in range(0, len(a), PAIRS):
            yield order[a[k : k + PAIRS]], order[b[k : k + PAIRS]]


def tie(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` after links between a and b: the smallest row that each is known to hang together with."""
    while True:
        ra, rb = roots[a], roots[b]
        if (ra == rb).all():
            return roots
        low = np.minimum(ra, rb)
        np.minimum.at(roots, ra, low)
        np.minimum.at(roots, rb, low)
        while (roots[roots] != roots).any():
            roots = roots[roots]


def join_cell(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """(node, links, root) of the vectors of one cell, or of two tiles of it, that link with others."""
    first = rows.iloc[0]
    x = np.stack(rows["vector"].to_numpy()).astype("f8")
    unit = unit_vectors(x)
    y = rotated(unit)
    spaces, bits, tile = Subspaces(y.shape[1], least), int(first["bits"]), rows["own_tile"].to_numpy()
    weight, links, roots = rows["weight"].to_numpy(), np.zeros(len(rows), np.int64), np.arange(len(rows))
    for block in range(spaces.count) if first["block"] < 0 else [int(first["block"])]:
        z = spaces.part(y, block)
        for a, b in in_range(z, spaces.budget, spaces.reach):
            own = spaces.near(y, a, b, block)
            if first["tile"] != first["other_tile"]:
                own &= tile[a] != tile[b]
            if bits:
                own &= signs(z[a] + z[b], bits) == first["cell"]
            a, b = a[own], b[own]
            for before in range(block):
                new = ~spaces.near(y, a, b, before)
                a, b = a[new], b[new]
            close = (unit[a] * unit[b]).sum(axis=1) >= least
            a, b = a[close], b[close]
            np.add.at(links, a, weight[b])
            np.add.at(links, b, weight[a])
            roots = tie(roots, a, b)
    node, linked = rows["node"].to_numpy(), links > 0
    return pd.DataFrame({"node": node[linked], "links": links[linked], "root": node[roots[linked]]})


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def in_cells(nodes: DataFrame, least: float, cell_size: int) -> DataFrame:
    """Vectors with the keys of each cell they enter; cells with too many vectors are joined tile by tile."""
    large = saved(nodes.groupBy("label").count().where(F.col("count") > cell_size))
    bits = F.ceil(F.log2(F.col("count") / cell_size)).cast("int").alias("bits")
    nodes = nodes.join(_small(large.select("label", bits)), "label", "left")
    whole = nodes.where(F.col("bits").isNull()).select(
        *[F.lit(v).alias(k) for k, v in (("block", -1), ("cell", 0), ("bits", 0), ("tile", 0), ("other_tile", 0), ("own_tile", 0))],
        *("label", "node", "weight", "vector"),
    )
    if large.isEmpty():
        return whole

    @F.pandas_udf("array<struct<block: int, cell: int, bits: int>>")
    def entered(vectors: pd.Series, bits: pd.Series) -> pd.Series:
        found: list[list] = [[] for _ in vectors]
        sizes = vectors.map(len).to_numpy()
        for size, wish in {*zip(sizes.tolist(), bits.tolist(), strict=True)}:
            rows = np.flatnonzero((sizes == size) & (bits.to_numpy() == wish))
            y = rotated(unit_vectors(np.stack(vectors.to_numpy()[rows]).astype("f8")))
            spaces = Subspaces(y.shape[1], least)
            used = min(int(wish), spaces.width)
            for block in range(spaces.count):
                for row, cell in zip(*cells(spaces.part(y, block), used, spaces.reach / 2), strict=True):
                    found[rows[row]].append({"block": block, "cell": int(cell), "bits": used})
        return pd.Series(found)

    cut = nodes.where(F.col("bits").isNotNull())
    cut = cut.select("label", "node", "weight", "vector", F.explode(entered("vector", "bits")).alias("at"))
    cut = cut.select("label", "node", "weight", "vector", "at.*")
    crowded = cut.groupBy("label", "block", "cell").count().where(F.col("count") > cell_size)
    crowded = crowded.select("label", "block", "cell", F.ceil(F.col("count") / cell_size).cast("int").alias("tiles"))
    cut = cut.join(_small(saved(crowded)), ["label", "block", "cell"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    cut = cut.withColumn("own_tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
    cut = cut.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return whole.unionByName(
        cut.withColumn("tile", F.least("own_tile", "met")).withColumn("other_tile", F.greatest("own_tile", "met")).drop("met", "tiles")
    )


def link_vectors(
    vectors: DataFrame,
    least: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cell_size: int = CELL,
) -> DataFrame:
    """For each row: its id, ``n_links``, ``component_id`` and ``kept``.

    Rows link if their labels are equal and the cosine of their vectors is at least ``least``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id that
    links lead to, and ``kept`` says whether that is the row's own. Rows without a label, and
    vectors that are null, empty, zero or hold null or non-finite components, link with nothing;
    so do vectors of different lengths. Rows without an id take part; they are kept only if no row
    they hang together with has one. Equal vectors enter the search once, however many rows hold them.
    """
    usable = finite_vector(vector_col) & F.exists(vector_col, lambda x: x != 0) & F.col(label_col).isNotNull()
    group = F.concat_ws(":", F.size(vector_col), F.col(label_col).cast("string"))
    digest: Column = F.sha2(F.concat_ws("|", group, F.col(vector_col).cast("string")), 256)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, digest).alias("digest"))
    nodes = (
        vectors.where(usable)
        .select(F.col(id_col).alias("id"), group.alias("label"), digest.alias("digest"), F.col(vector_col).alias("vector"))
        .groupBy("label", "digest")
        .agg(F.count(F.lit(1)).alias("weight"), F.min("id").alias("least_id"), F.first("vector").alias("vector"))
    )
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()))
    found = saved(
        in_cells(nodes.select("label", "node", "weight", "vector"), least, cell_size)
        .groupBy(*KEYS)
        .applyInPandas(lambda cell: join_cell(cell, least), "node long, links long, root long")
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = component_roots(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    placed = (
        nodes.drop("vector", "label")
        .join(links, "node", "left")
        .join(roots.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    placed = saved(placed)
    smallest = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    placed = placed.join(smallest, "root").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id"
    )
    component = F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return rows.join(placed, "digest", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
