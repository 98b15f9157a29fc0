"""Remove long strings that an earlier document holds already.

Texts are cut where their content says, so that equal strings are cut alike: every string of
``size`` bytes belongs to the 24-byte gram in it that hashes lowest. Only strings whose gram
occurs in several documents can repeat. Those stretches are brought together by gram, each
different one once; their suffixes are sorted by the difference-cover method, and neighbours
in that order that share ``size`` bytes are the same string. Each start then learns the
smallest document that holds its string.

A gram that occurs very often, such as the start of an address, may have other text around it
each time. Its stretches are cut into their strings, which are brought together one by one.

Blocks of documents exchange grams, stretches and answers, never documents, so a passage in
every document or a crowd of copies weighs no more than once for each block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldledger.llm.hash_tables import block_count, in_blocks, in_buckets, packed, unpacked
from coldledger.llm.suffix_array import suffix_order
from coldledger.llm.tables import BROADCAST_ROWS, saved, text_bytes

GRAM = 24
# Low bits of a sort key that hold the place in the text; longer texts are cut in overlapping parts.
PLACE = 24
# Stretches are many times larger than their grams, so they are dealt into so many times more buckets.
FINER = 4
# Bytes whose suffixes are sorted together; sorting takes some 150 times as much memory.
SORTED = 1 << 18
# From so many uses on, the different stretches of one gram could be more than that.
OFTEN = 1 << 12
LARGE = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93))

ANSWERS = "block int, hashes binary, pieces binary, starts binary, ends binary, least binary"


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The number that the 8 bytes from each place on make."""
    return np.ndarray((max(len(text) - 7, 0),), "<u8", text, strides=(1,)).astype(np.uint64)


def _owners(text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    eight = eight_bytes(text)
    grams = eight[:-16] * LARGE[0] ^ eight[8:-8] * LARGE[1] ^ eight[16:] * LARGE[2]
    grams = (grams ^ (grams >> np.uint64(32))) * LARGE[2]
    grams ^= grams >> np.uint64(29)
    low = np.uint64((1 << PLACE) - 1)
    least, width, window = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, size - GRAM + 1
    while 2 * width <= window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    starts = len(text) - size + 1
    least = np.minimum(least[:starts], least[window - width :][:starts]) & low
    first = np.flatnonzero(np.diff(least, prepend=least[:1] + np.uint64(1)))
    # Owners hash low; multiplied again they spread evenly over the buckets.
    return grams[least[first].astype(np.int64)] * LARGE[0], first, np.append(first[1:], starts)


def owners(text: bytes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gram, first start and end of each run of string starts that one gram owns."""
    data, step = np.frombuffer(text, np.uint8), (1 << PLACE) - size
    found = [
        (gram, first + at, end + at)
        for at in range(0, max(len(data) - size + 1, 0), step)
        for gram, first, end in [_owners(np.ascontiguousarray(data[at : at + step + size - 1]), size)]
    ]
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


@dataclass(slots=True)
class Stretch:
    """Text in a block whose starts one gram owns; it may occur in several of the block's documents.

    A single string of a gram that occurs often has its own hash in place of the gram's.
    """

    gram: int
    text: bytes
    least: int


class BlockStretches:
    """The different stretches of a block's documents whose gram occurs in several documents.

    Those whose gram is in ``often`` are held as their single strings.
    """

    def __init__(self, rows: pd.DataFrame, shared: np.ndarray, often: np.ndarray, size: int) -> None:
        found: dict[bytes, Stretch] = {}
        varied: dict[bytes, int] = {}
        cut = set(often.tolist())
        self.size = size
        self.uses: list[list[tuple[int, bytes]]] = []
        for doc, text, copy in zip(rows["id"], rows["text"], rows["copy"], strict=True):
            own = []
            if not copy and len(shared):
                gram, first, end = owners(text, size)
                at = np.minimum(np.searchsorted(shared, gram), len(shared) - 1)
                known = np.flatnonzero(shared[at] == gram)
                for g, a, b in zip(gram[known].tolist(), first[known].tolist(), end[known].tolist(), strict=True):
                    piece = text[a : b + size - 1]
                    own.append((a, piece))
                    if g in cut:
                        varied[piece] = min(varied.get(piece, doc), doc)
                        continue
                    seen = found.setdefault(piece, Stretch(g, piece, doc))
                    seen.least = min(seen.least, doc)
            self.uses.append(own)
        for piece, doc in varied.items():
            for string in self.strings(piece):
                seen = found.get(string)
                if seen is None:
                    found[string] = Stretch(xxhash.xxh64_intdigest(string), string, doc)
                else:
                    seen.least = min(seen.least, doc)
        self.all = sorted(found.values(), key=lambda s: (s.gram, s.text))
        self.number = {s.text: k for k, s in enumerate(self.all)}

    def strings(self, piece: bytes) -> list[bytes]:
        return [piece[i : i + self.size] for i in range(len(piece) - self.size + 1)]

    def parts(self, piece: bytes) -> list[bytes]:
        """What ``piece`` is held as: itself, or the string at each of its starts."""
        return [piece] if piece in self.number else self.strings(piece)


def least_runs(texts: list[bytes], least: list[int], size: int) -> list[list[tuple[int, int, int]]]:
    """For each text, runs (start, end, document) of starts whose ``size`` bytes that smallest document holds first."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    is_start = place <= np.repeat(lengths, lengths) - size
    order = suffix_order(data.astype(np.int64) + 1)
    order = order[is_start[order]]
    eight, fresh = eight_bytes(data), np.zeros(len(order), bool)
    fresh[:1] = True
    for k in [*range(0, size - 8, 8), size - 8]:
        fresh[1:] |= eight[order[1:] + k] != eight[order[:-1] + k]
    document = np.repeat(np.array(least, np.int64), lengths)
    groups = np.minimum.reduceat(document[order], np.flatnonzero(fresh))
    document[order] = groups[np.cumsum(fresh) - 1]

    place, document = place[is_start], document[is_start]
    first = np.flatnonzero((place == 0) | (np.diff(document, prepend=document[:1]) != 0))
    last = np.append(first[1:], len(place)) - 1
    runs = list(zip(place[first].tolist(), (place[last] + 1).tolist(), document[first].tolist(), strict=True))
    edges = [*np.flatnonzero(place[first] == 0).tolist(), len(runs)]
    return [runs[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]


def sortable(groups: Iterable[set[bytes]]) -> Iterator[list[bytes]]:
    """Texts of whole groups, about ``SORTED`` bytes at a time: strings of different grams never match."""
    texts, held = [], 0
    for same in groups:
        texts += same
        held += sum(map(len, same))
        if held >= SORTED:
            yield texts
            texts, held = [], 0
    if texts:
        yield texts


def answer(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """For the stretches of all blocks, the starts whose string an earlier document of another block holds."""
    held, least, only, mixed = [], {}, {}, {}
    for block, grams, pieces, docs, lengths, text in rows.itertuples(index=False):
        ends = np.cumsum(np.frombuffer(lengths, "<i8")).tolist()
        texts = [text[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        docs = np.frombuffer(docs, "<i8").tolist()
        held.append((block, list(zip(np.frombuffer(pieces, "<i8").tolist(), texts, docs, strict=True))))
        for gram, t, doc in zip(unpacked(grams).tolist(), texts, docs, strict=True):
            least[t] = min(least.get(t, doc), doc)
            if only.setdefault(gram, t) != t:
                mixed.setdefault(gram, {only[gram]}).add(t)
    # A stretch that is its gram's only one repeats whole or not at all; the others are compared string by string.
    each: dict[bytes, list[tuple[int, int, int]]] = {}
    for texts in sortable(mixed.values()):
        each |= zip(texts, least_runs(texts, [least[t] for t in texts], size), strict=True)
    out = []
    for block, own in held:
        runs = []
        for piece, text, doc in own:
            whole = ((0, len(text) - size + 1, least[text]),)
            runs += [(piece, *run) for run in each.get(text, whole) if run[2] < doc]
        out.append((block, b"", *(c.tobytes() for c in np.array(runs, "<i8").reshape(-1, 4).T)))
    return pd.DataFrame(out, columns=["block", "hashes", "pieces", "starts", "ends", "least"])


def without(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Bytes removed, maximal runs of them, and what stays."""
    edges = np.zeros(len(text) + 1, np.int64)
    if spans:
        np.add.at(edges, [a for a, _ in spans], 1)
        np.add.at(edges, [b for _, b in spans], -1)
    gone = np.cumsum(edges)[:-1] > 0
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), kept


def later_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids of documents whose whole text a smaller id has."""
    texts = saved(docs.select(F.col(id_col).alias("id"), F.md5(text_bytes(text_col)).alias("digest")))
    first = texts.groupBy("digest").agg(F.min("id").alias("first"), F.count("id").alias("n")).where("n > 1")
    return texts.join(first, "digest").where("id > first").select("id").distinct()


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 50, block_bytes: int = 4 << 20
) -> DataFrame:
    """For each row: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the UTF-8 bytes that stay.

    A byte goes if it lies in a string of ``size`` bytes (24 or more) that also occurs in a document
    with a smaller id, whatever is removed there. Null texts count as empty; texts shorter than
    ``size`` stay whole. Rows that repeat an id are the same document: they take nothing from
    each other. Other columns take no part.
    """
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    blocks = block_count(total, block_bytes)
    copies = saved(later_copies(docs, id_col, text_col).withColumn("copy", F.lit(True)))
    side = F.broadcast if copies.count() <= BROADCAST_ROWS else (lambda df: df)
    dealt = in_blocks(docs, id_col, text_col, blocks).join(side(copies), "id", "left").select(
        "block", "id", "text", F.coalesce("copy", F.lit(False)).alias("copy")
    )

    def list_grams(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = [
            np.unique(owners(t, size)[0], return_counts=True)
            for t, copy in zip(rows["text"], rows["copy"], strict=True) if not copy
        ]
        grams = np.concatenate([*(g for g, _ in own), np.empty(0, np.uint64)])
        grams, place, docs_with = np.unique(grams, return_inverse=True, return_counts=True)
        uses = np.bincount(place, np.concatenate([*(n for _, n in own), np.empty(0, np.int64)]), len(grams))
        several = (docs_with > 1).astype(np.uint8)
        return in_buckets(int(key[0]), blocks, grams, several=several, uses=uses.astype("<i4"))

    def shared_grams(rows: pd.DataFrame) -> pd.DataFrame:
        grams = [unpacked(g) for g in rows["hashes"]]
        _, place, blocks_with = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
        several = np.frombuffer(b"".join(rows["several"]), np.uint8) + blocks_with[place] > 1
        often = several & (np.bincount(place, np.frombuffer(b"".join(rows["uses"]), "<i4"))[place] >= OFTEN)
        edges = np.cumsum([len(g) for g in grams])[:-1]
        return pd.DataFrame(
            {
                "block": rows["block"],
                "hashes": [packed(g[m]) for g, m in zip(grams, np.split(several, edges), strict=True)],
                "often": [packed(g[m]) for g, m in zip(grams, np.split(often, edges), strict=True)],
            }
        )

    def stretches_of(rows: pd.DataFrame, known: pd.DataFrame) -> BlockStretches:
        shared, often = (
            np.sort(np.concatenate([*(unpacked(h) for h in known[c] if h), np.empty(0, np.uint64)]))
            for c in ("hashes", "often")
        )
        return BlockStretches(rows, shared, often, size)

    def list_stretches(key: tuple, rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        found = stretches_of(rows, known).all
        return in_buckets(
            int(key[0]), FINER * blocks, np.array([s.gram for s in found], np.uint64),
            pieces=np.arange(len(found), dtype="<i8"), docs=np.array([s.least for s in found], "<i8"),
            lengths=np.array([len(s.text) for s in found], "<i8"), text=[s.text for s in found],
        )

    def remove(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        found, runs = stretches_of(rows, known), {}
        for columns in known[["pieces", "starts", "ends", "least"]].itertuples(index=False):
            for piece, *run in zip(*(np.frombuffer(c or b"", "<i8").tolist() for c in columns), strict=True):
                runs.setdefault(piece, []).append(run)
        out = []
        for doc, text, copy, uses in zip(rows["id"], rows["text"], rows["copy"], found.uses, strict=True):
            spans = [(0, len(text))] if copy and len(text) >= size else []
            for start, piece in uses:
                for at, part in enumerate(found.parts(piece), start):
                    number = found.number[part]
                    if found.all[number].least < doc:
                        spans.append((at, at + len(part)))
                    else:
                        spans += [(at + a, at + b + size - 1) for a, b, least in runs.get(number, ()) if least < doc]
            out.append((doc, len(text), *without(text, spans)))
        return pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    listed = dealt.groupBy("block").applyInPandas(list_grams, "block int, bucket int, hashes binary, several binary, uses binary")
    shared = listed.groupBy("bucket").applyInPandas(shared_grams, "block int, hashes binary, often binary")
    stretches = dealt.groupBy("block").cogroup(shared.groupBy("block")).applyInPandas(
        list_stretches, "block int, bucket int, hashes binary, pieces binary, docs binary, lengths binary, text binary"
    )
    answers = stretches.groupBy("bucket").applyInPandas(lambda rows: answer(rows.drop(columns="bucket"), size), ANSWERS)
    known = answers.unionByName(shared, allowMissingColumns=True)
    return (
        dealt.groupBy("block").cogroup(known.groupBy("block"))
        .applyInPandas(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("id", id_col)
    )
