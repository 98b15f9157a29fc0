"""Words of a corpus that are one edit apart, and the usual spelling of each.

Two words that differ by one edit share all letters outside one piece of the shorter word. The
vocabulary is dealt by these shared letters and sorted by the piece that is left. Each sorted
list is scanned by dynamic programming: all words with a common prefix share one band of the edit
matrix, and a prefix that needs more than one edit is left out with everything behind it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldledger.llm.tables import saved, until_stable

LETTERS = "A-Za-zÀ-ÿ"
LOWER_ASCII = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
# One run in so many loses a letter, by a hash of its document and its letters.
DROP_ONE_IN = 31
# Words and runs that a task gathers before it passes them on.
HELD_WORDS = 200_000
HELD_ROWS = 100_000
# Band of a matrix cell that no path reaches.
FAR = 9
BEST = "struct<minus_n: long, word: string>"


def typed_word(doc_id: str, run: str) -> str:
    """The run in small letters (A-Z only), without one of its letters if its hash says so."""
    word = run.lower() if run.isascii() else run.translate(LOWER_ASCII)
    draw = zlib.crc32(f"{doc_id}:{word}".encode())
    if draw % DROP_ONE_IN:
        return word
    at = draw % len(word)
    return word[:at] + word[at + 1 :]


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 7) -> DataFrame:
    """(word, n): runs of letters of all texts, as :func:`typed_word` gives them, and how often each occurs.

    Words of fewer than ``shortest`` letters are left out. Null texts hold none; a null id counts
    as an empty one.
    """
    runs = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def frame(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": list(counts), "n": np.fromiter(counts.values(), np.int64, len(counts))})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"], strict=True):
                for run, n in Counter(runs.findall(text)).items():
                    word = typed_word(doc_id, run)
                    if len(word) >= shortest:
                        held[word] += n
                if len(held) > HELD_WORDS:
                    yield frame(held)
                    held = Counter()
        yield frame(held)

    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text")
    )
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def in_pieces(words: DataFrame, pieces: int, shortest: int) -> DataFrame:
    """Each word once for every piece it may differ in, and for partners at least and less as long.

    ``size`` is the length of the shorter word of the pairs meant, ``head`` and ``tail`` are the
    letters that both have, and ``piece`` lies between them.
    """
    cuts = F.array(*[F.struct(F.lit(k).alias("part"), F.lit(longer).alias("longer")) for k in range(pieces) for longer in (0, 1)])
    size = F.length("word") - F.col("cut.longer")
    cut = words.withColumn("cut", F.explode(cuts)).withColumn("size", size).where(F.col("size") >= shortest)
    start, rest = F.expr(f"size * cut.part div {pieces}"), F.expr(f"size - size * (cut.part + 1) div {pieces}")
    cut = cut.withColumn("start", start.cast("int")).withColumn("rest", rest.cast("int"))
    return cut.select(
        "size",
        F.col("cut.part").alias("part"),
        F.expr("left(word, start)").alias("head"),
        F.expr("right(word, rest)").alias("tail"),
        F.expr("substring(word, start + 1, length(word) - start - rest)").alias("piece"),
        "n",
    )


def one_edit_apart(texts: list[str], first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j), both ways round, of different texts of one group that are one edit apart.

    ``first`` marks where groups begin; within each, texts differ and are sorted. Row ``d`` of the
    edit matrix of text i is kept for each range of texts with the same first ``d`` letters,
    in a band of three cells around the diagonal.
    """
    count = len(texts)
    sizes = np.fromiter(map(len, texts), np.int64, count)
    letters = np.frombuffer(("\0" + "\0\0\0".join(texts) + "\0" * 4).encode("utf-32-le"), "<u4")
    at = np.cumsum(sizes + 3) - sizes - 2
    begins = np.append(np.flatnonzero(first), count)
    crowd = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    text = np.flatnonzero(np.diff(begins)[crowd] > 1)
    low, high = begins[crowd[text]], begins[crowd[text] + 1]
    left, mid, right = (np.full(len(text), v, np.int8) for v in (FAR, 0, 1))
    alike, depth, found = ~first, 0, []
    while len(text):
        gap = sizes[text] - depth
        edits = np.where(gap == 0, mid, np.where(gap < 0, left, right))
        ends = (sizes[low] == depth) & (edits == 1) & (np.abs(gap) <= 1)
        found.append((text[ends], low[ends]))
        # Ranges with one more letter in common.
        alike[1:] &= letters[at[1:] + depth] == letters[at[:-1] + depth]
        starts = np.flatnonzero(~alike)
        place = np.cumsum(~alike) - 1
        branches = place[high - 1] - place[low] + 1
        came = np.repeat(np.arange(len(text)), branches)
        child = place[low][came] + np.arange(len(came)) - (np.cumsum(branches) - branches)[came]
        low, high = starts[child], np.append(starts[1:], count)[child]
        longer = sizes[low] > depth
        came, low, high = came[longer], low[longer], high[longer]
        text, left, mid, right = text[came], left[came], mid[came], right[came]
        letter, own = letters[at[low] + depth], at[text] + depth
        new_left = np.minimum(left + (letter != letters[own - 1]), mid + 1)
        new_mid = np.minimum(np.minimum(mid + (letter != letters[own]), right + 1), new_left + 1)
        new_right = np.minimum(right + (letter != letters[own + 1]), new_mid + 1)
        near = np.minimum(np.minimum(new_left, new_mid), new_right) <= 1
        text, low, high = text[near], low[near], high[near]
        left, mid, right = (v[near].astype(np.int8) for v in (new_left, new_mid, new_right))
        depth += 1
    empty = [np.empty(0, np.int64)]
    return np.concatenate(empty + [a for a, _ in found]), np.concatenate(empty + [b for _, b in found])


def _summed_up(rows: pd.DataFrame, first: np.ndarray) -> pd.DataFrame:
    """(word, n_near, best) of sorted rows of equal ``size`` and ``part``: near words in the same list."""
    pieces, counts = rows["piece"].tolist(), rows["n"].to_numpy()
    words = (rows["head"] + rows["piece"] + rows["tail"]).to_numpy(object)
    a, b = one_edit_apart(pieces, first)
    shorter = min(map(len, pieces))
    if len(words[0]) - len(pieces[0]) + shorter == rows["size"].iloc[0]:
        meant = np.fromiter(map(len, pieces), np.int64, len(pieces)) == shorter
        a, b = a[meant[a] | meant[b]], b[meant[a] | meant[b]]
    else:  # only words of the greater length are here; their pairs are found elsewhere
        a, b = a[:0], b[:0]
    if rows["part"].iloc[0]:
        # An insertion right at the start of a piece belongs to the piece before.

        def inner(i: int, j: int) -> bool:
            short, long = sorted((pieces[i], pieces[j]), key=len)
            return len(short) == len(long) or long[1:] != short

        own = np.fromiter(map(inner, a.tolist(), b.tolist()), bool, len(a))
        a, b = a[own], b[own]
    rank = np.empty(len(words), np.int64)
    rank[np.argsort(words, kind="stable")] = np.arange(len(words))
    order = np.lexsort((rank[b], -counts[b], a))
    word, at, near = np.unique(a[order], return_index=True, return_counts=True)
    best = b[order][at]
    return pd.DataFrame({"word": words[word], "n_near": near, "best_n": counts[best], "best": words[best]})


def scan_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Scan rows of :func:`in_pieces`, sorted by all columns, list by list."""
    held: list[pd.DataFrame] = []

    def scan(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        keys = [rows[k].to_numpy() for k in ("size", "part", "head", "tail")]
        changed = [np.append(True, k[1:] != k[:-1]) for k in keys]
        first = np.logical_or.reduce(changed)
        edges = np.append(np.flatnonzero(changed[0] | changed[1]), len(rows))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield _summed_up(rows.iloc[a:b], first[a:b])

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < HELD_ROWS:
            continue
        rows = pd.concat(held, ignore_index=True)
        last = rows.iloc[-1]
        open_list = np.logical_and.reduce([rows[k].to_numpy() == last[k] for k in ("size", "part", "head", "tail")])
        done = len(rows) - int(open_list.sum())
        if done:
            yield from scan(rows.iloc[:done])
        held = [rows.iloc[done:]]
    if sum(map(len, held)):
        yield from scan(pd.concat(held, ignore_index=True))


def follow(forms: DataFrame) -> DataFrame:
    """For (word, root) where ``root`` may be a ``word`` again: the last one that each word leads to."""

    def step(state: DataFrame) -> DataFrame:
        onward = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        return state.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))

    def digest(state: DataFrame) -> object:
        return state.agg(F.sum(F.xxhash64("word", "root").cast("decimal(38,0)"))).first()

    return until_stable(step, saved(forms), digest)


def group_variants(words: DataFrame, times: int = 10, shortest: int = 7, pieces: int = 3) -> DataFrame:
    """For each (word, n): how many other words are one edit away, its usual form and its root.

    One edit inserts, deletes or replaces one code point. ``form`` is the near word with the
    largest n (of equal ones the smallest), if that is at least ``times`` the word's own n, else
    null; ``form_n`` is its n. ``root`` follows forms to the last one, and is the word itself if it
    has none. Words must be unique and have at least ``shortest`` letters, not fewer than ``pieces``.
    Each pair of near words is found in exactly one list, so partial results simply add up.
    """
    words = saved(words.select("word", F.col("n").cast("long").alias("n")))
    keys = ["size", "part", "head", "tail"]
    lists = in_pieces(words, pieces, shortest).repartition(*keys).sortWithinPartitions(*keys, "piece")
    near = lists.mapInPandas(scan_lists, "word string, n_near long, best_n long, best string")
    best = F.struct((-F.col("best_n")).alias("minus_n"), F.col("best").alias("word"))
    parts = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(BEST).alias("best")).unionByName(
        near.select("word", F.lit(None).cast("long").alias("n"), "n_near", best.cast(BEST).alias("best"))
    )
    found = parts.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    usual = -F.col("best.minus_n") >= times * F.col("n")
    found = saved(
        found.select(
            "word",
            "n",
            "n_near",
            F.when(usual, F.col("best.word")).alias("form"),
            F.when(usual, -F.col("best.minus_n")).alias("form_n"),
        )
    )
    roots = follow(found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
