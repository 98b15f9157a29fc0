"""Score documents with a stupid-backoff language model of the whole corpus.

Count tables are partitioned by n-gram hash and joined to the n-grams of the documents, whose
scores are then summed. Documents are dealt into blocks; each block sends every different
n-gram once, with its count, and gets back the corpus counts of those that occur elsewhere, in
the order in which it sent them.
So neither a frequent n-gram nor a long document makes a large group. A document's own
n-grams are taken off the counts: it is scored by what the rest of the corpus says.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldledger.llm.hash_tables import block_count, bucket_edges, from_planes, in_blocks, in_buckets, planes, unpacked
from coldledger.llm.mixing import word_count

MIX = np.uint64(0x9E3779B97F4A7C15)
# Hashes have so many bits more than it takes to number all n-grams: one in 4 million at most is
# taken for another one.
SPARE_BITS = 22


def word_hashes(text: bytes) -> np.ndarray:
    """XXH64 of each word, A-Z lower-cased."""
    words = text.lower().split()
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))


class Words:
    """The words of a block's documents, and the hashes of the n-grams that end at each."""

    def __init__(self, texts: list[bytes], order: int) -> None:
        hashes = [word_hashes(t) for t in texts]
        self.sizes = np.array([len(h) for h in hashes], np.int64)
        self.doc = np.repeat(np.arange(len(texts)), self.sizes)
        self.place = np.arange(len(self.doc)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.grams = [np.concatenate([*hashes, np.empty(0, np.uint64)])]
        for n in range(2, order + 1):
            before = np.roll(self.grams[-1], 1) * MIX
            self.grams.append((before ^ (before >> np.uint64(31)) ^ self.grams[0]) * (MIX + np.uint64(2 * n)))

    def has(self, n: int) -> np.ndarray:
        """Where ``n`` words of the document end."""
        return self.place >= n - 1


def own_counts(doc: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """How often each place's n-gram (given by number) occurs in its document."""
    _, place, counts = np.unique(doc * (gram.max(initial=0) + 1) + gram, return_inverse=True, return_counts=True)
    return counts[place]


def backoff_logs(others: list[np.ndarray], has: list[np.ndarray], words: np.ndarray, discount: float) -> np.ndarray:
    """log10 of each word's stupid-backoff score.

    ``others[n - 1]`` counts the word's n-gram outside its document, ``words`` all words there.
    The longest n-gram seen elsewhere gives its count over that of the n-gram before the word;
    each shorter one tried costs ``discount``. A word seen nowhere else counts as seen once.
    """
    score = np.log10(np.maximum(others[0], 1) / np.maximum(words, 1))
    for n in range(2, len(others) + 1):
        context = np.maximum(np.roll(others[n - 2], 1), 1)
        longer = np.log10(np.maximum(others[n - 1], 1) / context)
        score = np.where(has[n - 1], np.where(others[n - 1] > 0, longer, score + np.log10(discount)), score)
    return score


def score_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 3,
    discount: float = 0.4,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """For each row: its id, ``n_words``, ``log_score`` (the sum of log10 scores) and ``mean_log_score``.

    A word is scored by the longest n-gram of up to ``order`` words that ends in it and occurs elsewhere.
    All rows feed the counts, copies included. Null, empty and blank texts have no words, score 0
    and a null mean. Other columns take no part. A block holds about ``block_bytes`` of text.
    """
    size, corpus_words = docs.agg(
        F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0)), F.coalesce(F.sum(word_count(F.col(text_col))), F.lit(0))
    ).first()
    blocks = block_count(size, block_bytes)
    bits = min(64, max(32, int(corpus_words * order).bit_length() + SPARE_BITS))
    dealt = in_blocks(docs, id_col, text_col, blocks)

    def own_grams(texts: list[bytes]) -> tuple[Words, np.ndarray, np.ndarray]:
        words = Words(texts, order)
        words.grams = [g >> np.uint64(64 - bits) for g in words.grams]
        grams = np.concatenate([g[words.has(n)] for n, g in enumerate(words.grams, 1)])
        return words, *np.unique(grams, return_counts=True)

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, grams, counts = own_grams(rows["text"].tolist())
        sent = in_buckets(int(key[0]), blocks, grams, bits, counts=counts.astype("<i8"))
        return sent.assign(counts=[planes(np.frombuffer(c, "<i8")) for c in sent["counts"]])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        """Which n-grams of each block occur elsewhere too (a bit each), and their corpus counts."""
        grams = [unpacked(g) for g in rows["hashes"]]
        counts = [from_planes(c).astype(np.int64) for c in rows["counts"]]
        known, place = np.unique(np.concatenate(grams), return_inverse=True)
        total = np.bincount(place, np.concatenate(counts), len(known)).astype("<i8")
        full = np.split(total[place], np.cumsum([len(g) for g in grams])[:-1])
        more = [f > c for f, c in zip(full, counts, strict=True)]
        return pd.DataFrame(
            {
                "block": rows["block"],
                "bucket": rows["bucket"],
                "shared": [np.packbits(m).tobytes() for m in more],
                "counts": [planes(f[m]) for f, m in zip(full, more, strict=True)],
            }
        )

    def score(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        words, grams, counts = own_grams(rows["text"].tolist())
        edges = bucket_edges(grams, blocks, bits)
        for bucket, shared, totals in zip(known["bucket"], known["shared"], known["counts"], strict=True):
            own = counts[edges[bucket] : edges[bucket + 1]]
            own[np.unpackbits(np.frombuffer(shared, np.uint8), count=len(own)).astype(bool)] = from_planes(totals)
        others = []
        for n, gram in enumerate(words.grams, 1):
            # Where fewer than n words end, the place counts for nothing.
            place = np.where(words.has(n), np.searchsorted(grams, gram), len(grams))
            others.append(np.append(counts, 0)[place] - own_counts(words.doc, place))
        logs = backoff_logs(others, [words.has(n) for n in range(1, order + 1)], corpus_words - words.sizes[words.doc], discount)
        return pd.DataFrame({"id": rows["id"], "n_words": words.sizes, "log_score": np.bincount(words.doc, logs, len(rows))})

    counted = dealt.groupBy("block").applyInPandas(count, "block int, bucket int, hashes binary, counts binary")
    totals = counted.groupBy("bucket").applyInPandas(add_up, "block int, bucket int, shared binary, counts binary")
    scored = dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(
        score, "id long, n_words long, log_score double"
    )
    mean = F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
    return scored.select(F.col("id").alias(id_col), "n_words", "log_score", mean.alias("mean_log_score"))
