"""The corpus operators on small tables, odd rows included, against brute force."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.conftest import ODD

from coldledger.llm.backoff_scoring import score_documents
from coldledger.llm.decontamination import find_items
from coldledger.llm.language_id import fit_languages, identify_languages
from coldledger.llm.mixing import PASSES, by_length, cyclic_weights, mix_sources, repeated, word_count
from coldledger.llm.partition_search import search
from coldledger.llm.repeat_removal import remove_repeats
from coldledger.llm.sharding import assign_shards, number_slots
from coldledger.llm.simhash_dedup import drop_near_duplicates, near_duplicates
from coldledger.llm.tables import unit_draw


def without_repeats(texts):
    """Bytes removed and what stays of each text, string by string."""
    seen, want = {}, {}
    for d, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if seen.setdefault(data[i : i + 50], d) < d:
                gone[i : i + 50] = True
        want[d] = (int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    return want


def test_repeats(make, prose):
    passage = prose(60)
    texts = [*ODD, passage, prose(30) + passage[5:] + prose(20), passage, prose(9) + passage[:120] + "é", "ab" * 60, "b" + "ab" * 40]
    got = remove_repeats(make(texts), block_bytes=20_000).collect()
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in got} == without_repeats(texts)


def test_repeats_around_a_frequent_passage(make, prose):
    pages = [prose(6) for _ in range(2000)]
    texts = [f"{prose(2)} https://www.example.com/articles/{pages[i * i % 2000]}" for i in range(9000)]
    got = remove_repeats(make(texts), block_bytes=200_000).collect()
    want = without_repeats(texts)
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in got} == want
    assert sum(n > 0 for n, _ in want.values()) > 1000


def test_near_copies(make, prose):
    text = prose(3000)
    texts = [*ODD, text, text + " end", text.upper(), prose(300)]
    groups = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(make(texts)).collect()}
    prints = {d: fp for d, (fp, _) in groups.items()}
    label = {d: d for d in prints}
    for _ in prints:  # smallest label within two bits, until nothing moves
        label = {d: min(label[e] for e in prints if ((prints[d] ^ prints[e]) % 2**64).bit_count() <= 2) for d in prints}
    assert {d: c for d, (_, c) in groups.items()} == label
    assert label[6] == 5 and label[11] == 9
    assert {r["doc_id"] for r in drop_near_duplicates(make(texts)).collect()} == {d for d, c in label.items() if c == d}


@pytest.mark.parametrize(("order", "options"), [(3, {}), (2, {"order": 2}), (4, {"order": 4})])
def test_scores(make, prose, order, options):
    texts = [*ODD[:8], *[prose(40) for _ in range(6)], "the same text again", "not the same word", "some same text again"]
    words = [(t or "").encode().lower().split() for t in texts]
    grams = lambda w: Counter(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1))
    total, size, want = sum(map(grams, words), Counter()), sum(map(len, words)), {}

    def score(gram, rest, others):
        if len(gram) == 1:
            return math.log10(max(rest[gram], 1) / max(others, 1))
        return math.log10(rest[gram] / rest[gram[:-1]]) if rest[gram] else math.log10(0.4) + score(gram[1:], rest, others)

    for d, w in enumerate(words):
        rest = total - grams(w)
        scores = [score(tuple(w[max(i + 1 - order, 0) : i + 1]), rest, size - len(w)) for i in range(len(w))]
        want[d] = (len(w), pytest.approx(sum(scores)))
    got = score_documents(make(texts), block_bytes=900, **options).collect()
    assert {r["doc_id"]: (r["n_words"], r["log_score"]) for r in got} == want


def test_leaks(spark, make, prose):
    items = [prose(20), prose(40), "tiny item", None, ""]
    texts = [*ODD, prose(50) + "\n" + items[0] + " " + prose(50), items[1].upper(), " ".join(items[1].split()[:20]), "tiny item"]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    got = find_items(make(texts), benchmark).select("doc_id", F.inline("matches")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(9, 0), (10, 1), (12, 2)}


def test_mix(make, prose):
    docs = make([*ODD[:8], *[prose(20 + i % 50) for i in range(600)]])
    mixed = mix_sources(docs, word_count(F.col("text")), cyclic_weights(docs, "source", (1, 2, 20))).cache()
    rows = mixed.collect()
    assert len(rows) == 608 and max(r["copies"] for r in rows) <= 3
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)
    assert repeated(mixed).count() == sum(r["copies"] for r in rows)


def test_mix_takes_documents_in_the_order_of_their_ranks(make, prose):
    docs = make([*ODD, *[prose(3 + i * 7 % 90) for i in range(500)]])
    size, seed = word_count(F.col("text")), 5
    odds = F.when(F.col("doc_id") % 50 != 0, by_length(size))
    mixed = mix_sources(docs, size, cyclic_weights(docs, "source", (1, 2, 3)), seed=seed, prefer=odds)
    rows = mixed.withColumns({"draw": unit_draw(F.lit(seed), F.col("doc_id")), "odds": odds}).collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        whole, taken = int(own[0]["target"] / own[0]["source_size"] + 1e-9), set()
        gap = own[0]["target"] - whole * own[0]["source_size"]
        ranked = sorted((r["draw"] / (1 - r["draw"]) / r["odds"], r["doc_id"], r["size"]) for r in own if r["odds"])
        for k in range(PASSES):
            most = gap if k else math.inf
            for _, i, words in [r for r in ranked if r[1] not in taken and r[2] <= most]:
                if words > gap:
                    break
                taken.add(i)
                gap -= words
        assert {r["doc_id"]: r["copies"] for r in own} == {r["doc_id"]: whole + (r["doc_id"] in taken) for r in own}


def test_preferred_documents_are_taken_more_often(make, prose):
    docs = make([prose(20) for _ in range(2000)], sources=("a", "b"))
    liked = F.when(F.col("doc_id") % 4 < 2, 9.0).otherwise(1.0)
    rows = mix_sources(docs, word_count(F.col("text")), cyclic_weights(docs, "source", (1, 3)), prefer=liked).collect()
    extra = Counter(r["doc_id"] % 4 < 2 for r in rows if r["source"] == "a" and r["copies"])
    assert 2.2 < extra[True] / extra[False] < 4.5  # odds 3 and 1/3 take three in four and one in four


def test_shards(spark):
    keys = spark.range(3000).select(F.when(F.col("id") > 0, F.col("id")).alias("key"), F.lit("x").alias("slot"))
    for shards in (1, 24, 60):
        rows = number_slots(assign_shards(keys, "key", shards).drop("slot"), "key", groups=8).collect()
        assert all(r["grown_shard"] in (r["shard"], shards) for r in rows)
        assert sum(r["grown_shard"] == shards for r in rows) == pytest.approx(3000 / (shards + 1), rel=0.5)
        held = Counter(r["shard"] for r in rows)
        assert {(r["shard"], r["slot"]) for r in rows} == {(s, i) for s, n in held.items() for i in range(n)}


def test_languages(make):
    texts = ["the cat and the dog", "der Hund und die Katze"] * 40
    model = fit_languages(make(texts, langs=("en", "de")))
    got = {r["doc_id"]: r for r in identify_languages(make([*ODD[:4], "and the rat", "und die Maus"]), model).collect()}
    assert [got[i]["lang_pred"] for i in range(6)] == ["und"] * 4 + ["en", "de"] and 0 < got[4]["score"] <= 1
    nothing = fit_languages(make(texts, langs=(None,)))
    assert {r["lang_pred"] for r in identify_languages(make(texts[:3]), nothing).collect()} == {"und"}


def test_neighbours(spark):
    draw = np.random.default_rng(3)
    x = draw.standard_normal((900, 16)).astype("f4")
    x[5:60] = x[4]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, []), (2004, [None] * 16)]
    df = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<float>")
    rows = search(df, F.col("vec_id") % 20 == 0, k=10).collect()
    exact, found = x.astype("f8") @ x.astype("f8").T, 0
    for q in range(0, 900, 20):
        order = [i for i in np.lexsort((np.arange(900), -exact[q])) if i != q][:10]
        mine = sorted((r for r in rows if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        found += len({r["vec_id"] for r in mine} & set(order))
    assert len(rows) == 450 and found >= 0.9 * 450


def test_empty_tables(make):
    none = make(["x"]).where("false")
    assert remove_repeats(none).count() == near_duplicates(none).count() == score_documents(none).count() == 0
    assert mix_sources(none, word_count(F.col("text")), cyclic_weights(none, "source", (1,))).count() == 0
    assert identify_languages(none, fit_languages(none)).count() == find_items(none, none, item_col="doc_id").count() == 0
