"""Near vectors, vector codes and spelling variants, against brute force on made-up rows."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from llm.conftest import ODD

from coldledger.llm import spelling_variants
from coldledger.llm.spelling_variants import count_words, group_variants, scan_lists
from coldledger.llm.vector_codes import encode_vectors, learn_codebooks
from coldledger.llm.vector_dedup import link_vectors

ODD_VECTORS = [(None, 1), ([float("nan")] * 8, 1), ([None] * 8, 1), ([float("inf")] * 8, 1), ([0.0] * 8, 1), ([], 1), ([1.0, 2.0], 1)]
VECTORS = "vec_id long, embedding array<float>, label int, node string, links string"


def frame(spark, vectors, labels):
    rows = [*zip(vectors.tolist(), labels, strict=True), *ODD_VECTORS, (vectors[0].tolist(), None)]
    return spark.createDataFrame([(i, v, label, None, "x") for i, (v, label) in enumerate(rows)], VECTORS).repartition(5)


@pytest.mark.parametrize("cell_size", [10_000, 60])
def test_near_vectors(spark, cell_size):
    draw = np.random.default_rng(2)
    x = draw.standard_normal((700, 8))
    x[300:] = x[draw.integers(0, 12, 400)] + draw.standard_normal((400, 8)) * draw.choice([0, 0.1, 0.3], (400, 1))
    x, labels = x.astype("f4"), draw.choice([1, 1, 1, 2], 700).tolist()
    y = x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1)[:, None]
    close = (y @ y.T >= 0.98) & np.equal.outer(labels, labels) & ~np.eye(700, dtype=bool)
    group = np.arange(700)
    for _ in range(700):
        group = np.minimum(group, np.where(close, group, 700).min(axis=1))
    want = {i: (int(close[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(700)}
    want |= {i: (0, i, True) for i in range(700, 701 + len(ODD_VECTORS))}
    rows = link_vectors(frame(spark, x, labels), 0.98, cell_size=cell_size).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in rows} == want
    assert close.sum() > 1000


def test_vectors_without_ids_and_repeated_rows(spark):
    rows = [(7, [1.0, 0.0], 1), (7, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (None, [0.0, 1.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = sorted(tuple(r) for r in link_vectors(df, 0.98).fillna(-1).collect())
    assert got == [(-1, 0, -1, True), (-1, 2, 7, False), (7, 2, 7, True), (7, 2, 7, True)]
    assert link_vectors(df.where("false"), 0.98).count() == 0


def test_vector_codes(spark, monkeypatch):
    monkeypatch.setattr("coldledger.llm.vector_codes.OWNED", 100)
    draw = np.random.default_rng(4)
    x = (draw.standard_normal((1500, 16)) / 4).astype("f4")
    x[500:1000] = x[3]  # a third of all vectors are copies
    whole = np.floor(1024 * x.astype("f8")).astype(int).reshape(1500, 4, 4)
    books, nearest = whole[:32].transpose(1, 0, 2).copy(), None
    for final in (False, False, False, False, True):
        far = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = far.argmin(axis=2)
        for p, e in () if final else np.ndindex(4, 32):
            if len(members := whole[nearest[:, p] == e, p]):
                books[p, e] = members.sum(axis=0) // len(members)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<float>")
    odd = spark.createDataFrame([(1600, None), (1601, [None] * 16), (1602, [float("nan")] * 16)], df.schema)
    df = df.union(odd).repartition(7)
    learned = learn_codebooks(df, entries=32)
    assert (learned.entries == books).all()
    got = {r["vec_id"]: (r["code"], r["error"]) for r in encode_vectors(df, learned).collect()}
    assert got == {i: (nearest[i].tolist(), far[i].min(axis=1).sum()) for i in range(1500)}


def test_codes_of_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0] * 7), (2, []), (3, [1e30] * 3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    books = learn_codebooks(df)
    assert books.entries.shape == (4, 5, 2)
    assert all(r["error"] == 0 for r in encode_vectors(df, books).collect())
    none = df.where("false")
    assert encode_vectors(none, learn_codebooks(none)).count() == 0


def near(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def made_up_words():
    draw = random.Random(1)
    words = {"a" * k for k in range(7, 13)} | {"".join(draw.choices("abé", k=draw.randint(7, 10))) for _ in range(150)}
    for word in sorted(words):
        at = draw.randrange(len(word))
        words |= {word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1 :], word[:at] + word[at + 1 :]}
    return {w: draw.choice([2, 3, 30, 50, 400, 5000, 60000]) for w in sorted(words) if len(w) >= 7}


def test_spelling_variants(spark):
    words = made_up_words()
    found = {w: [v for v in words if near(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in found.items() if vs}
    forms = {w: v for w, v in best.items() if words[v] >= 10 * words[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    df = spark.createDataFrame(list(words.items()), "word string, n long")
    rows = group_variants(df).collect()
    assert {r["word"]: (r["n_near"], r["form"], r["form_n"], r["root"]) for r in rows} == {
        w: (len(found[w]), forms.get(w), words.get(forms.get(w)), root(w)) for w in words
    }
    assert any(root(w) != v for w, v in forms.items())
    assert group_variants(df.where("false")).count() == 0


def test_lists_that_arrive_in_pieces(spark, monkeypatch):
    df = spark.createDataFrame(list(made_up_words().items()), "word string, n long")
    keys = ["size", "part", "head", "tail", "piece"]
    rows = spelling_variants.in_pieces(df, 3, 7).toPandas().sort_values(keys, ignore_index=True)
    whole = sum(part["n_near"].sum() for part in scan_lists(iter([rows])))
    monkeypatch.setattr(spelling_variants, "HELD_ROWS", 50)
    assert sum(part["n_near"].sum() for part in scan_lists(rows.iloc[k : k + 30] for k in range(0, len(rows), 30))) == whole > 0


def test_words(make):
    texts = [*ODD, "Wörterbuch WÖRTERBUCH wörterbuch", "abcdefgh " * 40, "x" * 50_000]
    want = Counter()
    for doc_id, text in enumerate(texts):
        for run in "".join(c if c.isalpha() else " " for c in text or "").split():
            run = "".join(c.lower() if c.isascii() else c for c in run)
            draw = zlib.crc32(f"{doc_id}:{run}".encode())
            if draw % 31 == 0:
                run = run[: draw % len(run)] + run[draw % len(run) + 1 :]
            want[run] += len(run) >= 7
    assert {r["word"]: r["n"] for r in count_words(make(texts)).collect()} == +want
