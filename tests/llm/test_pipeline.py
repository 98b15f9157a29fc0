"""Each stage of the corpus pipeline on a small made-up corpus, and the pipeline as a whole."""

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def corpus(spark, prose, tmp_path):
    """Writes the documents and two benchmark items, one of them without an id."""
    items = [prose(30), prose(25)]
    spark.createDataFrame([(1, items[0]), (None, items[1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def write(texts, ids=None, lang="en"):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, lang, "ab"[k % 2], 0) for k, (i, t) in enumerate(zip(ids, texts, strict=True))]
        docs = spark.createDataFrame(rows, SCHEMA)
        docs.write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
        return docs

    return write, items, str(tmp_path)


def ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=lambda i: (i is None, i))


@pytest.mark.parametrize("lang", ["en", None])
def test_readable_documents_stay(spark, corpus, lang):
    write, _, folder = corpus
    docs = write(["the cat sat on the mat", None, "", "123 !?", "é", "the dog and the cat"], lang=lang)
    assert ids(pipeline.keep_readable(spark, docs, folder)) == [0, 4, 5]


def test_one_copy_stays(spark, corpus, prose):
    write, _, folder = corpus
    a, b, c = prose(400), prose(400), prose(400)
    assert ids(pipeline.drop_copies(spark, write([a, b, a, c, a.upper()]), folder)) == [0, 1, 3]
    kept = pipeline.drop_copies(spark, write([a, b, a, c, c, b], ids=[None, None, 7, 7, 7, 9]), folder)
    assert sorted(r["text"] for r in kept.collect()) == sorted([a, b, c]) and kept.columns == [f.split()[0] for f in SCHEMA.split(", ")]


def test_leaks_go(spark, corpus, prose):
    write, items, folder = corpus
    docs = write([prose(50), f"{prose(9)} {items[0]} {prose(9)}", f"{prose(9)} {items[1]}", None])
    assert ids(pipeline.drop_leaks(spark, docs, folder)) == [0, 3]


def test_all_stages(spark, corpus, prose):
    write, items, folder = corpus
    texts = [prose(60) for _ in range(40)]
    write([*texts, texts[0], items[0], "...", None])
    rows = pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in rows} <= set(range(40)) and len({r["doc_id"] for r in rows}) > 20
    assert all(0 <= r["shard"] < 24 for r in rows)
    write([])
    assert pipeline.run(spark, folder).count() == 0
