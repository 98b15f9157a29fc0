"""Tables that the tests build: a few odd documents and many made-up ones."""

import random

import pytest

ODD = [None, "", "   ", "!!! 123 ???", "one", "the same text", "the same text", "naïve café – ñandú", "word " * 30_000]
SCHEMA = "doc_id long, text string, lang string, source string, size string, id long, copies string, block string"


@pytest.fixture(scope="session")
def make(spark):
    """Documents from texts, with null columns and names that operators use themselves."""

    def docs(texts, sources=("a", "b", None), langs=("en", None)):
        rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], "x", None, "y", None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return docs


@pytest.fixture(scope="session")
def prose():
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(2, 8))) for _ in range(400)]
    return lambda n: " ".join(draw.choices(words, k=n))
