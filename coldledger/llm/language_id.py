"""Identify languages with error-correcting output codes.

Every language has a codeword. For each bit, a linear classifier over hashed byte n-grams
says which half of the languages a text belongs to. The codeword with the least logistic
loss over all bits wins, so a few wrong bits do no harm; close calls are flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldledger.llm.tables import text_bytes, unit_draw

# Letters stay, A-Z lower-cased; other ASCII characters part words.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
FEATURES = 4096
SIZES = (1, 2, 3, 4)
# Long texts are counted in pieces of so many bytes.
PIECE = 1 << 20
UNKNOWN = "und"


def gram_counts(text: bytes) -> np.ndarray:
    """How often the n-grams of the whole text fall on each of ``FEATURES`` places."""
    line = b" " + b" ".join(text.translate(LETTERS).split()) + b" "
    counts = np.zeros(FEATURES, np.int64)
    longest = SIZES[-1]
    for at in range(0, len(line), PIECE):
        piece = np.frombuffer(line[at : at + PIECE + longest - 1], np.uint8).astype(np.uint32)
        code = np.zeros(len(piece), np.uint32)
        for n in range(1, longest + 1):
            size = min(len(piece) - n + 1, PIECE)
            if size <= 0:
                break
            code = (code[:size] << np.uint32(8)) | piece[n - 1 : n - 1 + size]
            if n in SIZES:
                place = ((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(20)
                counts += np.bincount(place, minlength=FEATURES)
    return counts


def features(texts: list[bytes]) -> np.ndarray:
    """Square roots of the n-gram shares: rows of length 1, whatever the texts' lengths."""
    counts = np.stack([gram_counts(t) for t in texts]).astype(np.float32) if texts else np.zeros((0, FEATURES), np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """A row of -1 and 1 for each language: every split of up to 5 languages, else the best of random codes."""
    if languages < 2:
        return np.ones((languages, 0))
    if languages <= 5:
        bits = np.arange(1, 1 << (languages - 1))
        return np.where(bits >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    draw = np.random.default_rng(seed)
    width = max(15, int(10 * np.log2(languages)))
    best, apart = None, -1.0
    for _ in range(200):
        code = draw.choice([-1.0, 1.0], (languages, width))
        code = code[:, np.abs(code.sum(axis=0)) < languages]
        least = ((code.shape[1] - code @ code.T) / 2 + np.eye(languages) * width).min()
        if least > apart:
            best, apart = code, least
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The nearest codeword's language of each text, and its share of all codewords' likelihood."""
        margins = features(texts) @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * self.code).sum(axis=2)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return np.array(self.languages, object)[loss.argmin(axis=1)], 1 / share.sum(axis=1)


def fit_bits(x: np.ndarray, bits: np.ndarray, steps: int = 300, rate: float = 20.0, ridge: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression for all bits at once, by gradient steps with momentum; bits are -1 or 1."""
    w, b = np.zeros((x.shape[1], bits.shape[1]), np.float32), np.zeros(bits.shape[1], np.float32)
    speed_w, speed_b = np.zeros_like(w), np.zeros_like(b)
    for _ in range(steps):
        pull = (bits / (1 + np.exp(np.clip(bits * (x @ w + b), -30, 30))) / len(x)).astype(np.float32)
        speed_w = 0.9 * speed_w + rate * (x.T @ pull - ridge * w)
        speed_b = 0.9 * speed_b + pull.sum(axis=0)
        w, b = w + speed_w, b + speed_b
    return w, b


def fit_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 500
) -> LanguageModel:
    """Learn from at most ``per_language`` whole texts of each language, drawn by a hash of the id.

    Rows without a language or text are left out. The texts are turned into counts where they
    lie; the driver gets ``FEATURES`` numbers for each of them.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    languages = sorted(rows)
    code = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, code, np.zeros((FEATURES, 0)), np.zeros(0))

    @F.pandas_udf("binary")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([gram_counts(t).astype("<i4").tobytes() for t in texts])

    draw = unit_draw(F.lit(29), F.col(id_col))
    share = F.create_map(*[F.lit(v) for lang, n in rows.items() for v in (lang, min(1.0, 1.5 * per_language / n))])
    drawn = (
        labelled.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), draw.alias("draw"))
        .where(F.col("draw") < F.element_at(share, F.col("lang")))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "id")))
        .where(F.col("place") <= per_language)
        .select("lang", "id", counts(text_bytes("text")).alias("counts"))
        .collect()
    )
    drawn.sort(key=lambda r: (r.lang, r.id))
    x = np.stack([np.frombuffer(r.counts, "<i4") for r in drawn]).astype(np.float32)
    x = np.sqrt(x / np.maximum(x.sum(axis=1, keepdims=True), 1))
    bits = code[[languages.index(r.lang) for r in drawn]]
    return LanguageModel(languages, code, *fit_bits(x, bits))


def has_letter(text: str) -> bool:
    return any(c.isalpha() for c in text)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", clear: float = 0.5) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to ``docs``; such columns are replaced.

    Only the text is looked at. Null texts and texts without a letter get ``und`` with score 0,
    and so does every text if the model knows no language. ``ambiguous`` marks predictions
    whose score is below ``clear``.
    """
    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            readable = [i for i, t in enumerate(texts) if t and has_letter(t)] if model.languages else []
            for at in range(0, len(readable), 256):
                some = readable[at : at + 256]
                lang[some], score[some] = model.predict([texts.iloc[i].encode() for i in some])
            yield pd.DataFrame({"lang": lang, "score": score})

    return (
        docs.withColumn("lang_pred", predict(F.col(text_col)))
        .withColumn("score", F.col("lang_pred.score"))
        .withColumn("lang_pred", F.col("lang_pred.lang"))
        .withColumn("ambiguous", (F.col("lang_pred") != UNKNOWN) & (F.col("score") < clear))
    )
