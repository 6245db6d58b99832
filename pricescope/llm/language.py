"""Language identification: multinomial naive Bayes over hashed character n-grams.

Learning is one pass over the labelled texts that adds up n-gram counts for each
language, and a small sum over what the tasks found. The log-probability matrix
is as large as languages times hash values, whatever the number of texts; its
size is checked before it is broadcast. Prediction is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.llm.words import pieces
from pricescope.session import materialize

NGRAMS = (1, 2, 3)
HASH_BITS = 16
MODEL_BYTES = 64 << 20
UNDECIDED = "und"

_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], dtype=np.uint32)
_CHARACTERS = 0x33000  # No letters lie beyond.
_PART = 1 << 16


@cache
def _letters() -> np.ndarray:
    """The lower-case form of each character that is a letter, and 0 for the rest."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(_CHARACTERS)], dtype=np.uint32)


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The letters of each text, everything else being 0."""
    for piece in pieces(column):
        for i in range(len(piece.rows)):
            characters = np.frombuffer(piece.text(i).decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
            yield _letters()[np.minimum(characters, _CHARACTERS - 1)]


def _grams(letters: np.ndarray, bits: int) -> np.ndarray:
    """Hashes of all n-grams of a text that hold a letter."""
    found = []
    for n in NGRAMS:
        if len(letters) < n:
            break
        count = len(letters) - n + 1
        hashed = np.full(count, n, dtype=np.uint32)
        filled = np.zeros(count, dtype=bool)
        for shift in range(n):
            part = letters[shift : shift + count]
            hashed = (hashed ^ part) * _FACTORS[shift]
            hashed ^= hashed >> np.uint32(15)
            filled |= part > 0
        found.append(hashed[filled] >> np.uint32(32 - bits))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each n-gram hash and language in a task; hash -1 counts the texts."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, letters in zip(batch.column("lang").to_pylist(), _texts(batch.column("text"))):
            own = totals.setdefault(lang, np.zeros(1 + (1 << HASH_BITS), dtype=np.int64))
            own[0] += 1
            hashes, counts = np.unique(_grams(letters, HASH_BITS), return_counts=True)
            own[hashes.astype(np.int64) + 1] += counts
    for lang, own in totals.items():
        at = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at - 1), pa.array(own[at])], ["lang", "hash", "n"])


class LanguageModel:
    """Languages in order, and the log-probability of each n-gram hash (rows) in each of them (columns)."""

    def __init__(self, langs: list[str], bits: int, weights: np.ndarray, priors: np.ndarray) -> None:
        self.langs, self.bits, self.weights, self.priors = langs, bits, weights, priors

    def scores(self, letters: np.ndarray) -> np.ndarray:
        """The probability of each language."""
        grams = _grams(letters, self.bits)
        total = self.priors.copy()
        for at in range(0, len(grams), _PART):
            hashes, counts = np.unique(grams[at : at + _PART], return_counts=True)
            total += counts @ self.weights[hashes]
        weights = np.exp(total - total.max())
        return weights / weights.sum()


def learn_languages(labelled: DataFrame, model_bytes: int = MODEL_BYTES) -> LanguageModel:
    """Fit the model to all rows of ``labelled(text, lang)`` that have both.

    With so many languages that the matrix would exceed ``model_bytes``, fewer
    hash values are used. Without rows the model knows no language.
    """
    rows = labelled.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    counted = rows.mapInArrow(_counted, "lang string, hash long, n long").groupBy("lang", "hash").agg(F.sum("n").alias("n"))
    counted = materialize(counted, "language-counts")
    n_langs = counted.where("hash = -1").count()
    if n_langs * 8 << 8 > model_bytes:
        raise ValueError(f"{n_langs} languages do not fit into a model of {model_bytes} bytes")
    bits = HASH_BITS
    while n_langs * 8 << bits > model_bytes:
        bits -= 1
    folded = F.when(F.col("hash") < 0, F.col("hash")).otherwise(F.shiftright("hash", HASH_BITS - bits))
    table = counted.groupBy("lang", folded.alias("hash")).agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(table["lang"].to_pylist()))
    column = np.searchsorted(langs, table["lang"].to_pylist()) if langs else np.zeros(0, np.int64)
    counts = np.zeros(((1 << bits) + 1, len(langs)))
    counts[table["hash"].to_numpy() + 1, column] = table["n"].to_numpy()
    smooth = counts[1:] + 0.5
    return LanguageModel(langs, bits, np.log(smooth / smooth.sum(axis=0)), np.log(np.maximum(counts[0], 1) / max(counts[0].sum(), 1)))


def _predicted(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        for batch in batches:
            langs, scores = [], []
            for letters in _texts(batch.column("text")):
                if model.langs and letters.any():
                    found = model.scores(letters)
                    langs.append(model.langs[int(found.argmax())])
                    scores.append(float(found.max()))
                else:
                    langs.append(UNDECIDED)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return run


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row of ``docs(doc_id, text)``; other columns are ignored.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the probability of that
    language. A text that is null or has no letter gets ``und`` and 0, and so
    does every text when the model knows no language. Among equally likely
    languages the first by name is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_predicted(shared), "doc_id long, lang_pred string, score double")
