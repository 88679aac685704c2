"""Language identification with string kernels.

Two texts are as similar as the number of distinct character n-grams (one to
``MAX_N`` letters long) they share, normalised by their own numbers of n-grams: a
blended-spectrum presence kernel.  A few texts per language serve as Nystroem
landmarks; kernel ridge regression of one column per language on the kernel
values against the landmarks is solved from partition-summed normal equations.
Since the kernel is a product of presence vectors, the landmark matrix and the
coefficients fold into one matrix, and a batch of texts is scored by a single
matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.llm import ridge, textcodes

MAX_N = 4
SLOTS = 1 << 18  # n-gram hashes are counted in a table of this size
UNKNOWN = "und"
BATCH = 64


class _Presence:
    """Distinct n-grams of a text as set flags of a reused table."""

    def __init__(self):
        self.flags = np.zeros(SLOTS, bool)

    def load(self, text: str | None) -> list[np.ndarray] | None:
        c = textcodes.fold(text, letters_only=True) if text else ()
        if not len(c):
            return None
        c = np.concatenate(([textcodes.SPACE], c, [textcodes.SPACE]))
        slots = []
        for n in range(1, MAX_N + 1):
            h = textcodes.qgrams(c, n) * textcodes.seeds(1, n)[0]
            slots.append((h >> np.uint64(64 - 18)).astype(np.intp))
            self.flags[slots[-1]] = True
        return slots

    def clear(self, slots: list[np.ndarray]) -> None:
        for s in slots:
            self.flags[s] = False


def _presence_rows(texts: list[str | None], vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Presence of the vocabulary's n-grams in each text, and the root of each text's own kernel value (0: no letters)."""
    table = _Presence()
    rows, norm = np.zeros((len(texts), len(vocabulary)), np.float32), np.zeros(len(texts), np.float32)
    for i, text in enumerate(texts):
        slots = table.load(text)
        if slots is not None:
            rows[i] = table.flags[vocabulary]
            norm[i] = np.count_nonzero(table.flags) ** 0.5
            table.clear(slots)
    return rows, norm


@dataclass
class LanguageModel:
    """Learned languages with the n-gram weights of each."""

    languages: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """``struct<lang, score>`` of a text column.

        ``lang`` is a learned language, or ``und`` for NULL and for texts without letters (score 0).
        ``score`` is the winning language's regression value, cut to 0..1.  Equal values go to the
        language that sorts first.  Whole texts are used, however long.
        """
        names, vocabulary, weights = np.array(self.languages + [UNKNOWN]), self.vocabulary, self.weights

        @F.pandas_udf("lang string, score double")
        def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                best, score = [np.empty(0, int)], [np.empty(0)]
                for at in range(0, len(texts), BATCH):
                    rows, norm = _presence_rows(list(texts.iloc[at:at + BATCH]), vocabulary)
                    values = (rows @ weights) / np.maximum(norm, 1)[:, None]
                    top = values.argmax(1)
                    best.append(np.where(norm > 0, top, len(names) - 1))
                    score.append(np.where(norm > 0, values[np.arange(len(top)), top].clip(0, 1), 0))
                yield pd.DataFrame({"lang": names[np.concatenate(best)], "score": np.concatenate(score).astype(float)})

        return predicted(text)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", rows: int = 8000,
        landmarks: int = 24, penalty: float = 1e-3) -> LanguageModel:
    """Learn the languages of ``labelled`` from about ``rows`` of its rows, shared equally so that rare languages count.

    Rows with a NULL label or a text without letters teach nothing.  ``landmarks`` texts stand for
    each language; medium-sized ones are preferred, which keeps the model small.  Without any usable row the model
    knows no language and finds every text ``und``.
    """
    sample = ridge.sample_of_each(
        labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
        .where("lang is not null and text rlike '\\\\p{L}'"), rows, landmarks, F.col("key"), "lang").persist()
    try:
        order = Window.partitionBy("lang").orderBy(
            (~F.length("text").between(300, 5000)).cast("int"), F.xxhash64("key", F.lit(11)), "text")
        chosen = (sample.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= landmarks)
                  .orderBy("lang", "nth").select("lang", "text").collect())
        if not chosen:
            return LanguageModel([], np.empty(0, int), np.zeros((0, 1), np.float32))
        languages = sorted({r.lang for r in chosen})
        table = _Presence()
        seen = np.zeros(SLOTS, bool)
        for r in chosen:
            for s in table.load(r.text):
                seen[s] = True
        vocabulary = np.flatnonzero(seen)
        marks, norm = _presence_rows([r.text for r in chosen], vocabulary)
        marks = (marks / norm[:, None]).T

        def design(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
            kernels = []
            for at in range(0, len(batch), BATCH):
                rows_, norm_ = _presence_rows(list(batch.text.iloc[at:at + BATCH]), vocabulary)
                kernels.append((rows_ @ marks) / np.maximum(norm_, 1)[:, None])
            wanted = (batch.lang.to_numpy()[:, None] == np.array(languages, object)).astype(float)
            return np.concatenate(kernels).astype(float), wanted

        xx, xy = ridge.normal_equations(sample, design)
    finally:
        sample.unpersist()
    between = (marks.T @ marks).astype(float)
    coefficients = np.linalg.lstsq(xx + penalty * np.trace(xx) / len(xx) * between + 1e-6 * np.eye(len(xx)), xy, rcond=None)[0]
    return LanguageModel(languages, vocabulary, (marks @ coefficients).astype(np.float32))
