"""Quality scores of texts from simple statistics.

About twenty statistics of a text (which characters, how words and lines repeat) go through random
Fourier features, which approximate a Gaussian kernel.  Ridge regression on the quality labels is solved from
partition-summed normal equations, and isotonic regression turns its values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.llm import ridge, textcodes

FEATURES = 300
WIDTH = 4.0  # of the Gaussian kernel, in standard deviations of the statistics
BINS = 400
KINDS = 10


@functools.cache
def _kinds() -> np.ndarray:
    """Kind of each code point: lower, upper, other letter, digit, blank, line end, then punctuation and symbols."""
    table = np.full(0x110000, 9, np.uint8)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = 0 if c.islower() else 1 if c.isupper() else 2
        elif c.isdigit():
            table[i] = 3
        elif c.isspace():
            table[i] = 4
    table[10] = 5
    table[[ord(c) for c in ".,;:'\"?-()"]] = 6
    table[[ord(c) for c in "!"]] = 7
    table[[ord(c) for c in "|#$%&*+/<=>@\\^_`{}~[]"]] = 8
    return table


def statistics(text: str | None) -> list[float]:
    """Statistics of a whole text; those of an empty one are all 0."""
    if not text:
        return [0.0] * (KINDS + 9)
    kind = _kinds()[textcodes.codes(text)]
    share = np.bincount(kind, minlength=KINDS) / len(kind)
    words = textcodes.words(text)
    n = max(1, len(words))
    distinct = len(np.unique(words)) / n
    pairs = words[1:] * textcodes.seeds(1)[0] + words[:-1]
    lines = [x for x in text.split("\n") if x]
    starts = np.flatnonzero(np.concatenate(([True], kind[:-1] >= 4)) & (kind < 4))
    capital = (kind[starts] == 1).mean() if len(starts) else 0
    return [*np.sqrt(share), np.log1p(len(text)), np.log1p(n), distinct, distinct * np.log1p(n),
            len(np.unique(pairs)) / max(1, len(pairs)), len(set(lines)) / max(1, len(lines)),
            np.log1p(n / max(1, len(lines))), len(text) / n / 10, float(capital)]


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising step values that fit ``y`` at the sorted ``x`` best: neighbours that fall are pooled."""
    blocks: list[list[float]] = []
    for i in range(len(x)):
        blocks.append([x[i], x[i], y[i] * weight[i], weight[i]])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            _, last, total, w = blocks.pop()
            blocks[-1][1], blocks[-1][2], blocks[-1][3] = last, blocks[-1][2] + total, blocks[-1][3] + w
    ends = np.array([e for b in blocks for e in (b[0], b[1])])
    return ends, np.repeat([b[2] / b[3] for b in blocks], 2)


@dataclass
class QualityModel:
    """Scaling of the statistics, the random features' weights and the calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray] | None = None

    def design(self, texts) -> np.ndarray:
        """Random Fourier features of texts, with a constant."""
        x = np.array([statistics(t) for t in texts]).reshape(-1, KINDS + 9)
        x = ((x - self.mean) / self.scale).clip(-6, 6)
        random = np.random.default_rng(20)
        turn = random.normal(size=(x.shape[1], FEATURES)) / WIDTH
        z = np.cos(x @ turn + random.uniform(0, 2 * np.pi, FEATURES)) * (2 / FEATURES) ** 0.5
        return np.column_stack((z, x / 10, np.ones(len(x))))

    def values(self, texts) -> np.ndarray:
        """Regression values, before calibration."""
        return self.design(texts) @ self.weights

    def score(self, text: Column) -> Column:
        """Probability of the label 1 for a column of whole texts, 0 to 1; NULL counts as an empty text."""
        model = self

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(np.interp(model.values(texts), *model.steps), dtype=float)

        return scored(text)


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
        rows: int = 16000, penalty: float = 1e-4) -> QualityModel:
    """Learn from at most about ``rows`` labelled documents; ``labels`` has 1 for good texts and 0 for others.

    NULL labels teach nothing, and a NULL text counts as an empty one.  Without any label every text scores 0.5.
    """
    sample = ridge.labelled_sample(docs, labels, key, text, label, rows).withColumn("y", F.col("label").cast("double")).persist()
    try:
        if sample.isEmpty():
            statistics_, even = KINDS + 9, (np.array([0.0, 1.0]), np.array([0.5, 0.5]))
            return QualityModel(np.zeros(statistics_), np.ones(statistics_), np.zeros(FEATURES + statistics_ + 1), even)

        def moments(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
            x = np.array([statistics(t) for t in batch.text])
            return np.column_stack((x, np.ones(len(x)))), np.ones((len(x), 1))

        xx, _ = ridge.normal_equations(sample, moments)
        n, mean = xx[-1, -1], xx[-1, :-1] / xx[-1, -1]
        scale = np.sqrt((np.diag(xx)[:-1] / n - mean ** 2).clip(1e-8))
        model = QualityModel(mean, np.where(scale < 1e-3, 1, scale), np.zeros(0))
        xx, xy = ridge.normal_equations(sample, lambda b: (model.design(b.text), b.y.to_numpy()[:, None]))
        model.weights = np.linalg.solve(xx + penalty * n * np.eye(len(xx)), xy)[:, 0]

        def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                at = (model.values(b.text).clip(-1, 2) * BINS).round().astype(int)
                yield pd.DataFrame({"bin": at, "y": b.y}).groupby("bin").y.agg(["sum", "count"]).reset_index()

        bins = (sample.mapInPandas(binned, "bin long, sum double, count long").groupBy("bin")
                .agg(F.sum("sum").alias("y"), F.sum("count").alias("n")).orderBy("bin").toPandas())
    finally:
        sample.unpersist()
    model.steps = isotonic(bins.bin.to_numpy() / BINS, (bins.y / bins.n).to_numpy(), bins.n.to_numpy(float))
    return model
