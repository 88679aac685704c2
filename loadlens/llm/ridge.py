"""Ridge regression from normal equations that partitions sum.

Each partition reduces its rows to one pair of matrices, so what reaches the
driver depends on the number of features, never on the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 16


def bounded_sample(df: DataFrame, rows: int, key: Column) -> DataFrame:
    """About ``rows`` of the rows, or all when there are fewer, chosen by a hash of ``key``.

    The choice depends on the key alone, so a repeated task picks the same rows.
    """
    total = df.count()
    if total > rows:
        df = df.where(F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1_000_000)) < int(1_000_000 * rows / total))
    return df.repartition(PARTS)


def sample_of_each(df: DataFrame, rows: int, least: int, key: Column, by: str) -> DataFrame:
    """An equal share of about ``rows`` rows for each value of ``by``, but about ``least`` rows or more where there are as many.

    All rows of rarer values are taken.  The values must be few enough to collect; the choice depends on the key alone.
    """
    counts = {r[by]: r["count"] for r in df.groupBy(by).count().collect()}
    share, steps = max(least, rows // max(1, len(counts))), 1 << 40
    cut = [F.lit(x) for value, n in counts.items() if n > share for x in (value, steps * share // n)]
    if cut:
        limit = F.coalesce(F.create_map(*cut)[F.col(by)], F.lit(steps))
        df = df.where(F.pmod(F.xxhash64(key, F.lit(7)), F.lit(steps)) < limit)
    return df.repartition(PARTS)


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int) -> DataFrame:
    """``(key, text, label)`` of about ``rows`` labelled documents; only labels are sampled, so no other text moves.

    The chosen labels are few enough to broadcast, whatever the size of either table.  NULL labels are left out.
    """
    chosen = bounded_sample(labels.select(F.col(key).alias("key"), F.col(label).alias("label"))
                            .where(F.col("label").isNotNull()), rows, F.col("key"))
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "key").repartition(PARTS)


def normal_equations(df: DataFrame, design: Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]]
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``X'X`` and ``X'Y`` over all rows; ``design`` turns a batch into ``(X, Y)``.

    ``df`` should have a bounded number of partitions, as ``bounded_sample`` gives.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        xx = xy = None
        for batch in batches:
            if len(batch):
                x, y = design(batch)
                xx = x.T @ x if xx is None else xx + x.T @ x
                xy = x.T @ y if xy is None else xy + x.T @ y
        if xx is not None:
            yield pd.DataFrame({"xx": [xx.astype(np.float64).tobytes()], "xy": [xy.astype(np.float64).tobytes()]})

    parts = df.mapInPandas(partial, "xx binary, xy binary").collect()
    if not parts:
        raise ValueError("no labelled rows to learn from")
    xx = sum(np.frombuffer(p.xx) for p in parts)
    xy = sum(np.frombuffer(p.xy) for p in parts)
    size = int(round(len(xx) ** 0.5))
    return xx.reshape(size, size), xy.reshape(size, -1)
