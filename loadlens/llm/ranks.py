"""Consecutive numbers for the rows of a sorted table, without a task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.llm import store

_ROW = 33  # bits that monotonically_increasing_id keeps for the row in its partition


def numbered(rows: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """``rows`` with a column ``name`` that counts them from 0 in the given order.

    Rows are dealt to tasks by ranges of ``order`` and sorted there; how many rows stand before each range then
    follows from the ranges' sizes.  ``order`` should tell most rows apart, or equal ones end up in one task.  The
    numbers are written with the rows, so a repeated task cannot change them.  ``rows`` is read twice, first for a sample that
    tells the ranges, and should therefore be a written table.
    """
    sorted_ = store.save(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_at", F.monotonically_increasing_id()), "sorted")
    part, row = F.shiftright("_at", _ROW), F.col("_at").bitwiseAND(F.lit((1 << _ROW) - 1))
    sizes = sorted_.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))  # one row per range
    before = sizes.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"))
    return (sorted_.withColumn("_part", part).join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_before") + row).drop("_part", "_at", "_before"))
