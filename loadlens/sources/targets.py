"""Target bands: CSV reader and the one-band-per-metric-and-period check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens import schemas

METRICS = ("exercise_calories", "exercise_minutes")
PERIODS = ("day", "week", "month")


def read_targets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Target bands from a CSV with a header, read with the declared schema."""
    return spark.read.schema(schemas.TARGETS).option("header", True).csv(path)


def validated_targets(targets: DataFrame) -> DataFrame:
    """One row per required (metric, period) with its band count and, when unique, its bounds.

    The six required pairs are a fixed literal table; the target table is
    aggregated first (it has one row per band), then joined to it.
    """
    spark = targets.sparkSession
    required = spark.createDataFrame([(m, p) for m in METRICS for p in PERIODS], "metric string, period string")
    counts = targets.where(F.col("metric").isin(*METRICS) & F.col("period").isin(*PERIODS)).groupBy("metric", "period").agg(
        F.count(F.lit(1)).alias("band_count"),
        F.min("target_min").alias("target_min"),
        F.min("target_max").alias("target_max"),
    )
    # At most the six required pairs are left, so they are broadcast.
    out = required.join(F.broadcast(counts), ["metric", "period"], "left").withColumn(
        "band_count", F.coalesce("band_count", F.lit(0)).cast("long"))
    ok = F.col("band_count") == 1
    return out.select(
        "metric", "period", "band_count",
        F.when(ok, F.col("target_min")).cast("int").alias("target_min"),
        F.when(ok, F.col("target_max")).cast("int").alias("target_max"),
        ok.alias("ok"),
    )


class TargetError(ValueError):
    """A required target band is missing or repeated."""


def target_bands(targets: DataFrame, period: str) -> dict[str, tuple[int | None, int | None]]:
    """Bounds per metric for ``period``; refuses when a band is missing or repeated.

    The check is one small aggregate over the band table, collected to the
    driver (at most one row per metric), so a mart can inline the bounds as
    literals instead of joining a table.
    """
    rows = {r.metric: r for r in targets.where((F.col("period") == period) & F.col("metric").isin(*METRICS)).groupBy("metric").agg(
        F.count(F.lit(1)).alias("band_count"), F.min("target_min").alias("target_min"),
        F.min("target_max").alias("target_max")).collect()}
    bad = [f"{m}/{period} has {rows[m].band_count if m in rows else 0} bands"
           for m in METRICS if m not in rows or rows[m].band_count != 1]
    if bad:
        raise TargetError("refusing to build: " + "; ".join(bad))
    return {m: (rows[m].target_min, rows[m].target_max) for m in METRICS}
