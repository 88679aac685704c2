"""Training-load forecasts learned from all athletes together.

A day's features are the calendar and what the athlete's earlier days recorded, so a forecast never depends on its own
day or a later one.  One linear model is fitted by Spark ML on the days before each athlete's test period; it is saved
with its feature list and forecasts new days without another fit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens import settings
from loadlens.functions.columns import weekday_index
from loadlens.operators.backtest import LOAD_BASELINES, load_baseline_predictions

WEEKDAYS = range(6)  # the seventh is told by the others' zeros
FEATURES = ["load_1", "load_2", "load_7", "mean_7", "mean_28", "mean_91", "active_1", "active_7", "active_28", "weekday_load",
            "weekday_expected", "ctl_1", "atl_1", "idle_days", "season_sin", "season_cos", *[f"weekday_{d}" for d in WEEKDAYS]]


def with_features(daily: DataFrame) -> DataFrame:
    """``daily`` with the columns of ``FEATURES``; missing history counts as rest, so they are never NULL."""
    by_day = Window.partitionBy("athlete_id").orderBy("calendar_date")
    load, active = F.coalesce("daily_training_load", F.lit(0.0)), F.col("is_active_day").cast("double")

    def lag(c: Column, n: int) -> Column:
        return F.coalesce(F.lag(c, n).over(by_day), F.lit(0.0))

    def mean(c: Column, n: int) -> Column:
        return F.coalesce(F.avg(c).over(by_day.rowsBetween(-n, -1)), F.lit(0.0))

    def same_weekday(c: Column) -> Column:  # over the last eight weeks
        return reduce(Column.__add__, [lag(c, 7 * week) for week in range(1, 9)]) / 8

    year = 2 * 3.141592653589793 * F.dayofyear("calendar_date") / 365.25
    last = F.max(F.when(F.col("is_active_day"), F.col("calendar_date"))).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    per_active_day = F.coalesce(mean(load, 91) / F.nullif(mean(active, 91), F.lit(0.0)), F.lit(0.0))
    values = {
        "load_1": lag(load, 1), "load_2": lag(load, 2), "load_7": lag(load, 7),
        "mean_7": mean(load, 7), "mean_28": mean(load, 28), "mean_91": mean(load, 91),
        "active_1": lag(active, 1), "active_7": mean(active, 7), "active_28": mean(active, 28),
        "weekday_load": same_weekday(load), "weekday_expected": same_weekday(active) * per_active_day,
        "ctl_1": lag(F.col("ctl"), 1), "atl_1": lag(F.col("atl"), 1),
        "idle_days": F.least(F.coalesce(F.datediff("calendar_date", last), F.lit(60)), F.lit(60)).cast("double"),
        "season_sin": F.sin(year), "season_cos": F.cos(year)}
    values |= {f"weekday_{d}": (weekday_index("calendar_date") == d).cast("double") for d in WEEKDAYS}
    return daily.withColumns({name: values[name] for name in FEATURES})


def labelled_days(daily: DataFrame, holdout_days: int = settings.HOLDOUT_DAYS) -> DataFrame:
    """Every day's features beside its actual load, the naive forecasts and whether it is in the test period."""
    naive = load_baseline_predictions(with_features(daily).withColumn("_f", F.struct(*FEATURES)), holdout_days, keep=["_f"])
    return naive.select("*", "_f.*").drop("_f")


def fit(days: DataFrame) -> PipelineModel | None:
    """A model of ``actual`` from the days outside the test period; None if there are none."""
    known = days.where(~F.col("in_test") & F.col("actual").isNotNull())
    if known.isEmpty():
        return None
    line = LinearRegression(labelCol="actual", predictionCol="raw_prediction", regParam=0.01, solver="normal")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return PipelineModel([assembler, line.fit(assembler.transform(known))])


def predict(model: PipelineModel | None, days: DataFrame) -> DataFrame:
    """``days`` with the forecast ``predicted``: never NULL or negative, and 0 without a model."""
    if model is None:
        return days.withColumn("predicted", F.lit(0.0))
    return model.transform(days).withColumn("predicted", F.greatest("raw_prediction", F.lit(0.0))).drop(
        "features", "raw_prediction")


def errors(forecasts: DataFrame) -> DataFrame:
    """Root mean squared and mean absolute error of the model and of each baseline, over test days that all can forecast."""
    names = ["predicted", *LOAD_BASELINES]
    rows = forecasts.where(F.col("in_test")).dropna(subset=["actual", *names])
    long = rows.unpivot(["actual"], names, "forecast", "value")
    miss = F.col("actual") - F.col("value")
    return long.groupBy("forecast").agg(F.count("*").alias("days"), F.sqrt(F.avg(miss * miss)).alias("rmse"),
                                        F.avg(F.abs(miss)).alias("mae"))
