"""Naive forecast baselines and their backtests over a trailing holdout period.

Predictions use only earlier days (lags and windows that end before the
current row) and are computed over the whole history before the test period
is cut, so the first test days have full look-back.  All windows are per
athlete over daily rows, which hold at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens import settings
from loadlens.functions.columns import weekday_index

LOAD_BASELINES = ("pred_zero", "pred_persistence", "pred_trailing7", "pred_atl_lag1")
ACTIVITY_BASELINES = ("clf_majority", "clf_persistence", "clf_trailing7_rate", "clf_dow_rate")


def _by_day() -> Window:
    return Window.partitionBy("athlete_id").orderBy("calendar_date")


def with_holdout(daily: DataFrame, holdout_days: int = settings.HOLDOUT_DAYS) -> DataFrame:
    """Add ``last_date``, ``test_start`` and ``in_test`` (dates from last_date - (holdout_days - 1) on)."""
    last = F.max("calendar_date").over(Window.partitionBy("athlete_id"))
    return daily.withColumn("last_date", last).withColumn(
        "test_start", F.date_sub("last_date", holdout_days - 1)).withColumn(
        "in_test", F.col("calendar_date") >= F.col("test_start"))


def holdout_summary(daily: DataFrame, holdout_days: int = settings.HOLDOUT_DAYS) -> DataFrame:
    """Size of each athlete's test period and active rates overall and within it."""
    # The holdout window and the aggregate share the athlete partitioning: one pass over the daily rows.
    d = with_holdout(daily.select("athlete_id", "calendar_date", "is_active_day"), holdout_days)
    a = F.col("is_active_day").cast("int")
    test = F.col("in_test")
    return d.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("total_days"), F.first("test_start").alias("test_start"),
        F.first("last_date").alias("last_date"), F.count_if(test).alias("test_days"),
        F.avg(a).alias("active_rate_all"), F.avg(F.when(test, a)).alias("active_rate_test"),
        F.count_if(test & F.col("is_active_day")).alias("active_test_days"))


def _trailing(c: Column, n: int = 7) -> Column:
    """Mean of the previous ``n`` rows, NULL unless all ``n`` exist and are non-null."""
    f = _by_day().rowsBetween(-n, -1)
    return F.when(F.count(c).over(f) == n, F.avg(c).over(f))


def load_baseline_predictions(daily: DataFrame, holdout_days: int = settings.HOLDOUT_DAYS, keep: Sequence[str] = ()) -> DataFrame:
    """Four naive forecasts of each day's training load from earlier days only, beside the columns to ``keep``."""
    w = _by_day()
    d = with_holdout(daily, holdout_days)
    return d.select(
        "athlete_id", "calendar_date", F.col("daily_training_load").alias("actual"), "is_active_day", "in_test",
        F.lit(0.0).alias("pred_zero"),
        F.lag("daily_training_load").over(w).alias("pred_persistence"),
        _trailing(F.col("daily_training_load")).alias("pred_trailing7"),
        F.lag("atl").over(w).alias("pred_atl_lag1"), *keep)


def load_backtest_mae(preds: DataFrame) -> DataFrame:
    """Mean absolute error per athlete and baseline over the test period, overall and on active and rest days."""
    t = preds.where(F.col("in_test")).unpivot(
        ["athlete_id", "actual", "is_active_day"], list(LOAD_BASELINES), "baseline", "pred")
    # Rows without a prediction stay in the group so every baseline gets a row (n may be 0).
    ok = F.col("pred").isNotNull() & F.col("actual").isNotNull()
    err = F.when(ok, F.abs(F.col("actual") - F.col("pred")))
    return t.groupBy("athlete_id", "baseline").agg(
        F.count_if(ok).alias("n"), F.avg(err).alias("mae_all"),
        F.avg(F.when(F.col("is_active_day"), err)).alias("mae_active_days"),
        F.avg(F.when(~F.col("is_active_day"), err)).alias("mae_inactive_days"))


def activity_baseline_predictions(daily: DataFrame, holdout_days: int = settings.HOLDOUT_DAYS) -> DataFrame:
    """Four naive forecasts of whether each day will be active, from earlier days only."""
    w = _by_day()
    a = F.col("is_active_day").cast("double")
    dow = Window.partitionBy("athlete_id", weekday_index("calendar_date")).orderBy("calendar_date").rowsBetween(
        Window.unboundedPreceding, -1)
    d = with_holdout(daily, holdout_days).select(
        "athlete_id", "calendar_date", F.col("is_active_day").alias("actual"), "in_test",
        F.lit(False).alias("clf_majority"),
        F.lag("is_active_day").over(w).alias("clf_persistence"),
        _trailing(a).alias("trailing7_rate"),
        F.avg(a).over(dow).alias("dow_rate"))

    def vote(c: str) -> Column:
        return F.coalesce(F.col(c) >= 0.5, F.lit(False))

    return d.select("athlete_id", "calendar_date", "actual", "in_test", "clf_majority", "clf_persistence",
                    "trailing7_rate", vote("trailing7_rate").alias("clf_trailing7_rate"), "dow_rate",
                    vote("dow_rate").alias("clf_dow_rate"))


def activity_backtest_scores(preds: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 per athlete and activity baseline over the test period."""
    t = preds.where(F.col("in_test")).select(
        "athlete_id", "actual", *[F.col(c).cast("boolean").alias(c) for c in ACTIVITY_BASELINES]).unpivot(
        ["athlete_id", "actual"], list(ACTIVITY_BASELINES), "baseline", "pred")
    # Rows without a prediction stay in the group so every baseline gets a row (n may be 0).
    act, pred = F.col("actual"), F.col("pred")
    g = t.groupBy("athlete_id", "baseline").agg(
        F.count("pred").alias("n"), F.count_if(act & pred).alias("tp"), F.count_if(~act & ~pred).alias("tn"),
        F.count_if(~act & pred).alias("fp"), F.count_if(act & ~pred).alias("fn"))
    tp, tn, fp, fn, n = (F.col(c) for c in ("tp", "tn", "fp", "fn", "n"))
    prec = F.when(tp + fp > 0, tp / (tp + fp))
    rec = F.when(tp + fn > 0, tp / (tp + fn))
    g = g.select("athlete_id", "baseline", "n", "tp", "tn", "fp", "fn",
                 F.when(n > 0, (tp + tn) / n).alias("accuracy"), prec.alias("precision"), rec.alias("recall"))
    p, r = F.col("precision"), F.col("recall")
    return g.withColumn("f1", F.when(p + r > 0, 2 * p * r / (p + r)))
