"""Statistics and backtests against published figures and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loadlens.functions.stats import chi2_upper_p, required_n, t_two_sided_p
from loadlens.operators import analysis, backtest


def scalar(spark, col):
    return spark.range(1).select(col.alias("v")).collect()[0].v


@pytest.mark.parametrize("r,n,p", [(0.118, 36, 0.4931), (-0.119, 37, 0.4830), (-0.141, 363, 0.0071)])
def test_pearson_p_values(spark, r, n, p):
    t = r * math.sqrt((n - 2) / (1 - r * r))
    assert round(scalar(spark, t_two_sided_p(F.lit(t), F.lit(n - 2))), 4) == p


def test_partial_correlation_p_value(spark):
    r, n = 0.216, 36
    t = r * math.sqrt(n - 3) / math.sqrt(1 - r * r)
    assert round(scalar(spark, t_two_sided_p(F.lit(t), F.lit(n - 3))), 4) == 0.2127


def test_required_sample_size(spark):
    assert scalar(spark, required_n(F.lit(0.22))) == 160
    assert scalar(spark, required_n(F.lit(0.0))) is None


def test_chi2_yates(spark):
    # Days made up for the test: 10 dry rest, 20 dry active, 20 rain rest, 10 rain active.
    rows = ([(0.0, False)] * 10 + [(0.0, True)] * 20 + [(5.0, False)] * 20 + [(5.0, True)] * 10)
    daily = spark.createDataFrame([("a", p, act) for p, act in rows],
                                  "athlete_id string, precipitation_mm double, is_active_day boolean")
    out = analysis.rain_activity_chi2(daily).collect()[0]
    assert round(out.chi2, 6) == 5.4 and out.dof == 1
    assert math.isclose(out.p, scalar(spark, chi2_upper_p(F.lit(5.4), F.lit(1))))
    assert out.expected_dry_rest == 15.0


def test_chi2_degenerate_table(spark):
    daily = spark.createDataFrame([("a", None, True), ("a", 0.0, False)],
                                  "athlete_id string, precipitation_mm double, is_active_day boolean")
    out = analysis.rain_activity_chi2(daily).collect()[0]
    assert (out.chi2, out.p, out.dof) == (0.0, 1.0, 0) and out.expected_rain_rest is None


def test_welch(spark):
    base = dt.date(2025, 10, 1)
    post = dt.date(2026, 4, 1)
    rows = [("a", base, v) for v in (1.0, 2.0, 3.0)] + [("a", post, v) for v in (2.0, 4.0, 6.0)]
    diary = spark.createDataFrame(rows, "athlete_id string, activity_date date, efficiency_factor double").withColumn(
        "decoupling", F.lit(None).cast("double")).withColumn("weighted_avg_watts", F.lit(None).cast("double"))
    out = analysis.segment_welch_test(diary).collect()
    assert len(out) == 1
    assert round(out[0].t, 6) == -1.549193 and round(out[0].df, 6) == 2.941176
    assert 0 < out[0].p < 1


def test_classification_always_false(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(4)]
    preds = spark.createDataFrame(
        [("a", d, i == 0, True, False, None, None, False, None, False) for i, d in enumerate(days)],
        "athlete_id string, calendar_date date, actual boolean, in_test boolean, clf_majority boolean, "
        "clf_persistence boolean, trailing7_rate double, clf_trailing7_rate boolean, dow_rate double, clf_dow_rate boolean")
    out = {r.baseline: r for r in backtest.activity_backtest_scores(preds).collect()}
    m = out["clf_majority"]
    assert (m.accuracy, m.recall, m.precision, m.f1) == (0.75, 0.0, None, None)


def test_predictions_never_look_ahead(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(20)]

    def mk(loads):
        return spark.createDataFrame(
            [("a", d, float(x), x > 0, float(x) / 2) for d, x in zip(days, loads)],
            "athlete_id string, calendar_date date, daily_training_load double, is_active_day boolean, atl double")

    loads = [i % 5 * 10 for i in range(20)]
    changed = list(loads)
    changed[12] = 999
    a = backtest.load_baseline_predictions(mk(loads), 5).orderBy("calendar_date").collect()
    b = backtest.load_baseline_predictions(mk(changed), 5).orderBy("calendar_date").collect()
    cols = ["pred_zero", "pred_persistence", "pred_trailing7", "pred_atl_lag1"]
    for i in range(13):
        assert [a[i][c] for c in cols] == [b[i][c] for c in cols]
    assert a[7].pred_trailing7 == sum(loads[0:7]) / 7 and a[6].pred_trailing7 is None
    assert sum(r.in_test for r in a) == 5


def test_every_baseline_scored_even_without_predictions(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(3)]
    daily = spark.createDataFrame([("a", d, 10.0 * i, i > 0, 1.0) for i, d in enumerate(days)],
                                  "athlete_id string, calendar_date date, daily_training_load double, "
                                  "is_active_day boolean, atl double")
    mae = {r.baseline: r for r in backtest.load_backtest_mae(backtest.load_baseline_predictions(daily, 90)).collect()}
    assert set(mae) == set(backtest.LOAD_BASELINES)
    assert mae["pred_trailing7"].n == 0 and mae["pred_trailing7"].mae_all is None
    assert mae["pred_persistence"].n == 2
    scores = {r.baseline: r for r in backtest.activity_backtest_scores(
        backtest.activity_baseline_predictions(daily, 90)).collect()}
    assert set(scores) == set(backtest.ACTIVITY_BASELINES) and scores["clf_persistence"].n == 2
