"""The learned load forecast: better than the naive ones, and blind to the day it forecasts and all later ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadlens.operators import forecast
from loadlens.plans import jobs
from loadlens.sources.sinks import read_published


@pytest.fixture(scope="module")
def days(spark, sf001):
    return jobs.build_daily(spark, sf001).checkpoint()


def test_forecast_beats_the_naive_ones_and_is_saved(spark, sf001):
    got = jobs.forecast_training_load(spark, sf001)
    assert got.where("predicted is null").isEmpty()
    rmse = {r.forecast: r.rmse for r in read_published(spark, "load_forecast_errors").collect()}
    assert rmse["predicted"] < min(rmse["pred_persistence"], rmse["pred_trailing7"], rmse["pred_atl_lag1"])
    assert rmse["predicted"] <= 1.02 * rmse["pred_zero"]
    tomorrow = jobs.upcoming_training_load(spark, sf001, as_of=dt.date(2026, 12, 30))
    same = tomorrow.join(got, ["athlete_id", "calendar_date"]).select(F.max(F.abs(tomorrow.predicted - got.predicted))).first()[0]
    assert same == pytest.approx(0, abs=1e-9)


def test_a_test_day_does_not_touch_forecasts_up_to_it(spark, days):
    day = dt.date(2026, 12, 1)
    changed = days.withColumns({c: F.when(F.col("calendar_date") == F.lit(day), F.lit(999.0)).otherwise(F.col(c))
                                for c in ("daily_training_load", "ctl", "atl")})
    first, second = (forecast.labelled_days(d) for d in (days, changed))
    model = forecast.fit(first)
    assert model.stages[1].coefficients == forecast.fit(second).stages[1].coefficients
    a, b = (forecast.predict(model, d).where("in_test").select("athlete_id", "calendar_date", "predicted") for d in (first, second))
    moved = a.exceptAll(b).agg(F.min("calendar_date")).first()[0]
    assert moved == day + dt.timedelta(days=1)


def test_without_earlier_days_nothing_is_learned(days):
    only_test = forecast.labelled_days(days.where("calendar_date >= '2026-12-01'"))
    assert forecast.fit(only_test) is None
    assert forecast.predict(None, only_test).where("predicted <> 0 or predicted is null").isEmpty()
