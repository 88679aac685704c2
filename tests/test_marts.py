"""Hand-worked cases of the daily, weekly, monthly and yearly marts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from loadlens import schemas
from loadlens.operators import marts
from loadlens.sources.targets import TargetError
from tests.helpers import activities, activity, frame, targets

D0 = dt.date(2026, 1, 5)  # a Monday


def at(day, hour=8):
    return dt.datetime.combine(D0 + dt.timedelta(days=day), dt.time(hour))


def act(aid, day, hour=8, athlete="a", **kw):
    kw.setdefault("ctl", 10.0)
    kw.setdefault("atl", 10.0)
    return activity(aid, athlete, at(day, hour), **kw)


def dec(v):
    return None if v is None else Decimal(str(v))


def build(spark, acts, body=(), weather=(), homes=(("a", 1),), tg=None, as_of_day=6, **options):
    ath = spark.createDataFrame([(a, loc, None, None) for a, loc in homes], schemas.ATHLETES)
    w = frame(spark, [dict(location_id=1, weather_date=D0 + dt.timedelta(days=d), temp_max_c=tx, temp_min_c=tn,
                           precipitation_mm=p, raw_json="{}", pulled_at=dt.datetime(2026, 1, 1))
                      for d, tx, tn, p in weather], schemas.WEATHER_LANDED)
    b = frame(spark, [dict(athlete_id="a", log_date=D0 + dt.timedelta(days=d), weight_kg=dec(wkg), body_fat_pct=dec(fat),
                           logged_at=dt.datetime(2026, 1, 1)) for d, wkg, fat in body], schemas.BODY_LOG)
    return marts.daily_mart(activities(spark, acts), w, ath, b, tg or targets(spark),
                            as_of=D0 + dt.timedelta(days=as_of_day), **options)


def rows(df, key="calendar_date"):
    return [r.asDict() for r in df.orderBy(key).collect()]


def test_workout_with_zero_load_and_no_distance_is_active(spark):
    out = rows(build(spark, [act("i1", 0, activity_type="Workout", training_load=0.0, moving_time_secs=1800)]))
    d = out[0]
    assert d["is_active_day"] and d["daily_training_load"] == 0.0
    assert d["total_distance_km"] is None and d["outdoor_activity_count"] is None
    assert out[1]["total_distance_km"] == 0.0 and not out[1]["is_active_day"]


def test_outdoor_counts_by_type_only(spark):
    out = rows(build(spark, [
        act("i1", 0, activity_type="Ride", trainer=True, avg_temp_c=10.0, min_temp_c=5.0, max_temp_c=15.0),
        act("i2", 0, 9, activity_type="VirtualRide", avg_temp_c=30.0),
        act("i3", 0, 10, activity_type="Run", avg_temp_c=20.0, min_temp_c=2.0, max_temp_c=25.0)]))
    d = out[0]
    assert d["outdoor_activity_count"] == 2 and d["garmin_avg_temp_c"] == 15.0
    assert d["garmin_min_temp_c"] == 2.0 and d["garmin_max_temp_c"] == 25.0


def test_weighted_heart_rate_day_and_week(spark):
    daily = build(spark, [act("i1", 0, moving_time_secs=1800, avg_heartrate=100.0),
                          act("i2", 0, 9, moving_time_secs=1800),
                          act("i3", 1, moving_time_secs=1800, avg_heartrate=160.0)])
    out = rows(daily)
    assert out[0]["avg_heartrate_weighted"] == 100.0 and out[1]["avg_heartrate_weighted"] == 160.0
    wk = marts.weekly_mart(daily, targets(spark)).collect()[0]
    assert wk.avg_heartrate_weighted == 120.0


@pytest.mark.parametrize("secs,status", [(74 * 60, "below_target"), (75 * 60, "within_target"),
                                         (152 * 60, "within_target"), (153 * 60, "above_target")])
def test_weekly_minutes_status_uses_rounded_hours(spark, secs, status):
    daily = build(spark, [act("i1", 0, moving_time_secs=secs)])
    wk = marts.weekly_mart(daily, targets(spark)).collect()[0]
    assert wk.exercise_minutes_target_status == status


@pytest.mark.parametrize("cal,status", [(274.0, "below_target"), (275.0, "within_target"),
                                        (330.0, "within_target"), (331.0, "above_target")])
def test_daily_calorie_status(spark, cal, status):
    d = rows(build(spark, [act("i1", 0, calories=cal)]))[0]
    assert d["exercise_calorie_target_status"] == status
    assert (d["exercise_calorie_target_min"], d["exercise_calorie_target_max"]) == (275, 330)


def test_partial_month_counts_tracked_days(spark):
    daily = build(spark, [act("i1", 0)], as_of_day=6)
    m = marts.monthly_mart(daily, targets(spark)).collect()[0]
    assert m.days_in_month == 7 and m.exercise_minutes_target_min == 300


def test_body_metrics_fill_forward_and_early_logs_unseen(spark):
    out = rows(build(spark, [act("i1", 0)], body=[(-1, 90.0, None), (1, 80.0, 20.0), (3, 79.0, None)], as_of_day=3))
    assert [r["weight_kg"] and float(r["weight_kg"]) for r in out] == [None, 80.0, 80.0, 79.0]
    assert [r["body_fat_pct"] and float(r["body_fat_pct"]) for r in out] == [None, 20.0, 20.0, 20.0]


def test_weather_joins_home_location(spark):
    out = rows(build(spark, [act("i1", 0)], weather=[(0, 12.5, 3.0, 1.2)], as_of_day=1))
    assert out[0]["location_temp_max_c"] == 12.5 and out[0]["precipitation_mm"] == 1.2
    assert out[1]["location_temp_max_c"] is None


def test_weather_too_large_to_broadcast_gives_the_same_mart(spark, monkeypatch):
    monkeypatch.setattr(marts, "RESIDENTS", 1)
    acts = [act("i1", 0), act("i2", 1, athlete="b"), act("i3", 2, athlete="c"), act("i4", 0, athlete="d")]
    weather = [(-3, 1.0, 0.0, 0.5), (1, 12.5, 3.0, 1.2), (4, 9.0, None, 0.0), (4, 8.0, 1.0, 0.1), (9, 5.0, 5.0, 5.0)]  # gaps, a repeated day
    homes = [("a", 1), ("b", 1), ("c", None), ("d", 1), ("d", 2), ("d", 1)]
    small, large = (build(spark, acts, weather=weather, homes=homes, broadcast_days=n) for n in (100, 0))
    assert small.exceptAll(large).isEmpty() and large.exceptAll(small).isEmpty()
    assert sorted(r.location_temp_max_c for r in large.where("athlete_id = 'a' and location_temp_max_c > 0").collect()) == [8, 9, 12.5]


def test_missing_or_repeated_band_refuses(spark):
    rows_ = [("exercise_calories", "day", 1, 2), ("exercise_minutes", "week", 1, 2)]
    with pytest.raises(TargetError):
        build(spark, [act("i1", 0)], tg=targets(spark, rows_))
    dup = [("exercise_calories", "day", 1, 2), ("exercise_calories", "day", 1, 3), ("exercise_minutes", "day", 1, 2)]
    with pytest.raises(TargetError):
        build(spark, [act("i1", 0)], tg=targets(spark, dup))


def test_yearly_without_activities_and_future_activities(spark):
    acts = [act("i1", -10, activity_type="Ride", elevation_gain_m=100.4, distance_m=10450.0, moving_time_secs=3600),
            act("i2", 400, activity_type="Run")]
    ath = spark.createDataFrame([("a", 1, None, None)], schemas.ATHLETES)
    empty_w = spark.createDataFrame([], schemas.WEATHER_LANDED)
    empty_b = spark.createDataFrame([], schemas.BODY_LOG)
    a = activities(spark, acts)
    daily = marts.daily_mart(a, empty_w, ath, empty_b, targets(spark), as_of=dt.date(2027, 1, 2))
    ys = {r.year: r for r in marts.yearly_mart(daily, a).collect()}
    assert ys[2025].total_activities == 1 and ys[2025].total_elevation_gain_m == 100.0
    assert ys[2025].longest_distance_km == 10.5 and ys[2025].longest_activity_hours == 1.0
    assert ys[2026].total_activities == 0 and ys[2026].distinct_activity_types is None
    assert ys[2027].total_activities == 1 and ys[2027].days_tracked == 2


def test_weekly_target_attainment_counts_athletes(spark, sf001):
    from loadlens.operators import analysis
    from loadlens.plans import jobs

    weekly = jobs.weekly_mart(spark, sf001, write=False).select(
        "athlete_id", "week_start", "exercise_minutes_target_status", "exercise_calorie_target_status").toPandas()
    got = {(r.week_start, r.metric, r.status): (r.athletes, r.share)
           for r in analysis.weekly_target_attainment(spark.createDataFrame(weekly)).collect()}
    expected = {}
    for week, grp in weekly.groupby("week_start"):
        for metric, col in (("exercise_minutes", "exercise_minutes_target_status"),
                            ("exercise_calories", "exercise_calorie_target_status")):
            for status, n in grp[col].value_counts().items():
                expected[(week, metric, status)] = (n, n / len(grp))
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] and abs(got[k][1] - expected[k][1]) < 1e-12 for k in got)
