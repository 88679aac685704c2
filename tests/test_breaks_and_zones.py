"""Hand-worked cases of the break study and of days cut by home time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import activities, activity, frame
from loadlens import schemas
from loadlens.operators import analysis, series, staging


def test_break_study_averages_over_breaks_then_athletes(spark):
    def day(i, who, date, intensity):
        return activity(i, who, dt.datetime.combine(date, dt.time(8)), intensity=intensity)

    jan, feb, mar = (dt.date(2026, m, 1) for m in (1, 2, 3))
    rows = [day("1", "a", jan, 10.0), day("2", "a", jan, 20.0), day("3", "a", feb, 16.0), day("4", "a", mar, 20.0),
            day("5", "b", jan, 10.0), day("6", "b", feb, 14.5), day("7", "c", jan, 1.0), day("8", "c", feb, None),
            day("9", "c", mar, 5.0), day("10", None, jan, 9.0), day("11", "b", dt.date(2028, 1, 1), 99.0)]
    got = {r.metric: r for r in analysis.break_effect_study(staging.activity_diary(activities(spark, rows))).collect()}
    assert len(got) == 6 and (got["decoupling"].breaks, got["decoupling"].athletes, got["decoupling"].t) == (0, 0, None)
    r = got["intensity"]  # a changes by 1 and 4, b by 4.5; c has no value between its breaks
    assert (r.breaks, r.athletes) == (3, 2)
    assert (r.mean_before, r.mean_after, r.mean_change) == pytest.approx((12.75, 16.25, 3.5))
    assert (r.t, r.p) == pytest.approx((3.5, 0.177171), abs=1e-5)


def test_home_zone_decides_the_day(spark):
    late = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    device = dt.datetime(2026, 2, 27, 12)
    zones = {"tokyo": "Asia/Tokyo", "denver": "America/Denver", "none": None, "wrong": "asia/tokyo"}
    rows = [activity(z, z, device, 10.0, start_date_utc=late) for z in [*zones, "unlisted"]]
    rows.append(activity("local", "tokyo", dt.datetime(2026, 3, 4, 1), 5.0))
    athletes = frame(spark, [{"athlete_id": a, "timezone": z} for a, z in zones.items()], schemas.ATHLETES)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", session)
            out = series.load_series_by_zone(activities(spark, rows), athletes, as_of=dt.date(2026, 3, 5)).where(
                "daily_training_load > 0").collect()
            assert {(r.athlete_id, str(r.calendar_date), r.timezone, r.daily_training_load) for r in out} == {
                ("tokyo", "2026-03-02", "Asia/Tokyo", 10.0), ("tokyo", "2026-03-04", "Asia/Tokyo", 5.0),
                ("denver", "2026-03-01", "America/Denver", 10.0), ("none", "2026-02-27", None, 10.0),
                ("wrong", "2026-02-27", None, 10.0), ("unlisted", "2026-02-27", None, 10.0)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
