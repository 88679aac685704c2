"""Load series: seeded exponential averages, seeds, spine edges."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from loadlens.operators import series
from tests.helpers import activities

D0 = dt.date(2026, 1, 1)


def at(day: int, hour: int = 8) -> dt.datetime:
    return dt.datetime.combine(D0 + dt.timedelta(days=day), dt.time(hour))


def rows_of(df):
    return [r.asDict() for r in df.orderBy("athlete_id", "calendar_date").collect()]


def test_hand_worked_recurrence(spark):
    acts = activities(spark, [_a("i1", at(0), 50.0, 42.0, 14.0), _a("i2", at(2, 7), 40.0), _a("i3", at(2, 9), 43.0)])
    out = rows_of(series.load_series(acts, as_of=D0 + dt.timedelta(days=2)))
    assert [r["daily_training_load"] for r in out] == [50.0, 0.0, 83.0]
    assert [round(r["ctl"], 6) for r in out] == [42.0, 41.0, 42.0]
    assert [round(r["atl"], 6) for r in out] == [14.0, 12.0, 22.142857]
    assert out[0]["tsb"] is None and [round(r["tsb"], 6) for r in out[1:]] == [28.0, 29.0]


def _a(aid, start, load=None, ctl=1.0, atl=1.0, athlete="a", **kw):
    from tests.helpers import activity
    return activity(aid, athlete, start, load, ctl, atl, **kw)


def test_seed_is_latest_activity_on_first_day(spark):
    acts = activities(spark, [_a("i1", at(0, 8), 10.0, 10.0, 5.0), _a("i2", at(0, 18), 10.0, 11.0, 6.0),
                              _a("i3", at(1, 8), 10.0, 99.0, 99.0)])
    seed = series.load_seed_state(acts).collect()[0]
    assert (seed.seed_date, seed.seed_activity_id, seed.seed_ctl, seed.seed_atl) == (D0, "i2", 11.0, 6.0)


def test_seed_ties_go_to_greatest_activity_id(spark):
    acts = activities(spark, [_a("i9", at(0), 1.0, 9.0), _a("i10", at(0), 1.0, 10.0)])
    assert series.load_seed_state(acts).collect()[0].seed_activity_id == "i9"


def test_null_seed_keeps_series_null(spark):
    acts = activities(spark, [_a("i1", at(0), 20.0, None, 14.0), _a("i2", at(3), 30.0)])
    out = rows_of(series.load_series(acts, as_of=D0 + dt.timedelta(days=5)))
    assert len(out) == 6
    assert all(r["ctl"] is None and r["tsb"] is None for r in out)
    assert all(r["atl"] is not None for r in out)


def test_future_only_activity_gives_one_row_with_null_load(spark):
    acts = activities(spark, [_a("i1", at(10), 20.0, 3.0, 4.0)])
    out = rows_of(series.load_series(acts, as_of=D0))
    assert len(out) == 1
    assert out[0]["calendar_date"] == D0 + dt.timedelta(days=10)
    assert out[0]["daily_training_load"] is None and out[0]["ctl"] == 3.0 and out[0]["tsb"] is None


def test_excluded_rows_and_zero_load(spark):
    acts = activities(spark, [
        _a("old", dt.datetime(1970, 1, 1, 6), 80.0, 1.0, 1.0),   # before oldest: ignored
        _a("none", None, 80.0),                                 # no start: ignored
        _a("orphan", at(0), 80.0, athlete=None),                # no owner: ignored
        _a("i1", at(0), 0.0, 10.0, 10.0),                       # zero load reads as missing
        _a("late", at(5), 70.0),                                # after as_of: not in the series
    ])
    out = rows_of(series.load_series(acts, as_of=D0 + dt.timedelta(days=2)))
    assert [r["calendar_date"] for r in out] == [D0 + dt.timedelta(days=i) for i in range(3)]
    assert [r["daily_training_load"] for r in out] == [0.0, 0.0, 0.0]


@pytest.mark.parametrize("days", [3000, 12000])
def test_blocked_scan_matches_step_loop(spark, days):
    rnd = random.Random(days)
    rows = [_a("s", at(0), 0.0, 55.5, 70.25)]
    loads = {}
    for d in range(1, days):
        if rnd.random() < 0.4:
            v = round(rnd.uniform(0, 250), 1)
            loads[d] = v
            rows.append(_a(f"i{d}", at(d), v))
    acts = activities(spark, rows)
    out = series.load_series(acts, as_of=D0 + dt.timedelta(days=days - 1)).orderBy("calendar_date").collect()
    ctl, atl = 55.5, 70.25
    worst = 0.0
    for t, r in enumerate(out):
        if t > 0:
            x = loads.get(t, 0.0)
            tsb = ctl - atl
            ctl += (x - ctl) / 42
            atl += (x - atl) / 7
            worst = max(worst, abs(r.tsb - tsb))
        worst = max(worst, abs(r.ctl - ctl), abs(r.atl - atl))
    assert len(out) == days
    assert worst < 1e-9


def test_partition_count_changes_nothing(spark):
    rows = [_a(f"i{d}", at(d), float(d % 7) * 10, 5.0, 6.0, athlete=f"a{d % 3}") for d in range(0, 60, 2)]
    acts = activities(spark, rows)
    a = series.load_series(acts, as_of=D0 + dt.timedelta(days=70))
    b = series.load_series(acts.repartition(7), as_of=D0 + dt.timedelta(days=70))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_series_matches_step_loop_on_tables(spark, data_dir, folder):
    """Whole tables, every athlete: the windowed series equals a day-by-day loop over the same activities."""
    from loadlens.sources.tables import read_table

    base = f"{data_dir}/{folder}"
    acts = read_table(spark, base, "activity_landed")
    as_of = dt.date(2027, 1, 6)
    got = {(r.athlete_id, r.calendar_date): r for r in series.load_series(acts, as_of=as_of).collect()}
    rows = acts.where(F.col("athlete_id").isNotNull() & F.col("start_date_local").isNotNull()).select(
        "athlete_id", "activity_id", "start_date_local", "training_load", "ctl", "atl").collect()
    by_athlete = {}
    for r in rows:
        if r.start_date_local.date() >= dt.date(2000, 1, 1):
            by_athlete.setdefault(r.athlete_id, []).append(r)
    expected = 0
    for ath, acts_ in by_athlete.items():
        d0 = min(r.start_date_local.date() for r in acts_)
        first = max((r for r in acts_ if r.start_date_local.date() == d0),
                    key=lambda r: (r.start_date_local, r.activity_id))
        loads = {}
        for r in acts_:
            if r.training_load:
                loads[r.start_date_local.date()] = loads.get(r.start_date_local.date(), 0.0) + r.training_load
        ctl, atl = first.ctl, first.atl
        n = (max(d0, as_of) - d0).days + 1
        for t in range(n):
            day = d0 + dt.timedelta(days=t)
            g = got[(ath, day)]
            if t == 0:
                assert g.tsb is None
                assert g.daily_training_load == (None if d0 > as_of else loads.get(day, 0.0))
            else:
                x = loads.get(day, 0.0)
                tsb = None if ctl is None or atl is None else ctl - atl
                ctl = None if ctl is None else ctl + (x - ctl) / 42
                atl = None if atl is None else atl + (x - atl) / 7
                assert (g.tsb is None) == (tsb is None) and (tsb is None or abs(g.tsb - tsb) < 1e-9)
            assert (g.ctl is None) == (ctl is None) and (ctl is None or abs(g.ctl - ctl) < 1e-9)
            assert (g.atl is None) == (atl is None) and (atl is None or abs(g.atl - atl) < 1e-9)
            expected += 1
    assert expected == len(got)


def test_tasks_follow_the_days_and_not_the_few_events(spark):
    """One activity years ago fills a long calendar, so its athlete weighs more than one who started yesterday."""
    as_of = dt.date(2027, 1, 6)
    old, new = (spark.range(100).selectExpr("cast(id AS string) AS athlete_id", f"date'{day}' AS activity_date")
                for day in ("2017-01-09", "2027-01-06"))  # 3,650 days and one
    assert series.spread_athletes(old, old, as_of, 36_500).rdd.getNumPartitions() == 10
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))  # fewer would be dealt anew by the next join
    assert series.spread_athletes(old, old, as_of, 200_000).rdd.getNumPartitions() == usual
    assert series.spread_athletes(new, new, as_of, 36_500) is new
