"""Plan shape: filters and columns reach the scan, no Python runs per row, spines are not shuffled."""

from __future__ import annotations

from loadlens.operators import marts
from loadlens.plans import jobs
from loadlens.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    p = plan(jobs.load_series(spark, sf001, write=False))
    assert "raw_json" not in p
    assert "PushedFilters: [IsNotNull(athlete_id), IsNotNull(start_date_local)" in p


def test_no_python_evaluation(spark, sf001):
    for fn in (jobs.daily_mart, jobs.weekly_mart, jobs.yearly_mart):
        p = plan(fn(spark, sf001, write=False))
        assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_load_series_shuffles_only_day_rows(spark, sf001):
    p = plan(jobs.load_series(spark, sf001, write=False))
    # One exchange for the per-day aggregate and one by athlete for the windows; the spine is generated after both.
    assert p.count("Exchange hashpartitioning") == 2
    assert p.index("Generate") < p.index("Exchange hashpartitioning(athlete_id")


def test_large_weather_leaves_wide_rows_in_place(spark, sf001):
    t = Tables(spark, sf001)
    tables = (t.activity_landed, t.weather_landed, t.athletes, t.body_log, t.targets)
    small = marts.daily_mart(*tables)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = marts.daily_mart(*tables, broadcast_days=0)
        p = plan(large)
        assert "Broadcast" not in p
        assert "Exchange" not in p[:p.index("Generate posexplode")]  # from the calendar of athlete-days up to the mart
        assert large.count() == small.count() and large.exceptAll(small).isEmpty()
        assert large.where("location_temp_max_c is not null").count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
