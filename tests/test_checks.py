"""Key and constraint checks find exactly the faults planted here, and stop publication."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from helpers import activities, activity, frame
from loadlens import schemas
from loadlens.operators import quality
from loadlens.plans import jobs
from loadlens.sources.sinks import VersionedTable, write_table

DAY = dt.date(2026, 1, 1)


def test_key_tests_list_each_null_and_repeated_key(spark):
    rows = [("a", DAY), ("a", DAY), ("a", None), (None, DAY), (None, None), (None, None), ("b", DAY)]
    mart = spark.createDataFrame(rows, "athlete_id string, calendar_date date")
    found = {tuple(r) for r in quality.mart_key_tests({"daily_mart": mart}).collect()}
    assert found == {
        ("daily_mart", "not_null", "athlete_id", None, 3),
        ("daily_mart", "not_null", "calendar_date", None, 3),
        ("daily_mart", "unique", "athlete_id|calendar_date", "a|2026-01-01", 2)}
    assert quality.mart_key_tests({"daily_mart": mart.where("athlete_id = 'b'")}).count() == 0
    assert quality.mart_key_tests({"daily_mart": mart.limit(0)}).count() == 0


def test_constraint_checks_count_each_fault(spark):
    acts = [activity("i1", "a", None), activity("i1", "a", None), activity(None, "a", None), activity("i2", "a", None)]
    acts[3]["raw_json"] = acts[0]["pulled_at"] = None
    weather = [{"location_id": 1, "weather_date": DAY, "raw_json": "{}", "pulled_at": dt.datetime(2026, 1, 2)}] * 3
    stamp = dt.datetime(2026, 1, 1)
    log = [{"athlete_id": "a", "log_date": DAY, "weight_kg": 29, "body_fat_pct": 91, "logged_at": stamp},
           {"athlete_id": "b", "log_date": DAY, "weight_kg": 30, "muscle_mass_kg": 9, "logged_at": stamp},
           {"athlete_id": "c", "log_date": DAY, "weight_kg": 300, "body_fat_pct": 1, "logged_at": None},
           {"athlete_id": "d", "log_date": None, "weight_kg": None, "logged_at": stamp}]
    for table in (weather, log):
        table[:] = [{k: Decimal(v) if k in ("weight_kg", "body_fat_pct", "muscle_mass_kg") and v
                     else v for k, v in r.items()} for r in table]
    found = quality.raw_constraint_violations(
        activities(spark, acts), frame(spark, weather, schemas.TABLES["weather_landed"]),
        frame(spark, log, schemas.TABLES["body_log"])).collect()
    assert {tuple(r) for r in found} == {
        ("activity_landed", "key_null", "activity_id", 1), ("activity_landed", "key_repeat", "activity_id", 2),
        ("activity_landed", "required", "raw_json", 1), ("activity_landed", "required", "pulled_at", 1),
        ("weather_landed", "key_repeat", "location_id|weather_date", 3),
        ("body_log", "key_null", "log_date", 1), ("body_log", "required", "weight_kg", 1),
        ("body_log", "required", "logged_at", 1), ("body_log", "range", "weight_kg", 1),
        ("body_log", "range", "body_fat_pct", 1), ("body_log", "range", "muscle_mass_kg", 1)}


@pytest.mark.parametrize("keys", [["x", "x"], ["x", None]])
def test_bad_keys_are_never_published(spark, tmp_path, keys):
    root = str(tmp_path)
    good = spark.createDataFrame([("x",)], "id string")
    write_table(spark, good, "t", root=root, check=quality.refuse_bad_keys(["id"]))
    bad = spark.createDataFrame([(k,) for k in keys], "id string")
    with pytest.raises(ValueError, match="refusing to publish"):
        write_table(spark, bad, "t", root=root, check=quality.refuse_bad_keys(["id"]))
    assert VersionedTable(spark, f"{root}/t").read().count() == 1


def test_failed_key_tests_withhold_the_export(spark, tmp_path, monkeypatch):
    spark_root = str(tmp_path / "warehouse")
    before = spark.conf.get("loadlens.warehouse")
    diary = spark.createDataFrame([("i1", "a", None), ("i1", "a", None)],
                                  "activity_id string, athlete_id string, start_date_local timestamp_ntz")
    daily = spark.createDataFrame([("a", DAY)], "athlete_id string, calendar_date date")
    week = daily.withColumnRenamed("calendar_date", "week_start")
    built = {"daily_mart": daily, "weekly_mart": week, "monthly_mart": week.withColumnRenamed("week_start", "month"),
             "yearly_mart": spark.createDataFrame([("a", 2026)], "athlete_id string, year int"), "activity_diary": diary}
    monkeypatch.setattr(jobs, "all_marts", lambda *_: built)
    spark.conf.set("loadlens.warehouse", spark_root)
    try:
        with pytest.raises(ValueError, match="not published"):
            jobs.export_dashboard_json(spark, "")
        assert not (tmp_path / "warehouse").exists()
        built["activity_diary"] = diary.distinct()
        assert jobs.export_dashboard_json(spark, "").count() == 5
    finally:
        spark.conf.set("loadlens.warehouse", before)
