"""Runs that build on earlier ones, the scheduled refresh, and reports whose dates are moved."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from helpers import activities, activity, dashboards, frame, targets
from loadlens import schemas, settings
from loadlens.plans import jobs, refresh
from loadlens.sources.sinks import read_published

AT = dt.datetime(2026, 1, 5)


def write_tables(spark, folder, fetched: str) -> str:
    """A folder of small landed tables whose one activity fetch holds the activity ``fetched``; made up for these tests."""
    day = {"id": fetched, "icu_athlete_id": "a", "type": "Run", "start_date_local": "2026-01-03T08:00:00", "moving_time": 1800}
    rows = {
        "activity_payloads": [{"payload_id": 1, "athlete_id": "a", "fetched_at": AT, "http_status": 200, "body": json.dumps([day])}],
        "athletes": [{"athlete_id": "a", "location_id": 1}],
        "body_entries": [{"entry_id": 1, "athlete_id": "a", "entered_at": AT, "date_text": "", "weight_text": "70",
                          "body_fat_text": "", "muscle_mass_text": ""},
                         {"entry_id": 2, "athlete_id": "a", "entered_at": AT, "date_text": "", "weight_text": "abc",
                          "body_fat_text": "", "muscle_mass_text": ""}]}
    tables = {name: frame(spark, rows.get(name, []), schema) for name, schema in schemas.TABLES.items()}
    tables["targets"] = targets(spark)
    tables["activity_landed"] = activities(spark, [activity("i0", "a", dt.datetime(2026, 1, 1, 8), 50.0, moving_time_secs=3600)])
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path):
    before = spark.conf.get("loadlens.warehouse")
    spark.conf.set("loadlens.warehouse", str(tmp_path / "warehouse"))
    yield
    spark.conf.set("loadlens.warehouse", before)


def ids(df):
    return {r.activity_id for r in df.select("activity_id").collect()}


def test_ingest_keeps_what_earlier_runs_merged(spark, tmp_path, warehouse):
    first, second = (write_tables(spark, tmp_path / x, x) for x in ("i1", "i2"))
    assert ids(jobs.ingest_activities(spark, first, carry_on=True)) == {"i0", "i1"}
    assert ids(jobs.ingest_activities(spark, second, write=False)) == {"i0", "i2"}
    assert ids(jobs.ingest_activities(spark, second, carry_on=True)) == {"i0", "i1", "i2"}


def test_refresh_publishes_every_table_and_carries_on(spark, tmp_path, warehouse):
    first, second = (write_tables(spark, tmp_path / x, x) for x in ("i1", "i2"))
    root = str(tmp_path / "refresh")
    as_of = dt.date(2026, 1, 5)
    rows = {r.table_name: r for r in refresh.full_refresh(spark, first, as_of=as_of, root=root).collect()}
    assert {n: r.rows for n, r in rows.items()} == {
        "activity_landed": 2, "weather_landed": 0, "body_log": 1, "load_series": 5, "daily_mart": 5, "weekly_mart": 2,
        "monthly_mart": 1, "yearly_mart": 1, "activity_diary": 2}
    assert all(r.key_tests_passed and r.exported for r in rows.values())
    assert read_published(spark, "body_entry_rejects", root).count() == 1
    shown = {dataset: rows for (_, dataset), rows in dashboards(next((tmp_path / "refresh" / "dashboards").iterdir())).items()}
    assert [d["calendar_date"][:10] for d in shown["daily"]] == [f"2026-01-0{i}" for i in range(1, 6)]
    assert [a["activity_id"] for a in shown["activities"]] == ["i1", "i0"]
    refresh.full_refresh(spark, second, as_of=as_of, root=root, carry_on=True)
    assert ids(read_published(spark, "activity_landed", root)) == {"i0", "i1", "i2"}


def test_reports_read_the_published_daily_mart(spark, tmp_path, warehouse):
    base = write_tables(spark, tmp_path / "t", "i1")
    with pytest.raises(LookupError, match="daily_mart"):
        jobs.weekday_activity_rate(spark, base, stored=True)
    jobs.daily_mart(spark, base, as_of=dt.date(2026, 1, 10))
    stored = jobs.weekday_activity_rate(spark, str(tmp_path / "missing"), stored=True)
    built = jobs.weekday_activity_rate(spark, base, as_of=dt.date(2026, 1, 10))
    assert sorted(stored.collect()) == sorted(built.collect())


def test_moved_dates_change_reports(spark, tmp_path):
    base = write_tables(spark, tmp_path / "t", "i1")

    def days(**dates):
        return jobs.null_profile(spark, base, **dates).where("dataset = 'daily_mart'").agg(F.max("rows")).first()[0]

    assert days() == (settings.AS_OF - dt.date(2026, 1, 1)).days + 1
    assert days(as_of=dt.date(2026, 1, 4)) == 4
    assert jobs.power_confound_check(spark, base).count() == 0
    january = dt.date(2026, 1, 1), dt.date(2026, 1, 31)
    assert jobs.segment_means(spark, base, pre=january).where("segment = 'pre'").count() == len(settings.SEGMENT_METRICS)
    assert jobs.activities_in_range(spark, base, "a", dt.date(2026, 1, 1)).count() == 1


def test_manifest_lists_every_file_and_what_changed(spark, tmp_path, warehouse):
    base = write_tables(spark, tmp_path / "t", "i1")
    b = activities(spark, [activity("i9", "b", dt.datetime(2026, 1, 2, 8), 10.0)])
    b.write.mode("append").parquet(f"{base}/activity_landed.parquet")  # an athlete of whom nothing was fetched
    rows = jobs.export_manifest(spark, base, as_of=dt.date(2026, 1, 5)).collect()
    run = next((tmp_path / "warehouse" / "dashboards").iterdir())
    assert {(r.athlete_id, r.dataset): r.row_count for r in rows} == {k: len(v) for k, v in dashboards(run).items()}
    assert len(rows) == 10 and all(r.changed == (r.athlete_id == "a") for r in rows)
    assert spark.read.parquet(f"{run}/manifest").count() == 10
