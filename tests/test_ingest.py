"""Payload parsing, quarantine, upserts and body-entry validation."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from loadlens import schemas
from loadlens.operators import body, upsert
from tests.helpers import activities, activity, frame

FETCH = dt.datetime(2027, 1, 2, 10, 0)
NOW = dt.datetime(2027, 1, 6)


def payload_rows(spark, items):
    """items: (payload_id, athlete_id, status, body text, fetched_at)."""
    return spark.createDataFrame(
        [(pid, ath, dt.date(2026, 1, 1), dt.date(2027, 1, 6), fetched, status, text)
         for pid, ath, status, text, fetched in items], schemas.ACTIVITY_PAYLOADS)


def obj(aid, athlete="a1", name="Ride", load=10.0, start="2026-05-01T08:00:00", **extra):
    o = {"id": aid, "icu_athlete_id": athlete, "name": name, "type": "Ride", "icu_training_load": load,
         "start_date_local": start, "start_date": start + "Z", "moving_time": 3600}
    o.update(extra)
    return o


def landed(spark):
    return activities(spark, [activity("i1", "a1", dt.datetime(2026, 5, 1, 8), 10.0, name="Old"),
                              activity("i5", "a5", dt.datetime(2026, 5, 2, 8), 50.0)])


def test_upsert_keeps_first_owner_and_nulls_overwrite(spark):
    p = payload_rows(spark, [
        (1, "a1", 200, json.dumps([obj("i1", athlete="a2", name=None, load=20.0), obj("i7", athlete="a7")]), FETCH),
        (2, "a1", 200, json.dumps([obj("i7", athlete="a8", load=70.0)]), FETCH + dt.timedelta(hours=1))])
    out = {r.activity_id: r for r in upsert.ingest_activities(landed(spark), p, NOW).collect()}
    assert set(out) == {"i1", "i5", "i7"}
    assert out["i1"].athlete_id == "a1" and out["i1"].name is None and out["i1"].training_load == 20.0
    assert out["i1"].pulled_at == NOW and out["i5"].pulled_at == dt.datetime(2026, 1, 1)
    assert out["i7"].athlete_id == "a7" and out["i7"].training_load == 70.0


def test_upsert_is_idempotent(spark):
    p = payload_rows(spark, [(1, "a1", 200, json.dumps([obj("i1", load=20.0), obj("i9")]), FETCH)])
    once = upsert.ingest_activities(landed(spark), p, NOW)
    twice = upsert.ingest_activities(spark.createDataFrame(once.collect(), once.schema), p, NOW)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def entries(spark, rows):
    return spark.createDataFrame(
        [(i, "a1", dt.datetime(2026, 6, 1, 9, 0) + dt.timedelta(minutes=i), d, w, f, m) for i, (d, w, f, m) in enumerate(rows)],
        schemas.BODY_ENTRIES)


def test_body_fat_rules(spark):
    # Typed-in texts made up for the test.
    rows = [("", "70", "0.25", ""), ("", "70", "25", ""), ("", "70", "1", ""), ("", "70", "0.95", ""),
            ("", "70", "", ""), ("", "70", "abc", ""), ("", "70", "0.6865", ""), ("", "70", "0.8755", "")]
    out = sorted(body.validate_body_entries(entries(spark, rows)).collect(), key=lambda r: r.entry_id)
    # Rounded on the binary value of fraction * 100: 68.65000000000001 and 87.54999999999999.
    assert [r.body_fat_pct for r in out[6:]] == [Decimal("68.7"), Decimal("87.5")]
    out = out[:6]
    assert [r.body_fat_pct for r in out[:3]] == [Decimal("25.0"), Decimal("25.0"), Decimal("1.0")]
    assert [r.reason for r in out] == [None, None, None, "bad_body_fat", None, "bad_body_fat"]
    assert out[4].body_fat_pct is None and out[4].accepted


def test_body_entry_dates_and_weights(spark):
    rows = [(" 2026-05-03 ", " 80.456 ", "", "33.3"), ("2026-13-01", "80", "", ""), ("2026", "80", "", ""),
            ("", "80,5", "", ""), ("", "５９.３", "", ""), ("", "300", "", ""), ("", "300.01", "", ""),
            ("", "7e1", "", "9")]
    out = sorted(body.validate_body_entries(entries(spark, rows)).collect(), key=lambda r: r.entry_id)
    assert out[0].log_date == dt.date(2026, 5, 3) and out[0].weight_kg == Decimal("80.46")
    assert out[0].muscle_mass_kg == Decimal("33.30")
    assert [r.reason for r in out] == [None, "bad_date", "bad_date", "bad_weight", None, None, "bad_weight",
                                       "bad_muscle_mass"]
    assert out[4].weight_kg == Decimal("59.30") and out[4].log_date == dt.date(2026, 6, 1)


def test_body_upsert_replaces_whole_day(spark):
    stored = frame(spark, [dict(athlete_id="a1", log_date=dt.date(2026, 6, 1), weight_kg=Decimal("70.00"),
                                body_fat_pct=Decimal("20.0"), muscle_mass_kg=Decimal("30.00"),
                                logged_at=dt.datetime(2026, 6, 1, 7))], schemas.BODY_LOG)
    v = body.validate_body_entries(entries(spark, [("", "71", "", ""), ("", "72", "", ""), ("", "abc", "", "")]))
    out = upsert.upsert_body_log(stored, v.where(F.col("accepted"))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.weight_kg, r.body_fat_pct, r.muscle_mass_kg) == (Decimal("72.00"), None, None)
    assert r.logged_at == dt.datetime(2026, 6, 1, 9, 1)
