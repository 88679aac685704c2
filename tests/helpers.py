"""Builders of small landed tables for hand-worked cases."""

from __future__ import annotations

import datetime as dt
import gzip
import json
from pathlib import Path

from loadlens import schemas


def activity(activity_id, athlete_id, start, load=None, ctl=None, atl=None, **kw):
    """One landed activity row as a dict; unspecified columns are NULL."""
    row = {n: None for n, _, _ in schemas.ACTIVITY_FIELDS}
    row.update(activity_id=activity_id, athlete_id=athlete_id, start_date_local=start,
               training_load=load, ctl=ctl, atl=atl)
    row.update(kw)
    row["raw_json"] = json.dumps({"id": activity_id})
    row["pulled_at"] = dt.datetime(2026, 1, 1)
    return row


def frame(spark, rows, schema):
    cols = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def activities(spark, rows):
    return frame(spark, rows, schemas.ACTIVITY_LANDED)


def targets(spark, rows=None):
    rows = rows or [
        ("exercise_calories", "day", 275, 330), ("exercise_calories", "week", 1925, 2310),
        ("exercise_calories", "month", 7700, 9240), ("exercise_minutes", "day", 30, 40),
        ("exercise_minutes", "week", 75, 150), ("exercise_minutes", "month", 300, 600),
    ]
    return spark.createDataFrame(rows, schemas.TARGETS)


def dashboards(run) -> dict[tuple[str, str], list[dict]]:
    """The dashboard arrays that a run wrote, by athlete and dataset."""
    found = {}
    for folder in (Path(run) / "files").glob("athlete_id=*/dataset=*"):
        text = "".join(gzip.decompress(f.read_bytes()).decode() for f in sorted(folder.glob("part-*")))
        found[folder.parent.name.partition("=")[2], folder.name.partition("=")[2]] = json.loads(text)
    return found
