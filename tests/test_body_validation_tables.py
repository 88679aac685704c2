"""Body-entry validation against a plain-Python reading of the rules, over every entry of the tables."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from loadlens.operators import body
from loadlens.sources.tables import read_table

NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def number(text):
    if not NUMBER.match(text):
        return None
    ascii_text = "".join(str(unicodedata.decimal(c)) if c.isdigit() and not c.isascii() else c for c in text)
    try:
        return float(ascii_text)
    except ValueError:
        return None


def strip(text):
    return text.strip()


def scaled(v, places):
    return None if v is None else Decimal(repr(v)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def reference(entry):
    d, w, f, m = (strip(entry[k]) for k in ("date_text", "weight_text", "body_fat_text", "muscle_mass_text"))
    if d == "":
        day = entry["entered_at"].date()
    elif re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d):
        try:
            day = dt.date.fromisoformat(d)
        except ValueError:
            day = None
    else:
        day = None
    if day is None:
        return None, "bad_date", (None, None, None)
    weight = number(w)
    if weight is None or not 30 <= weight <= 300:
        return day, "bad_weight", (None, None, None)
    fat = None
    if f != "":
        fat = number(f)
        if fat is not None and fat < 1:
            fat = round(fat * 100, 1)
        if fat is None or not 1 <= fat <= 90:
            return day, "bad_body_fat", (None, None, None)
    muscle = None
    if m != "":
        muscle = number(m)
        if muscle is None or not 10 <= muscle <= 150:
            return day, "bad_muscle_mass", (None, None, None)
    return day, None, (scaled(weight, 2), scaled(fat, 1), scaled(muscle, 2))


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_validation_matches_plain_reading(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    entries = {r["entry_id"]: r for r in pq.read_table(f"{base}/body_entries.parquet").to_pylist()}
    got = {r.entry_id: r for r in body.validate_body_entries(read_table(spark, base, "body_entries")).collect()}
    assert got.keys() == entries.keys()
    for eid, entry in entries.items():
        day, reason, values = reference(entry)
        r = got[eid]
        assert (r.reason, r.accepted) == (reason, reason is None), (entry, r)
        assert r.log_date == day, (entry, r)
        assert (r.weight_kg, r.body_fat_pct, r.muscle_mass_kg) == values, (entry, r)
