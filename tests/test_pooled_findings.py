"""Answers pooled over athletes."""

from __future__ import annotations

import math

import pytest

from loadlens.operators import analysis
from loadlens.plans import jobs


def test_hand_worked_example_and_left_out_athletes(spark):
    rows = [("form_efficiency", "a", 103, 0.2), ("form_efficiency", "b", 103, 0.2), ("form_efficiency", "c", 3, 0.9),
            ("form_efficiency", "d", 50, 1.0), ("form_efficiency", "e", 50, None), ("form_speed", "a", 4, 0.5), ("active_rain", "a", 9, -0.3)]
    got = {r.question: r for r in analysis.pooled_findings(
        spark.createDataFrame(rows, "question string, athlete_id string, n long, r double")).collect()}
    assert list(sorted(got)) == sorted(analysis.QUESTIONS)
    r = got["form_efficiency"]
    assert (r.athletes, r.negative, r.pooled_r, r.p) == (2, 0, pytest.approx(0.2), pytest.approx(0.00414, abs=5e-6))
    assert got["form_speed"][1:] == (0, 0, None, None)
    assert got["active_rain"][1:4] == (1, 1, pytest.approx(-0.3))


def test_pooled_answers_follow_from_the_reports_per_athlete(spark, sf001):
    got = {r.question: r for r in jobs.pooled_findings(spark, sf001).collect()}
    own = {"form_efficiency": [(r.n - 3, r.r) for r in jobs.form_vs_efficiency(spark, sf001).collect()],
           "form_speed": [(r.n - 4, r.r_partial) for r in jobs.form_vs_speed_partial(spark, sf001).collect()]}
    cells: dict = {}
    for r in jobs.rain_activity_crosstab(spark, sf001).collect():
        cells.setdefault(r.athlete_id, {})[r.rain_day, r.active] = r.days
    own["active_rain"] = []
    for c in cells.values():  # the phi coefficient of the two by two table
        a, b, d, e = c[True, True], c[True, False], c[False, True], c[False, False]
        product = (a + b) * (d + e) * (a + d) * (b + e)
        own["active_rain"].append((a + b + d + e - 3, (a * e - b * d) / math.sqrt(product) if product else None))
    for question, answers in own.items():
        used = [(w, r) for w, r in answers if r is not None and abs(r) <= 0.999999 and w >= 1]
        z, total = sum(w * math.atanh(r) for w, r in used), sum(w for w, _ in used)
        r = got[question]
        assert (r.athletes, r.negative) == (len(used), sum(x < -0.000001 for _, x in used))
        assert (r.pooled_r, r.p) == (pytest.approx(math.tanh(z / total)), pytest.approx(math.erfc(abs(z / math.sqrt(total)) / math.sqrt(2)), abs=1e-9))
