"""Weekly runs that build on each other: bucketed upserts, the log, stops half-way and restated form."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from loadlens.plans import history, jobs
from loadlens.sources.buckets import BucketedTable


def test_a_small_batch_rewrites_only_its_buckets(spark):
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="buckets-"), ["id"], buckets=16)
    rows = spark.range(1000).selectExpr("id", "'old' as v")
    table.create(rows, "1")
    batch = spark.createDataFrame([(7, "new"), (5000, "new")], "id long, v string")
    touched = table.merge(batch, lambda old, new: old.join(new, "id", "left_anti").unionByName(new), "2")
    before, after = (table.manifest(v)["files"] for v in ("1", "2"))
    assert 1 <= len(touched) <= 2 and {int(b) for b in after if after[b] != before.get(b)} == set(touched)
    assert {r.id for r in table.read().where("v = 'new'").collect()} == {7, 5000} and table.read().count() == 1001
    assert table.read("1").where("v = 'old'").count() == 1000


def test_many_small_batches_write_only_what_they_change(spark, tmp_path):
    """Each version is the table after its merge, though none but the last rewrites the rows that no batch has."""
    table = BucketedTable(spark, str(tmp_path), ["id"], buckets=4)
    table.create(spark.range(1000).selectExpr("id", "'0' AS v"), "0")
    want = {i: "0" for i in range(1000)}
    versions, written = {"0": dict(want)}, {}
    for run, ids in enumerate([range(0, 40), range(20, 60), range(990, 1040), range(0, 600), range(5, 10)], 1):
        batch = spark.createDataFrame([(i, str(run)) for i in ids], "id long, v string")
        table.merge(batch, lambda old, new: old.join(new, "id", "left_anti").unionByName(new), str(run))
        want |= {i: str(run) for i in ids}
        versions[str(run)] = dict(want)
        written[run] = spark.read.parquet(f"{tmp_path}/data/{run}").count()
    for version, rows in versions.items():
        got = [(r.id, r.v) for r in table.read(version).collect()]
        assert len(got) == len(rows) and dict(got) == rows
    assert [written[run] for run in (1, 2, 3)] == [40, 60, 110] and written[5] == 1040


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_runs_add_up_and_go_on_after_a_stop(spark, base, monkeypatch):
    root, after = tempfile.mkdtemp(prefix="runs-"), history.Chain.after
    calls = []

    def stops(self, week):  # the third run ends after its table is published, before its log is written
        calls.append(week)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return after(self, week)

    monkeypatch.setattr(history.Chain, "after", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        history.refresh_run_history(spark, base, root=root)
    monkeypatch.undo()
    got = sorted(history.refresh_run_history(spark, base, root=root).collect())
    assert got == sorted(history.refresh_run_history(spark, base, root=root).collect())  # nothing is done twice
    assert got == sorted(history.refresh_run_history(spark, base, root=tempfile.mkdtemp(prefix="runs-")).collect())

    activities, weather = history.chains(spark, base, root=root)
    for chain, single in ((activities, jobs.ingest_activities(spark, base, write=False)),
                          (weather, jobs.ingest_weather(spark, base, write=False))):
        rows = chain.landed.count()
        for r in (r for r in got if r.source == chain.source):
            rows += r.inserted
            assert r.table_rows == rows and r.week_start.weekday() == 0
        last = chain.after(chain.weeks()[-1])
        a, b = (d.drop("pulled_at").selectExpr("to_json(struct(*)) as row") for d in (last, single))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_restated_form(spark, base):
    got = history.form_restatements(spark, base, root=tempfile.mkdtemp(prefix="runs-")).collect()
    last = max(r.week_start for r in got)
    assert not any(r.restated for r in got if r.week_start == last) and any(r.restated for r in got)
    assert all(r.report_date == min(r.week_start + dt.timedelta(days=6), dt.date(2027, 1, 6)) for r in got)
    assert len({(r.week_start, r.athlete_id) for r in got}) == len(got)
    for r in got:
        same = all(abs(a - b) <= 1e-6 if None not in (a, b) else a is b for a, b in (
            (r.reported_ctl, r.final_ctl), (r.reported_atl, r.final_atl), (r.reported_tsb, r.final_tsb)))
        assert r.restated != same
