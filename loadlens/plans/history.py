"""Weekly ingest runs that build on each other, with a log of what each changed.

A chain of runs catches up on all fetches, one Monday-based UTC week at a time.  Each run merges its week's fetches into the
bucketed tables that the run before it left and publishes a new version of them, its rejects and its line of the log.
Versions are named after their week, so a chain that was stopped goes on behind its last whole run, and a reader can
go back to the table as it was after any week.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens import settings
from loadlens.operators import series, upsert
from loadlens.sources import payloads as parsing
from loadlens.sources.buckets import BucketedTable
from loadlens.sources.sinks import VersionedTable, keep, list_names
from loadlens.sources.tables import Tables

FIRST = "0000-start"  # version of the landed table before any run
LOG = "week_start date, source string, fetches long, rejected long, inserted long, updated long, table_rows long"
FORM = ("ctl", "atl", "tsb")


def week_start(fetched_at: Column | str) -> Column:
    """Monday of the UTC week of a timestamp, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(fetched_at) / 86400).cast("int"))
    return F.date_sub(day, F.weekday(day))


@dataclass
class Chain:
    """The runs over one source: its table, and how a week's fetches become rejects and a reduced batch."""

    spark: SparkSession
    source: str
    root: str
    keys: list[str]
    landed: DataFrame
    fetches: DataFrame
    now: dt.datetime

    def __post_init__(self):
        self.table = BucketedTable(self.spark, f"{self.root}/{self.source}", self.keys)
        self.log = VersionedTable(self.spark, f"{self.root}/{self.source}_log")

    def weeks(self) -> list[dt.date]:
        """Weeks with fetches; a few dozen a year."""
        return sorted(r[0] for r in self.fetches.select(week_start("fetched_at")).distinct().collect())

    def run(self, week: dt.date) -> None:
        """Merge one week's fetches, unless a run before this one did."""
        version = str(week)
        if version in self._done():
            return
        fetches = self.fetches.where(week_start("fetched_at") == F.lit(week))
        if self.source == "activities":
            classified = keep(parsing.classify_activity_payloads(fetches), "classified")  # bodies are parsed once
            rejects = parsing.rejects_of(classified)
            batch, apply = upsert.reduce_activity_records(parsing.records_of(classified)), upsert.apply_activity_batch
        else:
            rejects = parsing.quarantine_weather_payloads(fetches)
            batch, apply = upsert.reduce_weather_days(parsing.explode_weather_payloads(fetches)), upsert.apply_weather_batch
        batch = keep(batch, f"{self.source}_batch")
        attempt = f"{version}-{settings.run_id()}"
        quarantine = VersionedTable(self.spark, f"{self.root}/{self.source}_rejects")
        quarantine.write(rejects, attempt)
        quarantine.publish(attempt)
        before = [v for v in self.table.versions() if v < version][-1]
        stored = self.table.read(before)
        inserted = batch.join(stored.select(*self.keys), self.keys, "left_anti").count()
        if not any(v.startswith(version) for v in self.table.versions()):
            self.table.merge(batch, lambda rows, new: apply(rows, new, self.now), attempt)
        line = (week, self.source, fetches.count(), rejects.count(), inserted, batch.count() - inserted, self.after(week).count())
        self.log.write(self.spark.createDataFrame([line], LOG), attempt)
        self.log.publish(attempt)

    def after(self, week: dt.date) -> DataFrame:
        """The table as the run of ``week`` left it."""
        return self.table.read([v for v in self.table.versions() if v.startswith(str(week))][-1])

    def catch_up(self) -> list[dt.date]:
        """Do all runs that are still missing; gives the weeks of the whole chain."""
        if FIRST not in self.table.versions():
            self.table.create(self.landed, FIRST)
        weeks = self.weeks()
        for week in weeks:
            self.run(week)
        return weeks

    def lines(self) -> list[DataFrame]:
        """The log of every run."""
        return [self.spark.read.schema(LOG).parquet(f"{self.log.root}/v={v}") for v in self._done().values()]

    def _done(self) -> dict[str, str]:
        return {n[:10]: n for n in sorted(list_names(self.spark, f"{self.log.root}/_published")) if not n.startswith(".")}


def chains(spark: SparkSession, base: str, now: dt.datetime = settings.NOW, root: str | None = None) -> tuple[Chain, Chain]:
    """The activity and the weather chain over the tables in ``base``; their tables lie in ``root``."""
    t = Tables(spark, base)
    name = hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:16]
    root = root or f"{settings.warehouse_root(spark)}/weekly_runs/{name}"
    return (Chain(spark, "activities", root, ["activity_id"], t.activity_landed, t.activity_payloads, now),
            Chain(spark, "weather", root, upsert.WEATHER_KEYS, t.weather_landed, t.weather_payloads, now))


def refresh_run_history(spark: SparkSession, base: str, now: dt.datetime = settings.NOW, root: str | None = None) -> DataFrame:
    """Catch up on all fetches in weekly runs and log what each changed."""
    both = chains(spark, base, now, root)
    for chain in both:
        chain.catch_up()
    lines = [line for chain in both for line in chain.lines()]
    return reduce(DataFrame.unionByName, lines, spark.createDataFrame([], LOG))


def form_restatements(spark: SparkSession, base: str, as_of: dt.date = settings.AS_OF, now: dt.datetime = settings.NOW,
                      root: str | None = None) -> DataFrame:
    """The form that each weekly run reported for its own date, beside what later fetches made of that date."""
    activities, _ = chains(spark, base, now, root)
    weeks = activities.catch_up()
    days = {week: min(week + dt.timedelta(days=6), as_of) for week in weeks}
    empty = spark.createDataFrame([], "week_start date, athlete_id string, report_date date, reported_ctl double, "
                                      "reported_atl double, reported_tsb double")
    reported = [
        series.load_series(activities.after(week), as_of=day).where(F.col("calendar_date") == F.lit(day)).select(
            F.lit(week).alias("week_start"), "athlete_id", F.col("calendar_date").alias("report_date"),
            *[F.col(c).alias(f"reported_{c}") for c in FORM]).checkpoint()
        for week, day in days.items()]
    rows = reduce(DataFrame.unionByName, reported, empty)
    if weeks:
        last = series.load_series(activities.after(weeks[-1]), as_of=days[weeks[-1]]).where(
            F.col("calendar_date").isin(list(days.values())))
    else:
        last = spark.createDataFrame([], "athlete_id string, calendar_date date, ctl double, atl double, tsb double")
    last = last.select("athlete_id", F.col("calendar_date").alias("report_date"), *[F.col(c).alias(f"final_{c}") for c in FORM])
    moved = [F.coalesce(F.abs(F.col(f"reported_{c}") - F.col(f"final_{c}")) > 0.000001,
                        F.col(f"reported_{c}").isNull() != F.col(f"final_{c}").isNull()) for c in FORM]
    return rows.join(last, ["athlete_id", "report_date"], "left").select(
        *rows.columns, *[f"final_{c}" for c in FORM], reduce(Column.__or__, moved).alias("restated"))
