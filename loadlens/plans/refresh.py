"""One scheduled refresh: ingest, rebuild, test, export.

Steps, each reading what the previous one wrote (so lineage never spans the
whole run and a failed step leaves earlier published tables intact):

1. upsert fetched activity payloads and weather fetches into new versions of
   the landed tables, writing their rejects;
2. validate typed-in body entries and upsert the accepted ones into a new
   version of the body log, writing the rejects;
3. rebuild the load series and the daily mart from the new versions, and the
   weekly, monthly and yearly marts from the written daily mart;
4. run the mart key tests;
5. export the dashboards only when every key test passed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens import settings
from loadlens.operators import body, export, marts, quality, series, staging, upsert
from loadlens.sources import payloads as parsing
from loadlens.sources.sinks import VersionedTable, keep, write_table
from loadlens.sources.tables import Tables


def full_refresh(spark: SparkSession, base: str, now: dt.datetime = settings.NOW, as_of: dt.date = settings.AS_OF,
                 oldest: dt.date = settings.OLDEST, root: str | None = None, carry_on: bool = False) -> DataFrame:
    """Run every step and return one row per published table with its row count and status.

    With ``carry_on``, fetches are merged into the tables that the last run published, where there are any.
    """
    root = root or f"{settings.warehouse_root(spark)}/refresh"
    t = Tables(spark, base)
    run = settings.run_id()

    def landed(name):
        before = VersionedTable(spark, f"{root}/{name}").read() if carry_on else None
        return getattr(t, name) if before is None else before

    def publish(df, name, keys=None):
        return write_table(spark, df, name, root=root, version=run, check=quality.refuse_bad_keys(keys) if keys else None)

    # Payload bodies are parsed once; rejects and records are filters of the kept classification.
    classified = keep(parsing.classify_activity_payloads(t.activity_payloads), "classified")
    publish(parsing.rejects_of(classified), "activity_rejects")
    batch = keep(upsert.reduce_activity_records(parsing.records_of(classified, oldest, as_of)), "activity_batch")
    acts = publish(upsert.apply_activity_batch(landed("activity_landed"), batch, now), "activity_landed", ["activity_id"])
    publish(parsing.quarantine_weather_payloads(t.weather_payloads), "weather_rejects")
    weather = publish(upsert.ingest_weather(landed("weather_landed"), t.weather_payloads, now), "weather_landed",
                      ["location_id", "weather_date"])
    validated = body.validate_body_entries(t.body_entries)
    publish(validated.where(~F.col("accepted")), "body_entry_rejects")
    body_log = publish(upsert.upsert_body_log(landed("body_log"), validated.where(F.col("accepted"))), "body_log",
                       ["athlete_id", "log_date"])

    built = {
        "load_series": publish(series.load_series(acts, as_of, oldest), "load_series"),
        "daily_mart": publish(marts.daily_mart(acts, weather, t.athletes, body_log, t.targets, as_of, oldest),
                              "daily_mart"),
    }
    daily = built["daily_mart"]
    built["weekly_mart"] = publish(marts.weekly_mart(daily, t.targets), "weekly_mart")
    built["monthly_mart"] = publish(marts.monthly_mart(daily, t.targets), "monthly_mart")
    built["yearly_mart"] = publish(marts.yearly_mart(daily, acts, oldest), "yearly_mart")
    built["activity_diary"] = staging.activity_diary(acts, ordered=False)

    tests = publish(quality.mart_key_tests(built), "mart_key_tests")
    passed = tests.limit(1).count() == 0
    if passed:
        export.write_dashboard_files({
            "daily": daily, "weekly": built["weekly_mart"], "monthly": built["monthly_mart"],
            "yearly": built["yearly_mart"], "activities": built["activity_diary"]}, f"{root}/dashboards/{run}/files")

    summary = None
    for name, df in {"activity_landed": acts, "weather_landed": weather, "body_log": body_log, **built}.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary.withColumn("run_id", F.lit(run)).withColumn("key_tests_passed", F.lit(passed)).withColumn(
        "exported", F.lit(passed))
