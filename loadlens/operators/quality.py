"""Data-quality checks: mart keys, raw-table constraints, source freshness, provider reconciliation,
out-of-range activities and ingest reject counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens import settings
from loadlens.functions.columns import zero_as_null
from loadlens.operators.staging import counted_activities, stage_activities

KEY_TEST_COLUMNS = ["mart", "test", "key_column", "key_value", "rows"]


def key_violations(df: DataFrame, mart: str, keys: Sequence[str]) -> DataFrame:
    """'not_null' rows per NULL key column and 'unique' rows per repeated non-null key value.

    Rows are counted per key value once; both tests are read off the few counts that violate one.
    """
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    no_value = F.lit(None).cast("string")

    def found(when, test, column, value):
        return F.when(when, F.struct(F.lit(test).alias("test"), F.lit(column).alias("key_column"), value.alias("key_value")))

    tests = [found(F.col(k).isNull(), "not_null", k, no_value) for k in keys]
    tests.append(found(complete & (F.col("count") > 1), "unique", "|".join(keys),
                       F.concat_ws("|", *[F.col(k).cast("string") for k in keys])))
    counts = df.groupBy(*keys).count().where(~complete | (F.col("count") > 1))
    return (counts.select("count", F.explode(F.array_compact(F.array(*tests))).alias("v"))
            .groupBy("v.test", "v.key_column", "v.key_value").agg(F.sum("count").alias("rows"))
            .select(F.lit(mart).alias("mart"), "test", "key_column", "key_value", "rows"))


def refuse_bad_keys(keys: Sequence[str]) -> Callable[[DataFrame], None]:
    """A publication check: raises when one of ``keys`` is NULL or their combination is repeated."""
    def check(df: DataFrame) -> None:
        if not key_violations(df, "table", keys).isEmpty():
            raise ValueError(f"refusing to publish: key {list(keys)} is NULL or repeated")
    return check


MART_KEYS = {
    "load_series": ["athlete_id", "calendar_date"],
    "daily_mart": ["athlete_id", "calendar_date"],
    "weekly_mart": ["athlete_id", "week_start"],
    "monthly_mart": ["athlete_id", "month"],
    "yearly_mart": ["athlete_id", "year"],
    "activity_diary": ["activity_id"],
}


def mart_key_tests(marts: dict[str, DataFrame]) -> DataFrame:
    """Key tests of every mart given; empty when all pass."""
    out = None
    for name, df in marts.items():
        v = key_violations(df, name, MART_KEYS[name])
        out = v if out is None else out.unionByName(v)
    return out


def raw_constraint_violations(activities: DataFrame, weather: DataFrame, body_log: DataFrame) -> DataFrame:
    """Violations of declared keys, required columns and decimal ranges in the landed tables."""
    parts = []

    def table(df, name, keys, required, ranges=()):
        """One pass: violations are counted per key value, then summed over all of them."""
        n = F.col("n")
        rules = [("key_null", k, F.when(F.col(k).isNull(), n)) for k in keys]
        rules.append(("key_repeat", "|".join(keys), F.when(n > 1, n)))
        row_checks = [("required", c, F.col(c).isNull()) for c in required]
        row_checks += [("range", c, ~F.col(c).between(lo, hi)) for c, lo, hi in ranges]
        counted = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), *[F.count_if(bad).alias(f"c{i}") for i, (_, _, bad) in enumerate(row_checks)])
        rules += [(rule, column, F.col(f"c{i}")) for i, (rule, column, _) in enumerate(row_checks)]
        total = counted.agg(F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.sum(v).alias("violations"))
            for rule, column, v in rules]).alias("found"))
        return total.select(F.lit(name).alias("table_name"), F.inline("found")).where(F.col("violations") > 0)

    parts.append(table(activities, "activity_landed", ["activity_id"], ["raw_json", "pulled_at"]))
    parts.append(table(weather, "weather_landed", ["location_id", "weather_date"], ["raw_json", "pulled_at"]))
    parts.append(table(body_log, "body_log", ["athlete_id", "log_date"], ["weight_kg", "logged_at"],
                       [("weight_kg", 30, 300), ("body_fat_pct", 1, 90), ("muscle_mass_kg", 10, 150)]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_freshness(activities: DataFrame, weather: DataFrame, body_log: DataFrame,
                     now: dt.datetime = settings.NOW) -> DataFrame:
    """Age in hours of each source's newest load at ``now`` (UTC)."""
    now_c = F.lit(now).cast("timestamp")

    def one(df, source, col, local=False):
        newest = df.agg(F.max(col).alias("newest_load"))
        if local:  # a wall-clock time read as UTC, independent of the session time zone
            c = F.col("newest_load")
            newest = newest.select(F.make_timestamp_ltz(
                F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.extract(F.lit("SECOND"), c),
                F.lit("UTC")).alias("newest_load"))
        return newest.select(F.lit(source).alias("source"), "newest_load",
                             ((F.unix_micros(now_c) - F.unix_micros("newest_load")) / 3.6e9).alias("age_hours"))

    return one(activities, "activities", "pulled_at").unionByName(one(weather, "weather", "pulled_at")).unionByName(
        one(body_log, "body_log", "logged_at", local=True))


def out_of_range_activities(activities: DataFrame, oldest: dt.date = settings.OLDEST,
                            as_of: dt.date = settings.AS_OF) -> DataFrame:
    """Landed activities with no start, a local date before ``oldest`` or after ``as_of``."""
    d = F.to_date("start_date_local")
    reason = (F.when(F.col("start_date_local").isNull(), F.lit("no_start"))
              .when(d < F.lit(oldest), F.lit("too_old"))
              .when(d > F.lit(as_of), F.lit("future")))
    return activities.select("activity_id", "athlete_id", "start_date_local", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def reconcile_provider_load(activities: DataFrame, series: DataFrame, oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Computed CTL/ATL against the provider's values on the day's last activity, split by single and multi days."""
    counted = counted_activities(stage_activities(activities), oldest)
    days = counted.groupBy("athlete_id", F.col("activity_date").alias("calendar_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("start_date_local", "activity_id", "ctl_intervals", "atl_intervals")).alias("last"))
    j = series.join(days, ["athlete_id", "calendar_date"])
    j = j.where(F.col("ctl").isNotNull() & F.col("atl").isNotNull()
                & F.col("last.ctl_intervals").isNotNull() & F.col("last.atl_intervals").isNotNull())
    dc = F.abs(F.col("ctl") - F.col("last.ctl_intervals"))
    da = F.abs(F.col("atl") - F.col("last.atl_intervals"))
    kind = F.when(F.col("n") > 1, F.lit("multi")).otherwise(F.lit("single"))
    return j.groupBy("athlete_id", kind.alias("day_kind")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(dc).alias("mean_abs_ctl_diff"), F.max(dc).alias("max_abs_ctl_diff"),
        F.avg(da).alias("mean_abs_atl_diff"), F.max(da).alias("max_abs_atl_diff"))


def ingest_reject_summary(activity_rejects: DataFrame, weather_rejects: DataFrame, body_validated: DataFrame) -> DataFrame:
    """Reject counts by source and reason."""
    a = activity_rejects.groupBy("reason").count().select(F.lit("activities").alias("source"), "reason", "count")
    w = weather_rejects.groupBy("reason").count().select(F.lit("weather").alias("source"), "reason", "count")
    b = body_validated.where(~F.col("accepted")).groupBy("reason").count().select(
        F.lit("body_entries").alias("source"), "reason", "count")
    return a.unionByName(w).unionByName(b).select("source", "reason", F.col("count").cast("long").alias("rejects"))


def weather_request_windows(activities: DataFrame, athletes: DataFrame, as_of: dt.date = settings.AS_OF,
                            oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Per weather location: from its athletes' first counted activity date to ``as_of``.

    Activities are reduced to each athlete's first date before meeting the
    athlete table, so a location shared by many athletes never gathers their
    activity rows.
    """
    counted = counted_activities(stage_activities(activities), oldest)
    first = counted.groupBy("athlete_id").agg(F.min("activity_date").alias("first_date"))
    homes = athletes.where(F.col("location_id").isNotNull()).select("athlete_id", "location_id")
    per_loc = first.join(homes, "athlete_id").groupBy("location_id").agg(F.min("first_date").alias("first_date"))
    last = F.lit(as_of)
    return per_loc.select(
        "location_id", "first_date", last.alias("last_date"),
        F.greatest(F.datediff(last, "first_date") + 1, F.lit(0)).cast("int").alias("days"))


def missing_weather_days(activities: DataFrame, athletes: DataFrame, weather: DataFrame,
                         as_of: dt.date = settings.AS_OF, oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Dates inside each location's request window with no landed weather row."""
    w = weather_request_windows(activities, athletes, as_of, oldest).where(F.col("days") > 0)
    days = w.select("location_id", F.explode(F.sequence("first_date", "last_date")).alias("weather_date"))
    return days.join(weather.select("location_id", "weather_date"), ["location_id", "weather_date"], "left_anti")


def _joined_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Chains of overlapping spans within ``keys``, each as one span with its totals; touching ends do not overlap."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached > F.col("start"), 0).otherwise(1)
    chain = F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return spans.withColumn("opens", opens).withColumn("chain", chain).groupBy(*keys, "chain").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("activities").alias("activities"),
        F.sum("secs").alias("secs"), F.sum("load").alias("load"),
        F.array_distinct(F.flatten(F.collect_list("sources"))).alias("sources")).drop("chain")


def overlapping_recordings(activities: DataFrame) -> DataFrame:
    """Groups of one athlete's activities that were recorded at the same time, so that their load counts twice.

    Activities without an athlete, a UTC start or a positive elapsed time are ignored.  Chains are first formed within
    each UTC start date, then joined across dates: a shared account with very many activities is spread over its
    dates, and each date leaves only spans that do not overlap.
    """
    spans = activities.where("athlete_id is not null and start_date_utc is not null and elapsed_time_secs > 0").select(
        "athlete_id", F.floor(F.unix_micros("start_date_utc") / 86_400_000_000).alias("day"),
        F.col("start_date_utc").alias("start"),
        F.timestamp_add("SECOND", "elapsed_time_secs", "start_date_utc").alias("end"), F.lit(1).alias("activities"),
        F.col("elapsed_time_secs").cast("long").alias("secs"), zero_as_null("training_load").alias("load"),
        F.array_compact(F.array("source")).alias("sources"))
    chains = _joined_spans(_joined_spans(spans, ["athlete_id", "day"]), ["athlete_id"])
    return chains.where("activities > 1").select(
        "athlete_id", F.col("start").alias("group_start"), F.col("end").alias("group_end"), "activities",
        F.col("secs").alias("recorded_secs"), ((F.unix_micros("end") - F.unix_micros("start")) / 1e6).alias("covered_secs"),
        F.size("sources").cast("long").alias("sources"), F.col("load").alias("total_training_load"))
