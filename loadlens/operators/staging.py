"""Staging projections of the landed tables and the activity diary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens import settings
from loadlens.functions.columns import weekday_name, zero_as_null

STAGED_ACTIVITY_COLUMNS = [
    "activity_id", "athlete_id", "activity_name", "activity_type", "source", "trainer",
    "start_date_local", "start_date_utc", "moving_time_min", "elapsed_time_min", "training_load",
    "ctl_intervals", "atl_intervals", "trimp", "avg_heartrate", "max_heartrate", "efficiency_factor",
    "decoupling", "intensity", "avg_watts", "weighted_avg_watts", "ftp_at_activity", "distance_km",
    "elevation_gain_m", "avg_speed_kph", "avg_cadence", "calories", "avg_temp_c", "min_temp_c",
    "max_temp_c", "pulled_at",
]

DIARY_COLUMNS = [
    "activity_id", "athlete_id", "activity_name", "activity_type", "trainer", "start_date_local",
    "activity_date", "day_of_week", "moving_time_min", "elapsed_time_min", "distance_km",
    "elevation_gain_m", "avg_speed_kph", "avg_cadence", "avg_heartrate", "max_heartrate", "avg_watts",
    "weighted_avg_watts", "ftp_at_activity", "intensity", "efficiency_factor", "decoupling", "trimp",
    "training_load", "ctl_intervals", "atl_intervals", "calories", "avg_temp_c", "min_temp_c",
    "max_temp_c",
]


def stage_activities(raw: DataFrame) -> DataFrame:
    """Landed activities in analysis units.

    Seconds become minutes, metres kilometres and m/s km/h.  Exactly five
    provider fields read 0 as "not measured": load, weighted power, speed,
    cadence and calories.  Zero distance and zero heart rate stay 0.
    """
    return raw.select(
        "activity_id",
        "athlete_id",
        F.col("name").alias("activity_name"),
        "activity_type",
        "source",
        "trainer",
        "start_date_local",
        "start_date_utc",
        (F.col("moving_time_secs") / 60.0).alias("moving_time_min"),
        (F.col("elapsed_time_secs") / 60.0).alias("elapsed_time_min"),
        zero_as_null("training_load").alias("training_load"),
        F.col("ctl").alias("ctl_intervals"),
        F.col("atl").alias("atl_intervals"),
        "trimp",
        "avg_heartrate",
        "max_heartrate",
        "efficiency_factor",
        "decoupling",
        "intensity",
        "avg_watts",
        zero_as_null("weighted_avg_watts").alias("weighted_avg_watts"),
        "ftp_at_activity",
        (F.col("distance_m") / 1000.0).alias("distance_km"),
        "elevation_gain_m",
        (zero_as_null("avg_speed_mps") * 3.6).alias("avg_speed_kph"),
        zero_as_null("avg_cadence").alias("avg_cadence"),
        zero_as_null("calories").alias("calories"),
        "avg_temp_c",
        "min_temp_c",
        "max_temp_c",
        "pulled_at",
    )


def activity_diary(raw: DataFrame, ordered: bool = True) -> DataFrame:
    """One browsable row per landed activity with its local date and weekday name.

    The newest-first order is a global sort, applied only when the diary is
    delivered (``ordered=True``); operators that consume the diary use the
    unordered form so no sort is planned for them.
    """
    staged = stage_activities(raw)
    diary = staged.withColumn("activity_date", F.to_date("start_date_local")).withColumn(
        "day_of_week", weekday_name("start_date_local")
    ).select(*DIARY_COLUMNS)
    if ordered:
        diary = diary.orderBy(F.col("start_date_local").desc_nulls_first(), F.col("activity_id"))
    return diary


def stage_weather(weather: DataFrame, athletes: DataFrame) -> DataFrame:
    """Weather days of each athlete's home location, payload column dropped."""
    homes = athletes.where(F.col("location_id").isNotNull()).select("athlete_id", "location_id")
    return homes.join(weather.drop("raw_json"), "location_id").select(
        "athlete_id", "location_id", "weather_date", "latitude", "longitude", "temp_max_c",
        "temp_min_c", "precipitation_mm", "wind_speed_max_kmh", "pulled_at",
    )


def stage_body_log(body_log: DataFrame) -> DataFrame:
    """The body log's five analysis columns; nothing filtered."""
    return body_log.select("athlete_id", "log_date", "weight_kg", "body_fat_pct", "muscle_mass_kg")


def counted_activities(staged: DataFrame, oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Staged activities that enter daily series: an owner, a start, a local date on or after ``oldest``.

    Adds ``activity_date``.  The ``oldest`` filter is on the raw timestamp so
    it reaches the Parquet scan as a pushed filter.
    """
    return (
        staged.where(
            F.col("athlete_id").isNotNull()
            & F.col("start_date_local").isNotNull()
            & (F.col("start_date_local") >= F.lit(oldest).cast("timestamp_ntz"))
        )
        .withColumn("activity_date", F.to_date("start_date_local"))
    )


def filter_types(df: DataFrame, types, column: str = "activity_type") -> DataFrame:
    """Rows whose type is one of ``types`` (exact case)."""
    return df.where(F.col(column).isin(list(types)))
