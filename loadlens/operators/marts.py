"""Reporting marts: daily, weekly, monthly and yearly, against target bands.

Rounding follows the reports' rule, half away from zero on the exact value:
doubles are summed and averaged as decimals, and ratios of counts are rounded
with integer arithmetic (see :mod:`loadlens.functions.columns`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens import settings
from loadlens.functions.columns import exact, ratio_half_up, round_exact, target_status
from loadlens.operators.series import daily_frame
from loadlens.operators.staging import counted_activities, stage_activities
from loadlens.sources.targets import target_bands

DAILY_COLUMNS = [
    "athlete_id", "calendar_date", "daily_training_load", "ctl", "atl", "tsb", "activity_count",
    "is_active_day", "total_calories", "total_distance_km", "total_moving_time_min",
    "avg_heartrate_weighted", "location_temp_max_c", "location_temp_min_c", "precipitation_mm",
    "wind_speed_max_kmh", "garmin_avg_temp_c", "garmin_min_temp_c", "garmin_max_temp_c",
    "outdoor_activity_count", "exercise_calorie_target_min", "exercise_calorie_target_max",
    "exercise_calorie_target_status", "weight_kg", "body_fat_pct", "muscle_mass_kg",
    "exercise_minutes_target_min", "exercise_minutes_target_max", "exercise_minutes_target_status",
]

WEATHER = ["location_temp_max_c", "location_temp_min_c", "precipitation_mm", "wind_speed_max_kmh"]
RESIDENTS = 1000  # athletes served by one copy of a location's weather

PERIOD_BODY = [
    "active_days", "active_day_rate", "total_distance_km", "active_days_missing_distance",
    "total_calories", "total_moving_time_hours", "avg_heartrate_weighted", "avg_ctl", "avg_atl",
    "avg_tsb", "avg_weight_kg", "avg_body_fat_pct", "avg_muscle_mass_kg", "avg_location_temp_max_c",
    "avg_location_temp_min_c", "total_precipitation_mm", "exercise_calorie_target_min",
    "exercise_calorie_target_max", "exercise_calorie_target_status", "exercise_minutes_target_min",
    "exercise_minutes_target_max", "exercise_minutes_target_status",
]

YEARLY_COLUMNS = [
    "athlete_id", "year", "year_start", "days_tracked", "first_tracked_date", "last_tracked_date",
    "active_days", "active_day_rate", "total_distance_km", "total_calories", "total_moving_time_hours",
    "avg_ctl", "peak_ctl", "start_weight_kg", "end_weight_kg", "start_body_fat_pct", "end_body_fat_pct",
    "start_muscle_mass_kg", "end_muscle_mass_kg", "total_activities", "distinct_activity_types",
    "total_elevation_gain_m", "longest_activity_hours", "longest_distance_km", "total_training_load",
]


def _band_columns(bands, metric: str, prefix: str):
    lo, hi = bands[metric]
    return F.lit(lo).cast("int").alias(f"{prefix}_min"), F.lit(hi).cast("int").alias(f"{prefix}_max")


def attach_weather(frame: DataFrame, weather: DataFrame, athletes: DataFrame,
                   broadcast_days: int = settings.BROADCAST_WEATHER_DAYS) -> DataFrame:
    """Left-join each athlete-day to its home location's weather of that date.

    The wide athlete-days stay where the series windows left them, partitioned by athlete.  Up to ``broadcast_days``
    rows of weather are broadcast.  More are gathered into one calendar per location, which is shuffled to the athletes
    who live there; each of their days then looks up its own place in the calendar.
    """
    w = weather.select(
        "location_id",
        F.col("weather_date").alias("calendar_date"),
        F.col("temp_max_c").alias("location_temp_max_c"),
        F.col("temp_min_c").alias("location_temp_min_c"),
        "precipitation_mm",
        "wind_speed_max_kmh",
    )
    if weather.count() <= broadcast_days:
        return frame.join(F.broadcast(w), ["location_id", "calendar_date"], "left")
    calendars = _calendars_by_athlete(w, athletes)
    calendar = F.try_element_at("calendars", F.col("location_id"))
    day = F.get(calendar.days, F.datediff("calendar_date", calendar.first))
    return (frame.join(calendars, "athlete_id", "left").select(*frame.columns, F.explode_outer(day).alias("_weather"))
            .select("*", *[F.col(f"_weather.{c}").alias(c) for c in WEATHER]).drop("_weather"))


def _calendars_by_athlete(weather: DataFrame, athletes: DataFrame) -> DataFrame:
    """``(athlete_id, calendars)``: by home location, its first date and the measures of every day from then on.

    A day has one element for each of its rows of weather, and is NULL without any.  A calendar grows with the years that
    it covers only.  It is copied once per ``RESIDENTS`` athletes of its location, so that no task serves a large city alone.
    """
    homes = athletes.select("athlete_id", "location_id").dropna().distinct()
    copies = homes.groupBy("location_id").agg(F.ceil(F.count("*") / RESIDENTS).alias("copies"))
    by_date = Window.partitionBy("location_id").orderBy("calendar_date")
    missing = F.coalesce(F.datediff(F.lead("calendar_date").over(by_date), "calendar_date") - 1, F.lit(0))
    days = (weather.where("location_id is not null and calendar_date is not null")
            .groupBy("location_id", "calendar_date").agg(F.collect_list(F.struct(*WEATHER)).alias("rows"))
            .withColumn("missing", missing)
            .withColumn("span", F.concat(F.array("rows"), F.array_repeat(F.lit(None), F.col("missing"))))
            .groupBy("location_id").agg(F.min("calendar_date").alias("first"),
                                        F.array_sort(F.collect_list(F.struct("calendar_date", "span"))).alias("spans")))
    calendar = F.struct("first", F.flatten(F.col("spans.span")).alias("days"))
    copied = days.join(copies, "location_id").select(
        "location_id", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"), calendar.alias("calendar"))
    served = homes.join(copies, "location_id").select(
        "athlete_id", "location_id", (F.pmod(F.xxhash64("athlete_id"), "copies") + 1).alias("copy"))
    return served.join(copied, ["location_id", "copy"]).groupBy("athlete_id").agg(
        F.map_from_entries(F.collect_list(F.struct("location_id", "calendar"))).alias("calendars"))


def daily_mart(activities: DataFrame, weather: DataFrame, athletes: DataFrame, body_log: DataFrame,
               targets: DataFrame, as_of: dt.date = settings.AS_OF, oldest: dt.date = settings.OLDEST,
               broadcast_days: int = settings.BROADCAST_WEATHER_DAYS) -> DataFrame:
    """One wide row per athlete and day: load series, totals, home weather, filled body metrics, day targets.

    Refuses to build when a day band is missing or repeated.
    """
    bands = target_bands(targets, "day")
    counted = counted_activities(stage_activities(activities), oldest)
    frame = daily_frame(counted, as_of, athletes=athletes, body_log=body_log)
    daily = attach_weather(frame, weather, athletes, broadcast_days)
    cal_lo, cal_hi = bands["exercise_calories"]
    min_lo, min_hi = bands["exercise_minutes"]
    return daily.select(
        *DAILY_COLUMNS[:20],
        *_band_columns(bands, "exercise_calories", "exercise_calorie_target"),
        target_status("total_calories", F.lit(cal_lo), F.lit(cal_hi)).alias("exercise_calorie_target_status"),
        "weight_kg", "body_fat_pct", "muscle_mass_kg",
        *_band_columns(bands, "exercise_minutes", "exercise_minutes_target"),
        target_status("total_moving_time_min", F.lit(min_lo), F.lit(min_hi)).alias("exercise_minutes_target_status"),
    )


def _period_aggregates():
    """The shared week/month aggregate over daily mart rows."""
    secs = F.round(F.col("total_moving_time_min") * 60).cast("long")
    active = F.col("is_active_day")
    return [
        F.count(F.lit(1)).alias("days"),
        F.count_if(active).alias("active_days"),
        F.sum("total_distance_km").alias("total_distance_km"),
        F.count_if(active & F.col("total_distance_km").isNull()).alias("active_days_missing_distance"),
        F.sum("total_calories").alias("total_calories"),
        F.sum(secs).alias("moving_secs"),
        F.sum(F.col("total_moving_time_min") * F.col("avg_heartrate_weighted")).alias("hr_num"),
        F.sum(F.when(F.col("avg_heartrate_weighted").isNotNull(), F.col("total_moving_time_min"))).alias("hr_den"),
        F.avg(exact("ctl")).alias("avg_ctl"),
        F.avg(exact("atl")).alias("avg_atl"),
        F.avg(exact("tsb")).alias("avg_tsb"),
        F.avg("weight_kg").alias("avg_weight_kg"),
        F.avg("body_fat_pct").alias("avg_body_fat_pct"),
        F.avg("muscle_mass_kg").alias("avg_muscle_mass_kg"),
        F.avg(exact("location_temp_max_c")).alias("avg_location_temp_max_c"),
        F.avg(exact("location_temp_min_c")).alias("avg_location_temp_min_c"),
        F.sum(exact("precipitation_mm")).alias("total_precipitation_mm"),
    ]


def period_mart(daily: DataFrame, targets: DataFrame, grain: str) -> DataFrame:
    """Week (Monday-based) or month rollup of daily mart rows against that period's targets.

    Partial weeks and months face the full target.  Minute status compares the
    hours already rounded to 0.1, times 60, with the band.
    """
    if grain not in ("week", "month"):
        raise ValueError("grain must be 'week' or 'month'")
    bands = target_bands(targets, grain)
    key = "week_start" if grain == "week" else "month"
    days = "days_in_week" if grain == "week" else "days_in_month"
    agg = daily.groupBy("athlete_id", F.trunc("calendar_date", grain).alias(key)).agg(*_period_aggregates())
    tenths = F.floor((F.col("moving_secs") * 20 + 3600) / 7200).cast("long")
    minutes = tenths * 6
    cal_lo, cal_hi = bands["exercise_calories"]
    min_lo, min_hi = bands["exercise_minutes"]
    return agg.select(
        "athlete_id",
        key,
        F.col("days").alias(days),
        "active_days",
        ratio_half_up("active_days", "days", 3).alias("active_day_rate"),
        "total_distance_km",
        "active_days_missing_distance",
        "total_calories",
        (tenths / 10.0).alias("total_moving_time_hours"),
        F.when(F.col("hr_den") != 0, F.col("hr_num") / F.col("hr_den")).alias("avg_heartrate_weighted"),
        F.round("avg_ctl", 2).cast("double").alias("avg_ctl"),
        F.round("avg_atl", 2).cast("double").alias("avg_atl"),
        F.round("avg_tsb", 2).cast("double").alias("avg_tsb"),
        F.round("avg_weight_kg", 1).cast("double").alias("avg_weight_kg"),
        F.round("avg_body_fat_pct", 1).cast("double").alias("avg_body_fat_pct"),
        F.round("avg_muscle_mass_kg", 1).cast("double").alias("avg_muscle_mass_kg"),
        F.round("avg_location_temp_max_c", 1).cast("double").alias("avg_location_temp_max_c"),
        F.round("avg_location_temp_min_c", 1).cast("double").alias("avg_location_temp_min_c"),
        F.round("total_precipitation_mm", 1).cast("double").alias("total_precipitation_mm"),
        *_band_columns(bands, "exercise_calories", "exercise_calorie_target"),
        target_status("total_calories", F.lit(cal_lo), F.lit(cal_hi)).alias("exercise_calorie_target_status"),
        *_band_columns(bands, "exercise_minutes", "exercise_minutes_target"),
        target_status(minutes, F.lit(min_lo), F.lit(min_hi)).alias("exercise_minutes_target_status"),
    )


def weekly_mart(daily: DataFrame, targets: DataFrame) -> DataFrame:
    """Monday-based weekly rollup of the daily mart against weekly targets."""
    return period_mart(daily, targets, "week")


def monthly_mart(daily: DataFrame, targets: DataFrame) -> DataFrame:
    """Calendar-month rollup of the daily mart against monthly targets."""
    return period_mart(daily, targets, "month")


def yearly_activity_totals(counted: DataFrame) -> DataFrame:
    """Per athlete and calendar year of the local start: activity totals, including days after ``as_of``."""
    return counted.groupBy("athlete_id", F.year("activity_date").alias("year")).agg(
        F.count(F.lit(1)).alias("total_activities"),
        F.count_distinct("activity_type").alias("distinct_activity_types"),
        F.sum(exact("elevation_gain_m")).alias("elev"),
        F.max(F.round(F.col("moving_time_min") * 60).cast("long")).alias("max_secs"),
        F.max(exact("distance_km")).alias("max_km"),
        F.sum(exact("training_load")).alias("load"),
    )


def yearly_mart(daily: DataFrame, activities: DataFrame, oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Year in review per athlete: tracked-day totals, CTL, first/last body metrics, activity totals."""
    secs = F.round(F.col("total_moving_time_min") * 60).cast("long")

    def first_known(c):
        return F.min_by(c, F.when(F.col(c).isNotNull(), F.col("calendar_date")))

    def last_known(c):
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.col("calendar_date")))

    days = daily.groupBy("athlete_id", F.year("calendar_date").alias("year")).agg(
        F.count(F.lit(1)).alias("days_tracked"),
        F.min("calendar_date").alias("first_tracked_date"),
        F.max("calendar_date").alias("last_tracked_date"),
        F.count_if("is_active_day").alias("active_days"),
        F.sum(exact("total_distance_km")).alias("dist"),
        F.sum("total_calories").alias("total_calories"),
        F.sum(secs).alias("secs"),
        F.avg(exact("ctl")).alias("avg_ctl"),
        F.max("ctl").alias("peak_ctl"),
        *[f(c).alias(f"{p}_{c}") for c in ("weight_kg", "body_fat_pct", "muscle_mass_kg")
          for p, f in (("start", first_known), ("end", last_known))],
    )
    acts = yearly_activity_totals(counted_activities(stage_activities(activities), oldest))
    y = days.join(acts, ["athlete_id", "year"], "left")
    return y.select(
        "athlete_id",
        F.col("year").cast("int").alias("year"),
        F.make_date(F.col("year"), F.lit(1), F.lit(1)).alias("year_start"),
        "days_tracked", "first_tracked_date", "last_tracked_date", "active_days",
        ratio_half_up("active_days", "days_tracked", 3).alias("active_day_rate"),
        F.round("dist", 1).cast("double").alias("total_distance_km"),
        "total_calories",
        (F.floor((F.col("secs") * 20 + 3600) / 7200) / 10.0).alias("total_moving_time_hours"),
        F.round("avg_ctl", 1).cast("double").alias("avg_ctl"),
        round_exact("peak_ctl", 1).alias("peak_ctl"),
        "start_weight_kg", "end_weight_kg", "start_body_fat_pct", "end_body_fat_pct",
        "start_muscle_mass_kg", "end_muscle_mass_kg",
        F.coalesce("total_activities", F.lit(0)).cast("long").alias("total_activities"),
        F.col("distinct_activity_types").cast("long").alias("distinct_activity_types"),
        F.round("elev", 0).cast("double").alias("total_elevation_gain_m"),
        (F.floor((F.col("max_secs") * 200 + 3600) / 7200) / 100.0).alias("longest_activity_hours"),
        F.round("max_km", 1).cast("double").alias("longest_distance_km"),
        F.round("load", 0).cast("double").alias("total_training_load"),
    )
