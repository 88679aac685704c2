"""Declared schemas of every landed table and payload.

Inputs are always read with these schemas, never inferred, so a drifting file
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


WEIGHT = DecimalType(5, 2)
BODY_FAT = DecimalType(4, 1)
MUSCLE = DecimalType(5, 2)

# Typed activity columns, in landed order, with the payload key each comes from.
ACTIVITY_FIELDS = [
    ("activity_id", "id", StringType()),
    ("athlete_id", "icu_athlete_id", StringType()),
    ("name", "name", StringType()),
    ("activity_type", "type", StringType()),
    ("source", "source", StringType()),
    ("trainer", "trainer", BooleanType()),
    ("start_date_local", "start_date_local", TimestampNTZType()),
    ("start_date_utc", "start_date", TimestampType()),
    ("moving_time_secs", "moving_time", IntegerType()),
    ("elapsed_time_secs", "elapsed_time", IntegerType()),
    ("training_load", "icu_training_load", DoubleType()),
    ("ctl", "icu_ctl", DoubleType()),
    ("atl", "icu_atl", DoubleType()),
    ("trimp", "trimp", DoubleType()),
    ("avg_heartrate", "average_heartrate", DoubleType()),
    ("max_heartrate", "max_heartrate", DoubleType()),
    ("efficiency_factor", "icu_efficiency_factor", DoubleType()),
    ("decoupling", "decoupling", DoubleType()),
    ("intensity", "icu_intensity", DoubleType()),
    ("avg_watts", "icu_average_watts", DoubleType()),
    ("weighted_avg_watts", "icu_weighted_avg_watts", DoubleType()),
    ("ftp_at_activity", "icu_ftp", DoubleType()),
    ("distance_m", "icu_distance", DoubleType()),
    ("elevation_gain_m", "total_elevation_gain", DoubleType()),
    ("avg_speed_mps", "average_speed", DoubleType()),
    ("avg_cadence", "average_cadence", DoubleType()),
    ("calories", "calories", DoubleType()),
    ("avg_temp_c", "average_temp", DoubleType()),
    ("min_temp_c", "min_temp", DoubleType()),
    ("max_temp_c", "max_temp", DoubleType()),
]

ACTIVITY_LANDED = _s(
    *[(n, t) for n, _, t in ACTIVITY_FIELDS],
    ("raw_json", StringType()),
    ("pulled_at", TimestampType()),
)

ACTIVITY_PAYLOADS = _s(
    ("payload_id", LongType()),
    ("athlete_id", StringType()),
    ("oldest", DateType()),
    ("newest", DateType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

WEATHER_LANDED = _s(
    ("location_id", LongType()),
    ("weather_date", DateType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("temp_max_c", DoubleType()),
    ("temp_min_c", DoubleType()),
    ("precipitation_mm", DoubleType()),
    ("wind_speed_max_kmh", DoubleType()),
    ("raw_json", StringType()),
    ("pulled_at", TimestampType()),
)

# Payload names of the four daily weather measures, in landed column order.
WEATHER_MEASURES = [
    ("temp_max_c", "temperature_2m_max"),
    ("temp_min_c", "temperature_2m_min"),
    ("precipitation_mm", "precipitation_sum"),
    ("wind_speed_max_kmh", "wind_speed_10m_max"),
]

WEATHER_DAILY = StructType(
    [StructField("time", ArrayType(StringType()), True)]
    + [StructField(p, ArrayType(DoubleType()), True) for _, p in WEATHER_MEASURES]
)

WEATHER_PAYLOADS = _s(
    ("fetch_id", LongType()),
    ("location_id", LongType()),
    ("fetched_at", TimestampType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("timezone", StringType()),
    ("daily", WEATHER_DAILY),
)

BODY_LOG = _s(
    ("athlete_id", StringType()),
    ("log_date", DateType()),
    ("weight_kg", WEIGHT),
    ("body_fat_pct", BODY_FAT),
    ("muscle_mass_kg", MUSCLE),
    ("logged_at", TimestampNTZType()),
)

BODY_LOG_LEGACY = _s(
    ("athlete_id", StringType()),
    ("log_date", DateType()),
    ("weight_kg", WEIGHT),
    ("body_fat_pct", BODY_FAT),
    ("muscle_mass_pct", DecimalType(4, 1)),
    ("logged_at", TimestampNTZType()),
)

BODY_ENTRIES = _s(
    ("entry_id", LongType()),
    ("athlete_id", StringType()),
    ("entered_at", TimestampNTZType()),
    ("date_text", StringType()),
    ("weight_text", StringType()),
    ("body_fat_text", StringType()),
    ("muscle_mass_text", StringType()),
)

ATHLETES = _s(
    ("athlete_id", StringType()),
    ("location_id", LongType()),
    ("timezone", StringType()),
    ("created_at", TimestampType()),
)

TARGETS = _s(
    ("metric", StringType()),
    ("period", StringType()),
    ("target_min", IntegerType()),
    ("target_max", IntegerType()),
)

TABLES = {
    "activity_landed": ACTIVITY_LANDED,
    "activity_payloads": ACTIVITY_PAYLOADS,
    "weather_landed": WEATHER_LANDED,
    "weather_payloads": WEATHER_PAYLOADS,
    "body_log": BODY_LOG,
    "body_log_legacy": BODY_LOG_LEGACY,
    "body_entries": BODY_ENTRIES,
    "athletes": ATHLETES,
    "targets": TARGETS,
}
