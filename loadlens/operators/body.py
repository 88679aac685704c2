"""Body measurements: validation of typed-in entries and conforming the legacy layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens import schemas
from loadlens.functions.columns import ascii_digits, is_number_text

# Accepted ranges, inclusive.
WEIGHT_RANGE = (30, 300)
BODY_FAT_RANGE = (1, 90)
MUSCLE_RANGE = (10, 150)

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _number(text: Column) -> Column:
    """Parse a trimmed number text (any script's digits, sign, exponent) to a double, or NULL."""
    return F.when(is_number_text(text), ascii_digits(text).try_cast("double"))


def _strip(c: str) -> Column:
    """Trim white space of any kind (tabs, no-break and ideographic spaces included)."""
    return F.regexp_replace(F.col(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def round_binary(c: Column, scale: int) -> Column:
    """Round a double half-to-even on its exact binary value, as Python's ``round`` does.

    ``format_number`` formats through Java's DecimalFormat, which rounds the
    exact binary value; ``bround`` would round the shortest decimal text
    instead (0.6865 * 100 is 68.64999... in binary, so the result is 68.6).
    Grouping separators are removed before the cast back.
    """
    return F.regexp_replace(F.format_number(c, scale), ",", "").try_cast("double")


def normalize_body_fat(v: Column) -> Column:
    """A body-fat reading below 1 is a fraction: ``v * 100`` rounded to one decimal; exactly 1 means 1%."""
    return F.when(v < 1, round_binary(v * 100, 1)).otherwise(v)


def validate_body_entries(entries: DataFrame) -> DataFrame:
    """Accepted readings or a reject reason per entry.

    Checks run in order date, weight, body fat, muscle mass; the first failure
    is the reason and then the readings are NULL.  Body fat below 1 is a
    fraction and becomes ``value * 100`` rounded to one decimal (ties as the
    binary value rounds, see :func:`round_binary`); exactly 1 stays 1.
    """
    date_t, weight_t, fat_t, muscle_t = (_strip(c) for c in ("date_text", "weight_text", "body_fat_text", "muscle_mass_text"))
    log_date = F.when(date_t == "", F.to_date("entered_at")).when(date_t.rlike(_ISO_DATE), date_t.try_cast("date"))
    weight = _number(weight_t)
    fat_raw = _number(fat_t)
    fat = normalize_body_fat(fat_raw)
    muscle = _number(muscle_t)

    def inside(v, rng):
        return v.isNotNull() & (v >= rng[0]) & (v <= rng[1])

    reason = (
        F.when(log_date.isNull(), F.lit("bad_date"))
        .when(~inside(weight, WEIGHT_RANGE), F.lit("bad_weight"))
        .when((fat_t != "") & ~inside(fat, BODY_FAT_RANGE), F.lit("bad_body_fat"))
        .when((muscle_t != "") & ~inside(muscle, MUSCLE_RANGE), F.lit("bad_muscle_mass"))
    )
    ok = reason.isNull()
    return entries.select(
        "entry_id", "athlete_id",
        log_date.alias("log_date"),
        F.when(ok, F.round(weight.cast("decimal(20,10)"), 2)).cast(schemas.WEIGHT).alias("weight_kg"),
        F.when(ok, F.round(fat.cast("decimal(20,10)"), 1)).cast(schemas.BODY_FAT).alias("body_fat_pct"),
        F.when(ok, F.round(muscle.cast("decimal(20,10)"), 2)).cast(schemas.MUSCLE).alias("muscle_mass_kg"),
        ok.alias("accepted"),
        reason.alias("reason"),
        "entered_at",
        "date_text", "weight_text", "body_fat_text", "muscle_mass_text",
    )


VALIDATED_COLUMNS = ["entry_id", "athlete_id", "log_date", "weight_kg", "body_fat_pct", "muscle_mass_kg",
                     "accepted", "reason"]


def conform_body_log(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Bring legacy rows up to the current layout and combine; the current log wins a shared key.

    ``muscle_mass_pct`` is renamed, not converted: it already holds kilograms.
    """
    old = legacy.select(
        "athlete_id", "log_date", "weight_kg", "body_fat_pct",
        F.col("muscle_mass_pct").cast(schemas.MUSCLE).alias("muscle_mass_kg"), "logged_at")
    cols = [f.name for f in schemas.BODY_LOG.fields]
    only_old = old.join(current.select("athlete_id", "log_date"), ["athlete_id", "log_date"], "left_anti")
    return current.select(*cols).unionByName(only_old.select(*cols))
