"""Last-record-wins upserts of fetched batches into landed tables.

Rule shared by every source: for one key, stored rows come first, then batch
rows in fetch order (the ``order`` columns, not arrival order).  The last row
supplies the replaced columns, NULLs included; ``keep_first`` columns keep the
value of the first row in that order (the stored row when there is one);
touched keys get the load stamp.  Nothing is deleted.

Plan shape: the batch is reduced to one row per key first (a partial
aggregate over the batch only).  Reduced batches can themselves be combined,
which is how streaming ingest accumulates micro-batches.  The stored table is
then *left*-joined to that small result - Spark's adaptive execution
broadcasts it when it is small, so the big stored table is not shuffled - and
new keys are found with an anti-join that reads only the stored key columns.
Reductions are order independent (max/min by the order key), so applying a
batch twice, or in pieces, gives the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens import schemas, settings
from loadlens.sources.payloads import explode_weather_payloads, parse_activity_payloads


def reduce_batch(batch: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str],
                 keep_first: Sequence[str] = ()) -> DataFrame:
    """One row per key with the last row's ``columns`` and the first row's ``keep_first``.

    Output: ``last`` and ``first`` structs plus ``last_ord`` and ``first_ord``,
    their order keys, so reduced batches can be merged again.
    """
    ordk = F.struct(*[F.col(c) for c in order])
    aggs = [
        F.max_by(F.struct(*[F.col(c) for c in columns]), ordk).alias("last"),
        F.max(ordk).alias("last_ord"),
    ]
    if keep_first:
        aggs += [F.min_by(F.struct(*[F.col(c) for c in keep_first]), ordk).alias("first"),
                 F.min(ordk).alias("first_ord")]
    return batch.groupBy(*keys).agg(*aggs)


def merge_reduced(reduced: DataFrame, keys: Sequence[str], keep_first: Sequence[str] = ()) -> DataFrame:
    """Combine several reduced batches (stacked) into one row per key.

    Reduction is associative, commutative and idempotent - last by order key,
    first by order key - so batches may be combined in any order, and a batch
    written twice changes nothing.
    """
    aggs = [F.max_by("last", "last_ord").alias("last"), F.max("last_ord").alias("last_ord")]
    if keep_first:
        aggs += [F.min_by("first", "first_ord").alias("first"), F.min("first_ord").alias("first_ord")]
    return reduced.groupBy(*keys).agg(*aggs)


def apply_reduced(stored: DataFrame, reduced: DataFrame, keys: Sequence[str], columns: Sequence[str],
                  keep_first: Sequence[str] = (), stamp: dict[str, Column] | None = None) -> DataFrame:
    """Merge a reduced batch into the stored table; output has the stored table's columns and order."""
    stamp = stamp or {}
    out_cols = stored.columns
    b = reduced.select(*keys, *[F.col(f"last.{c}").alias(f"_b_{c}") for c in columns],
                       *[F.col(f"first.{c}").alias(f"_f_{c}") for c in keep_first], F.lit(True).alias("_hit"))
    # Stored rows, with the batch's values where the key was fetched.
    left = stored.join(b, list(keys), "left")
    hit = F.col("_hit").isNotNull()

    def pick(c: str) -> Column:
        if c in stamp:
            return F.when(hit, stamp[c]).otherwise(F.col(c))
        if c in columns:
            return F.when(hit, F.col(f"_b_{c}")).otherwise(F.col(c))
        return F.col(c)

    kept = left.select(*[pick(c).alias(c) for c in out_cols])
    # Keys seen only in the batch.
    new = b.join(stored.select(*keys), list(keys), "left_anti")

    def pick_new(c: str) -> Column:
        if c in keys:
            return F.col(c)
        if c in keep_first:
            return F.col(f"_f_{c}")
        if c in stamp:
            return stamp[c]
        if c in columns:
            return F.col(f"_b_{c}")
        return F.lit(None)

    fresh = new.select(*[pick_new(c).cast(stored.schema[c].dataType).alias(c) for c in out_cols])
    return kept.unionByName(fresh)


ACTIVITY_ORDER = ("fetched_at", "payload_id", "position")


def upsert_activities(stored: DataFrame, records: DataFrame, now: dt.datetime = settings.NOW) -> DataFrame:
    """Insert or update parsed activity records on ``activity_id``.

    The last record by (fetched_at, payload_id, position) supplies every column
    but ``athlete_id``, which keeps the first owner: the stored one if the id
    was landed before (even NULL), else the first record's.  ``pulled_at`` of a
    fetched id becomes ``now``.
    """
    return apply_activity_batch(stored, reduce_activity_records(records), now)


ACTIVITY_REPLACED = [n for n, _, _ in schemas.ACTIVITY_FIELDS if n not in ("activity_id", "athlete_id")] + ["raw_json"]


def reduce_activity_records(records: DataFrame, keys: Sequence[str] = ("activity_id",)) -> DataFrame:
    """Parsed activity records reduced to one row per activity, or per ``keys``."""
    return reduce_batch(records, keys, ACTIVITY_ORDER, ACTIVITY_REPLACED, keep_first=["athlete_id"])


def apply_activity_batch(stored: DataFrame, reduced: DataFrame, now: dt.datetime = settings.NOW) -> DataFrame:
    """Apply reduced activity records to the stored table."""
    return apply_reduced(stored, reduced, ["activity_id"], ACTIVITY_REPLACED, keep_first=["athlete_id"],
                         stamp={"pulled_at": F.lit(now).cast("timestamp")})


def ingest_activities(stored: DataFrame, payloads: DataFrame, now: dt.datetime = settings.NOW,
                      oldest: dt.date = settings.OLDEST, newest: dt.date = settings.AS_OF) -> DataFrame:
    """Parse fetched payloads and upsert them into the landed activity table."""
    return upsert_activities(stored, parse_activity_payloads(payloads, oldest, newest), now)


WEATHER_ORDER = ("fetched_at", "fetch_id")
WEATHER_REPLACED = [n for n, _ in schemas.WEATHER_MEASURES] + ["raw_json"]


def upsert_weather(stored: DataFrame, days: DataFrame, now: dt.datetime = settings.NOW) -> DataFrame:
    """Upsert exploded weather days on (location_id, weather_date).

    The last row by (fetched_at, fetch_id) replaces the four measures and
    ``raw_json``; latitude and longitude keep the first row's values.
    """
    return apply_weather_batch(stored, reduce_weather_days(days), now)


WEATHER_KEYS = ["location_id", "weather_date"]


def reduce_weather_days(days: DataFrame) -> DataFrame:
    """Exploded weather days reduced to one row per (location_id, weather_date)."""
    return reduce_batch(days, WEATHER_KEYS, WEATHER_ORDER, WEATHER_REPLACED, keep_first=["latitude", "longitude"])


def apply_weather_batch(stored: DataFrame, reduced: DataFrame, now: dt.datetime = settings.NOW) -> DataFrame:
    """Apply reduced weather days to the stored table."""
    return apply_reduced(stored, reduced, WEATHER_KEYS, WEATHER_REPLACED, keep_first=["latitude", "longitude"],
                         stamp={"pulled_at": F.lit(now).cast("timestamp")})


def ingest_weather(stored: DataFrame, fetches: DataFrame, now: dt.datetime = settings.NOW) -> DataFrame:
    """Explode weather fetches and upsert them into the landed weather table."""
    return upsert_weather(stored, explode_weather_payloads(fetches), now)


BODY_ORDER = ("entered_at", "entry_id")
BODY_REPLACED = ["weight_kg", "body_fat_pct", "muscle_mass_kg", "logged_at"]


def upsert_body_log(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert accepted body entries on (athlete_id, log_date); the last entry replaces the whole day.

    ``accepted`` has athlete_id, log_date, the three readings, entered_at and entry_id.
    """
    return apply_body_batch(stored, reduce_body_entries(accepted))


BODY_KEYS = ["athlete_id", "log_date"]


def reduce_body_entries(accepted: DataFrame) -> DataFrame:
    """Accepted body entries reduced to one row per (athlete_id, log_date)."""
    batch = accepted.withColumn("logged_at", F.col("entered_at"))
    return reduce_batch(batch, BODY_KEYS, BODY_ORDER, BODY_REPLACED)


def apply_body_batch(stored: DataFrame, reduced: DataFrame) -> DataFrame:
    """Apply reduced body entries to the stored log."""
    return apply_reduced(stored, reduced, BODY_KEYS, BODY_REPLACED)
