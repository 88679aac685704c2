"""Daily fitness (CTL), fatigue (ATL) and form (TSB) per athlete.

Plan shape, chosen for scale:

1. Counted activities (and, for the daily mart, body-log entries) are reduced
   to one *event row* per athlete and local date.  This aggregate is partial on
   the map side, so a shared account with a huge number of activities costs
   one row per date and map task, never a hot reducer.
2. Event rows are shuffled once by athlete.  Each athlete holds at most one row
   per calendar date, so a task's share is bounded by the date range, not by
   activity volume.
3. The calendar is generated *after* that shuffle: each event row explodes
   into itself plus the rest days up to the next event.  The spine, the
   largest intermediate, is never shuffled.
4. The seeded exponential averages are computed with windows over that same
   partitioning (a blocked prefix scan, see :func:`seeded_ewma`); CTL and ATL
   share their window operators.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens import settings
from loadlens.operators.staging import counted_activities, stage_activities

_EPOCH = dt.date(1970, 1, 1)
DAYS_PER_TASK = 250_000  # athlete-days, which take about 1 KB each while the series is computed


def seed_state(counted: DataFrame) -> DataFrame:
    """Starting CTL and ATL per athlete from the provider.

    The seed is the latest activity (ties: greatest ``activity_id``) on the
    athlete's earliest local date.  One ``max`` over a struct whose first field
    is the negated day number picks it in a single partial aggregate.
    """
    key = F.struct(
        (-F.datediff("activity_date", F.lit(_EPOCH))).alias("neg_day"),
        F.col("start_date_local"),
        F.col("activity_id"),
        F.col("activity_date"),
        F.col("ctl_intervals").alias("ctl"),
        F.col("atl_intervals").alias("atl"),
    )
    return counted.groupBy("athlete_id").agg(F.max(key).alias("s")).select(
        "athlete_id",
        F.col("s.activity_date").alias("seed_date"),
        F.col("s.activity_id").alias("seed_activity_id"),
        F.col("s.ctl").alias("seed_ctl"),
        F.col("s.atl").alias("seed_atl"),
    )


def _block_size(b: float) -> int:
    """Days per block so that ``b ** -block`` stays far from double overflow (about e^80)."""
    return max(8, min(4096, int(80.0 / -math.log(b))))


def _fold(decay: float):
    """``carry * decay + end``, the step that folds one finished block into the carried state."""
    return lambda acc, e: acc * F.lit(decay) + e


def seeded_ewma(df: DataFrame, specs, t: str = "t", keys=settings.KEYS, order: str = "calendar_date") -> DataFrame:
    """Add one seeded exponential average per spec ``(value, seed, tau, out)``, one row per day.

    ``y[0] = seed`` and ``y[t] = y[t-1] + (x[t] - y[t-1]) / tau``.  With
    ``b = 1 - 1/tau`` and ``u`` the seed on day 0 and ``x / tau`` after,
    ``y[t] = sum_{s<=t} b^(t-s) u[s]``.  A single prefix sum of ``u * b^-s``
    overflows after a few thousand days, so days are cut into blocks of ``K``:

    * inside a block, ``local = b^j * running_sum(u * b^-j)`` (j = day in block);
    * the state entering block k is a fold over earlier block ends,
      ``carry = carry * b^K + end``, done with ``aggregate`` over the ends
      collected from preceding rows (one element per finished block);
    * ``y = local + b^(j+1) * carry``.

    All specs share one block size (the one the fastest-decaying average
    needs), so every average is computed by the same two window operators.
    Everything runs in windows over the athlete partition; no Python runs per
    row.  A NULL seed makes that series NULL.
    """
    specs = [(v, sd, float(tau), out) for v, sd, tau, out in specs]
    k = min(_block_size(1.0 - 1.0 / tau) for _, _, tau, _ in specs)
    blk, j = "_ewma_blk", "_ewma_j"
    df = df.withColumn(blk, F.floor(F.col(t) / k)).withColumn(j, (F.col(t) % k).cast("int"))
    in_block = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = {}
    for value, seed, tau, out in specs:
        b = 1.0 - 1.0 / tau
        u = F.when(F.col(t) == 0, F.col(seed)).otherwise(F.col(value) / tau)
        local[out] = F.pow(F.lit(b), F.col(j)) * F.sum(u * F.pow(F.lit(b), -F.col(j))).over(in_block)
    df = df.withColumns({f"_{out}_local": c for out, c in local.items()})
    ends = {f"_{out}_ends": F.collect_list(F.when(F.col(j) == k - 1, F.col(f"_{out}_local"))).over(before)
            for _, _, _, out in specs}
    df = df.withColumns(ends)
    result = {}
    for _, seed, tau, out in specs:
        b = 1.0 - 1.0 / tau
        bk = b ** k
        carry = F.aggregate(F.col(f"_{out}_ends"), F.lit(0.0), _fold(bk))
        y = F.col(f"_{out}_local") + F.pow(F.lit(b), F.col(j) + 1) * carry
        result[out] = F.when(F.col(seed).isNotNull(), y)
    df = df.withColumns(result)
    return df.drop(blk, j, *[f"_{out}_local" for _, _, _, out in specs], *[f"_{out}_ends" for _, _, _, out in specs])


def _event_rows(counted: DataFrame, body_log: DataFrame | None) -> DataFrame:
    """One row per athlete and date with the day's activity totals (and body readings)."""
    outdoor = F.col("activity_type").isin(list(settings.OUTDOOR_TYPES))
    acts = counted.select(
        "athlete_id",
        F.col("activity_date").alias("calendar_date"),
        F.lit(1).alias("is_act"),
        "training_load",
        "calories",
        "distance_km",
        "moving_time_min",
        (F.col("avg_heartrate") * F.col("moving_time_min")).alias("hr_num"),
        F.when(F.col("avg_heartrate").isNotNull(), F.col("moving_time_min")).alias("hr_den"),
        F.when(outdoor, F.col("avg_temp_c")).alias("o_avg"),
        F.when(outdoor, F.col("min_temp_c")).alias("o_min"),
        F.when(outdoor, F.col("max_temp_c")).alias("o_max"),
        F.when(outdoor, F.lit(1)).alias("o_n"),
        F.struct("start_date_local", "activity_id", "ctl_intervals", "atl_intervals").alias("act"),
    )
    if body_log is not None:
        acts = acts.withColumns({
            "weight_kg": F.lit(None).cast("decimal(5,2)"),
            "body_fat_pct": F.lit(None).cast("decimal(4,1)"),
            "muscle_mass_kg": F.lit(None).cast("decimal(5,2)"),
        })
        body = body_log.where(F.col("athlete_id").isNotNull() & F.col("log_date").isNotNull()).select(
            "athlete_id", F.col("log_date").alias("calendar_date"), "weight_kg", "body_fat_pct", "muscle_mass_kg"
        )
        acts = acts.unionByName(body, allowMissingColumns=True)
    aggs = [
        F.count("is_act").alias("activity_count"),
        F.sum("training_load").alias("load_sum"),
        F.sum("calories").alias("calories_sum"),
        F.sum("distance_km").alias("distance_sum"),
        F.sum("moving_time_min").alias("minutes_sum"),
        F.sum("hr_num").alias("hr_num"),
        F.sum("hr_den").alias("hr_den"),
        F.avg("o_avg").alias("o_avg"),
        F.min("o_min").alias("o_min"),
        F.max("o_max").alias("o_max"),
        F.count("o_n").alias("o_n"),
        F.max("act").alias("last_act"),
    ]
    if body_log is not None:
        aggs += [F.max("weight_kg").alias("weight_kg"), F.max("body_fat_pct").alias("body_fat_pct"),
                 F.max("muscle_mass_kg").alias("muscle_mass_kg")]
    return acts.groupBy("athlete_id", "calendar_date").agg(*aggs)


def spread_athletes(events: DataFrame, counted: DataFrame, as_of: dt.date, days_per_task: int = DAYS_PER_TASK) -> DataFrame:
    """Deal the athletes' event rows to so many tasks that none gets many more than ``days_per_task`` athlete-days.

    Event rows are a few bytes each and grow to hundreds of times that when the calendar is filled in, so their own size,
    by which Spark would choose the tasks, says little.  The days are counted from each athlete's first activity.
    Fewer tasks than Spark's shuffles have would make a later join by athlete shuffle the filled calendar.
    """
    first = counted.groupBy("athlete_id").agg(F.min("activity_date").alias("d0"))
    days = first.agg(F.sum(F.greatest(F.datediff(F.lit(as_of), "d0"), F.lit(0)) + 1)).first()[0] or 0
    if days <= days_per_task:
        return events
    usual = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return events.repartition(max(math.ceil(days / days_per_task), usual), "athlete_id")


def daily_frame(counted: DataFrame, as_of: dt.date = settings.AS_OF, athletes: DataFrame | None = None,
                body_log: DataFrame | None = None, ctl_days: float = settings.CTL_DAYS,
                atl_days: float = settings.ATL_DAYS) -> DataFrame:
    """Every athlete-day from the first counted activity to ``as_of`` with load, CTL, ATL, TSB and day totals.

    ``counted`` is the output of :func:`counted_activities`.  With
    ``athletes`` the rows carry the home ``location_id``; with ``body_log``
    they carry the body readings carried forward over the athlete's rows
    (readings dated before the first row are never seen).
    """
    ev = _event_rows(counted, body_log)
    if athletes is not None:
        homes = athletes.select("athlete_id", "location_id").where(F.col("athlete_id").isNotNull())
        ev = ev.join(homes, "athlete_id", "left")
    else:
        ev = ev.withColumn("location_id", F.lit(None).cast("long"))
    ev = spread_athletes(ev, counted, as_of)

    as_of_c = F.lit(as_of)
    whole = Window.partitionBy("athlete_id").orderBy("calendar_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    is_act = F.col("activity_count") > 0
    ev = ev.withColumn("d0", F.min(F.when(is_act, F.col("calendar_date"))).over(whole)).withColumn(
        "seed", F.first(F.when(is_act, F.col("last_act")), ignorenulls=True).over(whole))
    ev = ev.where(
        F.col("d0").isNotNull()
        & (F.col("calendar_date") >= F.col("d0"))
        & ((F.col("calendar_date") <= as_of_c) | (F.col("calendar_date") == F.col("d0")))
    )
    by_date = Window.partitionBy("athlete_id").orderBy("calendar_date")
    nxt = F.lead("calendar_date").over(by_date)
    end = F.coalesce(F.date_sub(nxt, 1), F.greatest(F.col("calendar_date"), as_of_c))
    ev = ev.withColumn("_end", end)
    sp = ev.select("*", F.posexplode(F.sequence(F.col("calendar_date"), F.col("_end"))).alias("_pos", "_day"))

    first = F.col("_pos") == 0

    def on_event(c: Column, default=None) -> Column:
        return F.when(first, c) if default is None else F.when(first, F.coalesce(c, F.lit(default))).otherwise(F.lit(default))

    count = on_event(F.col("activity_count"), 0).cast("long")
    cols = {
        "calendar_date": F.col("_day"),
        "t": F.datediff(F.col("_day"), F.col("d0")),
        "daily_training_load": F.when(F.col("d0") > as_of_c, F.lit(None).cast("double")).otherwise(
            on_event(F.col("load_sum"), 0.0).cast("double")),
        "seed_ctl": F.col("seed.ctl_intervals"),
        "seed_atl": F.col("seed.atl_intervals"),
        "activity_count": count,
        "is_active_day": count > 0,
        "total_calories": on_event(F.col("calories_sum"), 0.0).cast("double"),
        "total_distance_km": F.when(count > 0, F.col("distance_sum")).otherwise(F.lit(0.0)).cast("double"),
        "total_moving_time_min": on_event(F.col("minutes_sum"), 0.0).cast("double"),
        "avg_heartrate_weighted": F.when(first & (F.col("hr_den") != 0), F.col("hr_num") / F.col("hr_den")),
        "garmin_avg_temp_c": on_event(F.col("o_avg")),
        "garmin_min_temp_c": on_event(F.col("o_min")),
        "garmin_max_temp_c": on_event(F.col("o_max")),
        "outdoor_activity_count": F.when(first & (F.col("o_n") > 0), F.col("o_n")).cast("long"),
    }
    keep = ["athlete_id", "location_id"]
    if body_log is not None:
        for c in ("weight_kg", "body_fat_pct", "muscle_mass_kg"):
            cols[c] = on_event(F.col(c))
    sp = sp.select(*keep, *[v.alias(k) for k, v in cols.items()])

    sp = seeded_ewma(sp, [("daily_training_load", "seed_ctl", ctl_days, "ctl"),
                          ("daily_training_load", "seed_atl", atl_days, "atl")])
    w = Window.partitionBy("athlete_id").orderBy("calendar_date")
    sp = sp.withColumn("tsb", F.lag("ctl").over(w) - F.lag("atl").over(w))
    if body_log is not None:
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sp = sp.withColumns({c: F.last(c, ignorenulls=True).over(upto)
                             for c in ("weight_kg", "body_fat_pct", "muscle_mass_kg")})
    return sp.drop("t", "seed_ctl", "seed_atl")


LOAD_SERIES_COLUMNS = ["athlete_id", "calendar_date", "daily_training_load", "ctl", "atl", "tsb"]


def load_series(activities: DataFrame, as_of: dt.date = settings.AS_OF, oldest: dt.date = settings.OLDEST,
                ctl_days: float = settings.CTL_DAYS, atl_days: float = settings.ATL_DAYS) -> DataFrame:
    """Daily training load, CTL, ATL and TSB per athlete from the first counted activity to ``as_of``."""
    counted = counted_activities(stage_activities(activities), oldest)
    return daily_frame(counted, as_of, ctl_days=ctl_days, atl_days=atl_days).select(*LOAD_SERIES_COLUMNS)


def load_seed_state(activities: DataFrame, oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Provider CTL/ATL on each athlete's first activity day."""
    return seed_state(counted_activities(stage_activities(activities), oldest))


def home_zones(athletes: DataFrame) -> DataFrame:
    """``(athlete_id, timezone)`` of the athletes whose time zone is an IANA zone name, in exact case."""
    known = athletes.sparkSession.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
    names = sorted({z for z in known if not z.startswith("SystemV/")} | {"EST", "HST", "MST"})  # Java lists these three apart
    usable = athletes.where(F.col("athlete_id").isNotNull() & F.col("timezone").isin(names))
    return usable.groupBy("athlete_id").agg(F.max("timezone").alias("timezone"))


def load_series_by_zone(activities: DataFrame, athletes: DataFrame, as_of: dt.date = settings.AS_OF,
                        oldest: dt.date = settings.OLDEST) -> DataFrame:
    """The load series with days cut by each athlete's home time zone instead of the device's clock.

    Activities without a UTC start, and athletes without a usable zone, keep the device's local time.
    """
    zones = home_zones(athletes)
    # Counted from the epoch, the UTC wall clock does not depend on the session's time zone.
    utc = F.timestamp_add("MICROSECOND", F.unix_micros("start_date_utc"), F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"))
    home = F.convert_timezone(F.lit("UTC"), F.col("timezone"), utc)
    moved = activities.join(zones, "athlete_id", "left").withColumn(
        "start_date_local", F.coalesce(home, "start_date_local")).drop("timezone")
    return load_series(moved, as_of, oldest).join(zones, "athlete_id", "left").select(
        "athlete_id", "calendar_date", "timezone", "daily_training_load", "ctl", "atl", "tsb")
