"""Statistical analysis of form, weather and training breaks, as grouped aggregates.

Every test reduces each group to a few co-moment sums in one partial
aggregate (``regr_*``, ``var_samp`` ...), then turns them into statistics and
p-values on the one resulting row per group.  Rows are never collected, and a
per-athlete quantity that has to be attached back to rows (a fitted line, a
segment start) is computed as a small grouped result and joined, so a hot
athlete never has to fit into one window partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens import settings
from loadlens.functions.columns import weekday_index
from loadlens.functions.stats import chi2_upper_p, normal_two_sided_p, pearson_columns, required_n, t_two_sided_p
from loadlens.operators.staging import counted_activities, stage_activities


def unpivot(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "metric",
            value: str = "value") -> DataFrame:
    """Long form of ``columns`` (cast to double) with the column name in ``name``."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), name, value)


def pearson_test(df: DataFrame, x: str, y: str, keys: Sequence[str] = settings.KEYS) -> DataFrame:
    """n, r and two-sided p of x against y per group, over rows where both are non-null.

    Grouped, only groups with at least one complete row appear; pooled (no
    keys), the single row is always present.
    """
    df = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    g = df.groupBy(*keys) if keys else df.groupBy()
    agg = g.agg(F.regr_count(y, x).alias("n"), F.regr_sxy(y, x).alias("sxy"),
                F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"))
    r, p = pearson_columns("n", F.col("sxy"), F.col("sxx"), F.col("syy"))
    return agg.select(*keys, F.col("n").cast("long").alias("n"), r.alias("r"), p.alias("p"))


# --- form against performance ---------------------------------------------------

def activity_form(activities: DataFrame, series: DataFrame) -> DataFrame:
    """Each diary activity with its day's TSB, CTL and ATL (inner match on athlete and date)."""
    diary = stage_activities(activities).withColumn("activity_date", F.to_date("start_date_local"))
    s = series.select("athlete_id", F.col("calendar_date").alias("activity_date"), "tsb", "ctl", "atl")
    return diary.join(s, ["athlete_id", "activity_date"]).select(
        "activity_id", "athlete_id", "activity_date", "activity_type", "efficiency_factor", "avg_speed_kph",
        "elevation_gain_m", "distance_km", "avg_watts", "training_load", "tsb", "ctl", "atl")


def form_vs_efficiency(form: DataFrame, pooled: bool = False) -> DataFrame:
    """Pearson test of TSB against efficiency factor, per athlete or pooled."""
    return pearson_test(form, "tsb", "efficiency_factor", keys=() if pooled else settings.KEYS)


def _speed_rows(form: DataFrame) -> DataFrame:
    return form.where(F.col("avg_speed_kph").isNotNull() & F.col("elevation_gain_m").isNotNull()
                      & F.col("tsb").isNotNull())


def speed_residuals(form: DataFrame) -> DataFrame:
    """Residuals of speed and of TSB after each athlete's least-squares line on elevation gain."""
    rows = _speed_rows(form)
    x = "elevation_gain_m"
    fit = rows.groupBy("athlete_id").agg(
        F.regr_slope("avg_speed_kph", x).alias("bs"), F.regr_intercept("avg_speed_kph", x).alias("as_"),
        F.regr_slope("tsb", x).alias("bt"), F.regr_intercept("tsb", x).alias("at"))
    j = rows.join(fit, "athlete_id")
    return j.select(
        "activity_id", "athlete_id",
        (F.col("avg_speed_kph") - (F.col("as_") + F.col("bs") * F.col(x))).alias("speed_resid"),
        (F.col("tsb") - (F.col("at") + F.col("bt") * F.col(x))).alias("tsb_resid"))


def form_vs_speed_partial(form: DataFrame) -> DataFrame:
    """Raw and elevation-controlled correlation of speed with TSB, with p-values."""
    rows = _speed_rows(form)
    s, y, e = "avg_speed_kph", "tsb", "elevation_gain_m"
    agg = rows.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxy(s, y).alias("c_sy"), F.regr_sxy(s, e).alias("c_se"), F.regr_sxy(y, e).alias("c_ye"),
        F.regr_sxx(s, y).alias("v_y"), F.regr_syy(s, y).alias("v_s"), F.regr_sxx(s, e).alias("v_e"))
    n = F.col("n")

    def corr(c, a, b):
        return F.when((n >= 3) & (F.col(a) > 0) & (F.col(b) > 0), F.col(c) / F.sqrt(F.col(a) * F.col(b)))

    r_sy, r_se, r_ye = corr("c_sy", "v_s", "v_y"), corr("c_se", "v_s", "v_e"), corr("c_ye", "v_y", "v_e")
    agg = agg.select("athlete_id", "n", r_sy.alias("r_sy"), r_se.alias("r_se"), r_ye.alias("r_ye"))
    r_sy, r_se, r_ye = F.col("r_sy"), F.col("r_se"), F.col("r_ye")
    p_raw = F.when(F.abs(r_sy) < 1, t_two_sided_p(r_sy * F.sqrt((n - 2) / (1 - r_sy * r_sy)), n - 2))
    den = (1 - r_se * r_se) * (1 - r_ye * r_ye)
    r_part = F.when((n >= 4) & (den > 0), (r_sy - r_se * r_ye) / F.sqrt(den))
    agg = agg.select("athlete_id", "n", "r_sy", p_raw.alias("p_raw"), r_part.alias("r_partial"))
    rp = F.col("r_partial")
    p_part = F.when(F.abs(rp) < 1, t_two_sided_p(rp * F.sqrt(n - 3) / F.sqrt(1 - rp * rp), n - 3))
    return agg.select(
        "athlete_id", F.col("n").cast("long").alias("n"), F.col("r_sy").alias("r_raw"), "p_raw",
        "r_partial", p_part.alias("p_partial"),
        F.when(n >= 4, n - 3).cast("long").alias("df_partial"))


def required_sample_size(correlations: DataFrame) -> DataFrame:
    """Sample size needed to detect each athlete's observed r at 5% two-sided and 80% power."""
    return correlations.where(F.col("r").isNotNull()).select("athlete_id", "r", required_n(F.col("r")).alias("n_required"))


# --- weather and activity ----------------------------------------------------------

def activity_vs_temperature(daily: DataFrame) -> DataFrame:
    """Point-biserial test of the active flag against each day temperature."""
    long = unpivot(daily.withColumn("active", F.col("is_active_day").cast("int")), ["athlete_id", "active"],
                   ["location_temp_max_c", "location_temp_min_c"], "temperature", "temp")
    return pearson_test(long, "active", "temp", keys=("athlete_id", "temperature"))


def _rain(daily: DataFrame) -> DataFrame:
    return daily.select("athlete_id", F.coalesce(F.col("precipitation_mm") > 0, F.lit(False)).alias("rain_day"),
                        F.col("is_active_day").alias("active"))


def _cells(daily: DataFrame) -> DataFrame:
    r = _rain(daily)

    def cell(rain: bool, act: bool) -> Column:
        return F.count_if((F.col("rain_day") == rain) & (F.col("active") == act))

    return r.groupBy("athlete_id").agg(cell(False, False).alias("dry_rest"), cell(False, True).alias("dry_active"),
                                       cell(True, False).alias("rain_rest"), cell(True, True).alias("rain_active"))


def rain_activity_crosstab(daily: DataFrame) -> DataFrame:
    """Days per athlete in each (rain_day, active) cell, zero cells included."""
    return _cells(daily).selectExpr(
        "athlete_id",
        "stack(4, false, false, dry_rest, false, true, dry_active, true, false, rain_rest, true, true, rain_active)"
        " as (rain_day, active, days)").select("athlete_id", "rain_day", "active", F.col("days").cast("long"))


def rain_activity_chi2(daily: DataFrame) -> DataFrame:
    """Yates-corrected chi-square test of independence of rain days and active days."""
    c = _cells(daily)
    o = {k: F.col(k).cast("double") for k in ("dry_rest", "dry_active", "rain_rest", "rain_active")}
    n = o["dry_rest"] + o["dry_active"] + o["rain_rest"] + o["rain_active"]
    rows = {"dry": o["dry_rest"] + o["dry_active"], "rain": o["rain_rest"] + o["rain_active"]}
    cols = {"rest": o["dry_rest"] + o["rain_rest"], "active": o["dry_active"] + o["rain_active"]}
    full = (rows["dry"] > 0) & (rows["rain"] > 0) & (cols["rest"] > 0) & (cols["active"] > 0)
    exp = {f"{r}_{k}": F.when((rows[r] > 0) & (cols[k] > 0), rows[r] * cols[k] / n)
           for r in ("dry", "rain") for k in ("rest", "active")}
    stat = None
    for cell, e in exp.items():
        term = F.pow(F.greatest(F.abs(o[cell] - e) - 0.5, F.lit(0.0)), 2) / e
        stat = term if stat is None else stat + term
    chi2 = F.when(full, stat).otherwise(F.lit(0.0))
    dof = F.when(full, F.lit(1)).otherwise(F.lit(0))
    out = c.select("athlete_id", chi2.alias("chi2"), dof.alias("dof"), *[e.alias(f"expected_{k}") for k, e in exp.items()])
    return out.select("athlete_id", "chi2",
                      F.when(F.col("dof") == 1, chi2_upper_p(F.col("chi2"), F.lit(1))).otherwise(F.lit(1.0)).alias("p"),
                      F.col("dof").cast("int").alias("dof"),
                      "expected_dry_rest", "expected_dry_active", "expected_rain_rest", "expected_rain_active")


def rain_active_rate(daily: DataFrame) -> DataFrame:
    """Share of active days on rainy and on dry days."""
    return _rain(daily).groupBy("athlete_id", "rain_day").agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.col("active").cast("double")).alias("active_rate"))


# Research questions answered over all athletes, with what one athlete's correlation loses in degrees of freedom.
QUESTIONS = {"form_efficiency": 3, "form_speed": 4, "active_temp_max": 3, "active_temp_min": 3, "active_rain": 3}


def athlete_correlations(form: DataFrame, daily: DataFrame) -> DataFrame:
    """``(question, athlete_id, n, r)``: each athlete's own answer to each of the research questions."""
    rain = _rain(daily).select("athlete_id", F.col("rain_day").cast("int").alias("rain"), F.col("active").cast("int").alias("active"))
    name = F.when(F.col("temperature") == "location_temp_max_c", "active_temp_max").otherwise("active_temp_min")
    parts = [form_vs_efficiency(form).select(F.lit("form_efficiency").alias("question"), "athlete_id", "n", "r"),
             form_vs_speed_partial(form).select(F.lit("form_speed").alias("question"), "athlete_id", "n", F.col("r_partial").alias("r")),
             activity_vs_temperature(daily).select(name.alias("question"), "athlete_id", "n", "r"),
             pearson_test(rain, "rain", "active").select(F.lit("active_rain").alias("question"), "athlete_id", "n", "r")]
    return reduce(DataFrame.unionByName, parts)


def pooled_findings(correlations: DataFrame) -> DataFrame:
    """One answer per research question from all athletes' correlations, combined as a fixed-effect meta-analysis.

    Fisher's z of each correlation is weighted by the inverse of its variance, ``n - 3``, and one less where a variable was
    controlled for.  Athletes with too few rows or a perfect correlation say nothing about the spread and are left out.
    Every question has a row; without athletes its result is NULL.
    """
    lost = F.create_map(*[F.lit(x) for pair in QUESTIONS.items() for x in pair])
    r, w = F.col("r"), F.col("w")
    used = correlations.withColumn("w", F.col("n") - lost[F.col("question")]).where((w >= 1) & (F.abs(r) <= 0.999999))
    sums = used.groupBy("question").agg(
        F.count("*").alias("athletes"), F.count_if(r < -0.000001).alias("negative"),
        F.sum(w * F.atanh(r)).alias("wz"), F.sum("w").alias("w"))
    every = correlations.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, QUESTIONS))).alias("question"))
    return every.join(sums, "question", "left").select(
        "question", F.coalesce("athletes", F.lit(0)).alias("athletes"), F.coalesce("negative", F.lit(0)).alias("negative"),
        F.tanh(F.col("wz") / w).alias("pooled_r"), normal_two_sided_p(F.col("wz") / F.sqrt(w)).alias("p"))


def indoor_only_days(daily: DataFrame) -> DataFrame:
    """Active days with no outdoor-type activity."""
    return daily.where(F.col("is_active_day") & F.col("outdoor_activity_count").isNull()).select(
        "athlete_id", "calendar_date", "activity_count", "total_moving_time_min", "location_temp_max_c",
        "precipitation_mm")


def cycling_days(activities: DataFrame, oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Per athlete and local date with a cycling activity: whether any was an outdoor ride, and how many."""
    counted = counted_activities(stage_activities(activities), oldest)
    cyc = counted.where(F.col("activity_type").isin(list(settings.CYCLING_TYPES)))
    return cyc.groupBy("athlete_id", "activity_date").agg(
        F.bool_or(F.col("activity_type") == settings.OUTDOOR_RIDE).alias("went_outside"),
        F.count(F.lit(1)).alias("rides"))


def cycling_day_weather(activities: DataFrame, daily: DataFrame, oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Cycling days with that day's weather and form from the daily mart (left match)."""
    d = daily.select("athlete_id", F.col("calendar_date").alias("activity_date"), "location_temp_max_c",
                     "precipitation_mm", "wind_speed_max_kmh", "tsb")
    return cycling_days(activities, oldest).join(d, ["athlete_id", "activity_date"], "left").select(
        "athlete_id", "activity_date", "went_outside", "rides", "location_temp_max_c", "precipitation_mm",
        "wind_speed_max_kmh", "tsb")


def cycling_outdoor_share(activities: DataFrame, oldest: dt.date = settings.OLDEST) -> DataFrame:
    """How many of each athlete's cycling days included an outdoor ride."""
    return cycling_days(activities, oldest).groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("cycling_days"), F.count_if("went_outside").alias("outdoor_days")
    ).withColumn("outdoor_share", F.col("outdoor_days") / F.col("cycling_days"))


def weekday_activity_rate(daily: DataFrame) -> DataFrame:
    """Share of active days per athlete and weekday (0 = Monday)."""
    return daily.groupBy("athlete_id", weekday_index("calendar_date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.count_if("is_active_day").alias("active_days")
    ).withColumn("active_rate", F.col("active_days") / F.col("days"))


def activity_type_counts(diary: DataFrame) -> DataFrame:
    """Activities per athlete and exact type, with each type's share of the athlete's typed activities."""
    g = diary.where(F.col("athlete_id").isNotNull() & F.col("activity_type").isNotNull()).groupBy(
        "athlete_id", "activity_type").agg(F.count(F.lit(1)).alias("activities"))
    total = F.sum("activities").over(Window.partitionBy("athlete_id"))
    return g.withColumn("share", F.col("activities") / total)


def null_profile(datasets: dict[str, DataFrame]) -> DataFrame:
    """Row count and NULL count per column of each dataset."""
    out = None
    for name, df in datasets.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                                                         for i, c in enumerate(cols)])
        stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
        long = agg.selectExpr("_rows", f"stack({len(cols)}, {stack}) as (column_name, nulls)").select(
            F.lit(name).alias("dataset"), "column_name", F.col("_rows").alias("rows"), F.col("nulls").cast("long"),
            (F.col("nulls") / F.col("_rows")).alias("null_share"))
        out = long if out is None else out.unionByName(long)
    return out


def describe_daily_metrics(daily: DataFrame, columns: Sequence[str] = (
        "daily_training_load", "ctl", "atl", "tsb", "location_temp_max_c", "location_temp_min_c",
        "total_moving_time_min")) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per athlete and column."""
    def summary(c: str):
        v = F.col(c).cast("double")
        return F.struct(
            F.lit(c).alias("column_name"), F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"), F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
            F.max(v).alias("max"))

    # All columns are summarised in one row per athlete, which then becomes one row per column.
    agg = daily.groupBy("athlete_id").agg(F.array(*[summary(c) for c in columns]).alias("all")).select(
        "athlete_id", F.inline("all"))
    return agg.select("athlete_id", "column_name", "count", "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                      F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"), "max")


def weekly_target_attainment(weekly: DataFrame) -> DataFrame:
    """Per week, metric and status: athletes in that status and their share of athletes tracked that week."""
    long = weekly.selectExpr(
        "week_start", "stack(2, 'exercise_minutes', exercise_minutes_target_status, "
        "'exercise_calories', exercise_calorie_target_status) as (metric, status)")
    g = long.groupBy("week_start", "metric", "status").agg(F.count(F.lit(1)).alias("athletes"))
    # Every weekly row has one status per metric, so a week's tracked athletes are the sum over its statuses.
    tracked = F.sum("athletes").over(Window.partitionBy("week_start", "metric"))
    return g.select("week_start", "metric", "status", "athletes", (F.col("athletes") / tracked).alias("share"))


# --- diary drill-downs and training breaks ---------------------------------------------

def activities_in_range(diary: DataFrame, athlete_id: str, lo: dt.date, hi: dt.date | None = None) -> DataFrame:
    """An athlete's diary activities with ``lo <= activity_date < hi`` (one day when ``hi`` is omitted)."""
    hi = hi or lo + dt.timedelta(days=1)
    return diary.where((F.col("athlete_id") == athlete_id) & (F.col("activity_date") >= F.lit(lo))
                       & (F.col("activity_date") < F.lit(hi))).select(
        "activity_id", "activity_date", "activity_name", "activity_type", "trainer", "moving_time_min",
        "distance_km", "avg_watts", "weighted_avg_watts", "efficiency_factor")


def training_gaps(activities: DataFrame, min_days: int = settings.MIN_GAP_DAYS,
                  oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Breaks of at least ``min_days`` between consecutive active dates per athlete.

    Active dates are first reduced to distinct (athlete, date) pairs, so the
    window per athlete holds at most one row per calendar day.
    """
    days = counted_activities(stage_activities(activities), oldest).select("athlete_id", "activity_date").distinct()
    prev = F.lag("activity_date").over(Window.partitionBy("athlete_id").orderBy("activity_date"))
    g = days.withColumn("prev", prev).where(F.col("prev").isNotNull())
    g = g.withColumn("gap_days", (F.datediff("activity_date", "prev") - 1).cast("int"))
    return g.where(F.col("gap_days") >= min_days).select(
        "athlete_id", F.date_add("prev", 1).alias("gap_start"), F.date_sub("activity_date", 1).alias("gap_end"),
        "gap_days")


def metric_coverage(diary: DataFrame, metrics: Sequence[str] = settings.COVERAGE_METRICS) -> DataFrame:
    """Per athlete, metric and month: activities recording the metric, with whole-history totals."""
    rows = diary.where(F.col("athlete_id").isNotNull() & F.col("activity_date").isNotNull())
    long = unpivot(rows, ["athlete_id", "activity_date"], metrics).where(F.col("value").isNotNull())
    monthly = long.groupBy("athlete_id", "metric", F.trunc("activity_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("month_count"), F.min("activity_date").alias("_first"),
        F.max("activity_date").alias("_last"))
    w = Window.partitionBy("athlete_id", "metric")
    return monthly.select(
        "athlete_id", "metric", "month", "month_count", F.sum("month_count").over(w).alias("total_count"),
        F.min("_first").over(w).alias("first_date"), F.max("_last").over(w).alias("last_date"))


def label_segments(df: DataFrame, pre=settings.PRE_SEGMENT, post=settings.POST_SEGMENT,
                   date_col: str = "activity_date") -> DataFrame:
    """Add ``segment`` ('pre' or 'post'); rows in neither inclusive range are dropped."""
    d = F.col(date_col)

    def inside(rng):
        lo, hi = rng
        c = d >= F.lit(lo) if lo else F.lit(True)
        return c & (d <= F.lit(hi)) if hi else c

    seg = F.when(inside(pre), F.lit("pre")).when(inside(post), F.lit("post"))
    return df.withColumn("segment", seg).where(F.col("segment").isNotNull())


def _segment_rows(diary: DataFrame, pre, post) -> DataFrame:
    return label_segments(diary.where(F.col("athlete_id").isNotNull()), pre, post)


def segment_means(diary: DataFrame, metrics: Sequence[str] = settings.SEGMENT_METRICS,
                  pre=settings.PRE_SEGMENT, post=settings.POST_SEGMENT) -> DataFrame:
    """Count of non-null values and mean per athlete, metric and segment."""
    long = unpivot(_segment_rows(diary, pre, post), ["athlete_id", "segment"], metrics)
    return long.groupBy("athlete_id", "metric", "segment").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"))


def segment_welch_test(diary: DataFrame, metrics: Sequence[str] = settings.SEGMENT_METRICS,
                       pre=settings.PRE_SEGMENT, post=settings.POST_SEGMENT) -> DataFrame:
    """Welch's unequal-variance t-test of before-break against after-break values."""
    long = unpivot(_segment_rows(diary, pre, post), ["athlete_id", "segment"], metrics).where(F.col("value").isNotNull())

    def on(seg, agg):
        return agg(F.when(F.col("segment") == seg, F.col("value")))

    g = long.groupBy("athlete_id", "metric").agg(
        on("pre", F.count).alias("n_pre"), on("post", F.count).alias("n_post"),
        on("pre", F.avg).alias("m1"), on("post", F.avg).alias("m2"),
        on("pre", F.var_samp).alias("v1"), on("post", F.var_samp).alias("v2"))
    g = g.where((F.col("n_pre") >= 1) & (F.col("n_post") >= 1))
    n1, n2 = F.col("n_pre"), F.col("n_post")
    a, b = F.col("v1") / n1, F.col("v2") / n2
    ok = (n1 >= 2) & (n2 >= 2) & ((F.col("v1") > 0) | (F.col("v2") > 0))
    t = F.when(ok, (F.col("m1") - F.col("m2")) / F.sqrt(a + b))
    df = F.when(ok, F.pow(a + b, 2) / (F.pow(a, 2) / (n1 - 1) + F.pow(b, 2) / (n2 - 1)))
    g = g.select("athlete_id", "metric", "n_pre", "n_post", t.alias("t"), df.alias("df"))
    return g.withColumn("p", t_two_sided_p(F.col("t"), F.col("df")))


def segment_change(means: DataFrame) -> DataFrame:
    """Percentage change of the mean from before to after the break."""
    g = means.groupBy("athlete_id", "metric").agg(
        F.max(F.when(F.col("segment") == "pre", F.col("mean"))).alias("pre_mean"),
        F.max(F.when(F.col("segment") == "post", F.col("mean"))).alias("post_mean"))
    g = g.where(F.col("pre_mean").isNotNull() & F.col("post_mean").isNotNull())
    return g.withColumn("pct_change", F.when(F.col("pre_mean") != 0,
                                             100 * (F.col("post_mean") - F.col("pre_mean")) / F.col("pre_mean")))


def _post_rows(diary: DataFrame, pre, post) -> DataFrame:
    return _segment_rows(diary, pre, post).where(F.col("segment") == "post")


def segment_trend_test(diary: DataFrame, metrics: Sequence[str] = settings.SEGMENT_METRICS,
                       pre=settings.PRE_SEGMENT, post=settings.POST_SEGMENT) -> DataFrame:
    """Pearson test of each metric against days since the athlete's first post-break activity (n >= 3)."""
    rows = _post_rows(diary, pre, post)
    start = rows.groupBy("athlete_id").agg(F.min("activity_date").alias("_start"))
    rows = rows.join(start, "athlete_id").withColumn(
        "days_since_start", F.datediff("activity_date", "_start").cast("double"))
    long = unpivot(rows, ["athlete_id", "days_since_start"], metrics)
    return pearson_test(long, "days_since_start", "value", keys=("athlete_id", "metric")).where(F.col("n") >= 3)


def segment_monthly_means(diary: DataFrame, pre=settings.PRE_SEGMENT, post=settings.POST_SEGMENT) -> DataFrame:
    """Monthly means of the segment metrics after the break."""
    rows = _post_rows(diary, pre, post)
    return rows.groupBy("athlete_id", F.trunc("activity_date", "month").alias("month")).agg(
        F.avg("efficiency_factor").alias("mean_efficiency_factor"), F.avg("decoupling").alias("mean_decoupling"),
        F.avg("weighted_avg_watts").alias("mean_weighted_avg_watts"))


def power_confound_check(diary: DataFrame, metrics: Sequence[str] = settings.CONFOUND_METRICS,
                         pre=settings.PRE_SEGMENT, post=settings.POST_SEGMENT) -> DataFrame:
    """Session length, intensity and load before and after the break, on activities with power data."""
    rows = _segment_rows(diary.where(F.col("weighted_avg_watts").isNotNull()), pre, post)
    long = unpivot(rows, ["athlete_id", "segment"], metrics)
    return long.groupBy("athlete_id", "metric", "segment").agg(
        F.count(F.lit(1)).alias("activities"), F.count("value").alias("n"), F.avg("value").alias("mean"))


def break_effect_study(diary: DataFrame, min_days: int = settings.MIN_GAP_DAYS, as_of: dt.date = settings.AS_OF,
                       oldest: dt.date = settings.OLDEST, metrics: Sequence[str] = settings.STUDY_METRICS) -> DataFrame:
    """Paired t-test over athletes of each metric's mean before against after a training break.

    Breaks of at least ``min_days`` days cut an athlete's activities into stretches.  A break counts for a metric that
    both neighbouring stretches recorded.  Each athlete enters with the average over their breaks.
    """
    rows = diary.where(F.col("athlete_id").isNotNull() & F.col("activity_date").between(F.lit(oldest), F.lit(as_of)))
    totals = {f"{f}_{m}": (m, agg) for m in metrics for f, agg in (("sum", F.sum), ("n", F.count))}
    days = rows.groupBy("athlete_id", "activity_date").agg(*[agg(m).alias(c) for c, (m, agg) in totals.items()])
    by_date = Window.partitionBy("athlete_id").orderBy("activity_date")
    pause = F.datediff("activity_date", F.lag("activity_date").over(by_date)) - 1
    stretches = days.withColumn("opens", F.coalesce((pause >= min_days).cast("int"), F.lit(0))).withColumn(
        "stretch", F.sum("opens").over(by_date)).groupBy("athlete_id", "stretch").agg(*[F.sum(c).alias(c) for c in totals])
    means = stretches.select("athlete_id", "stretch", *[
        F.when(F.col(f"n_{m}") > 0, F.col(f"sum_{m}") / F.col(f"n_{m}")).alias(m) for m in metrics])
    earlier = Window.partitionBy("athlete_id", "metric").orderBy("stretch")
    pairs = unpivot(means, ["athlete_id", "stretch"], metrics, value="after").withColumn(
        "before", F.lag("after").over(earlier)).where("before is not null and after is not null")
    athletes = pairs.groupBy("athlete_id", "metric").agg(
        F.count(F.lit(1)).alias("breaks"), F.avg("before").alias("before"), F.avg("after").alias("after"),
        F.avg(F.col("after") - F.col("before")).alias("change"))
    found = athletes.groupBy("metric").agg(
        F.sum("breaks").alias("breaks"), F.count(F.lit(1)).alias("athletes"), F.avg("before").alias("mean_before"),
        F.avg("after").alias("mean_after"), F.avg("change").alias("mean_change"), F.stddev_samp("change").alias("s"))
    every = diary.sparkSession.createDataFrame([(m,) for m in metrics], "metric string").join(found, "metric", "left")
    n = F.coalesce("athletes", F.lit(0))
    t = F.when((n > 1) & (F.col("s") > 0), F.col("mean_change") / (F.col("s") / F.sqrt(n)))
    return every.select("metric", F.coalesce("breaks", F.lit(0)).alias("breaks"), n.alias("athletes"), "mean_before",
                        "mean_after", "mean_change", t.alias("t"), t_two_sided_p(t, (n - 1).cast("double")).alias("p"))
