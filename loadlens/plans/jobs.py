"""One job per report.  Each takes ``(spark, base)`` - ``base`` being the folder
that holds the landed tables - plus keyword parameters with the reports'
defaults, and returns a DataFrame.

Jobs whose result is a published table (the load series and the marts) write
it as a new version below the session's warehouse folder and return the
written table.

Keywords shared by many jobs:

- ``as_of``, ``oldest``: the reporting date and the earliest local date that counts.
- ``stored=True``: reports read the latest published daily mart instead of building it.
- ``carry_on=True``: ingest starts from the latest published version of its table, where there is one,
  so what earlier runs merged is kept; otherwise it starts from the table in ``base``.
- ``pre``, ``post``: the inclusive date ranges before and after a training break.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens import settings
from loadlens.operators import analysis, backtest, body, export, forecast, marts, quality, series, staging, upsert
from loadlens.sources import payloads as payload_parsing
from loadlens.sources.sinks import VersionedTable, keep, read_published, write_table
from loadlens.sources.tables import Tables
from loadlens.sources.targets import validated_targets


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def _origin(base: str, as_of: dt.date, oldest: dt.date) -> str:
    """Name of what a published table was built from, so that reports never read one of other inputs."""
    return hashlib.sha256(f"{base.rstrip('/')} {as_of} {oldest}".encode()).hexdigest()[:16]


def _published(spark: SparkSession, name: str, build, base: str, as_of: dt.date, oldest: dt.date) -> DataFrame:
    """The table as last published from these inputs; built and published first if it never was."""
    stored = VersionedTable(spark, f"{settings.warehouse_root(spark)}/{name}").read(_origin(base, as_of, oldest))
    return build(spark, base, as_of, oldest) if stored is None else stored


def _publish(spark, df: DataFrame, name: str, write: bool, origin: str | None = None) -> DataFrame:
    if not write:
        return df
    if name in quality.MART_KEYS:  # files hold their rows in key order, so readers of one athlete or month skip most
        df = df.sortWithinPartitions(*quality.MART_KEYS[name])
    return write_table(spark, df, name, origin=origin)


def _start(spark: SparkSession, base: str, name: str, carry_on: bool) -> DataFrame:
    """The table an ingest run merges into."""
    published = VersionedTable(spark, f"{settings.warehouse_root(spark)}/{name}").read() if carry_on else None
    return getattr(_t(spark, base), name) if published is None else published


# --- staging -----------------------------------------------------------------

def stage_activities(spark: SparkSession, base: str) -> DataFrame:
    """Landed activities in analysis units."""
    return staging.stage_activities(_t(spark, base).activity_landed)


def stage_weather(spark: SparkSession, base: str) -> DataFrame:
    """Weather days of each athlete's home location."""
    t = _t(spark, base)
    return staging.stage_weather(t.weather_landed, t.athletes)


def stage_body_log(spark: SparkSession, base: str) -> DataFrame:
    """The body log's analysis columns."""
    return staging.stage_body_log(_t(spark, base).body_log)


def activity_diary(spark: SparkSession, base: str) -> DataFrame:
    """Activity diary, newest first."""
    return staging.activity_diary(_t(spark, base).activity_landed)


def validated_target_bands(spark: SparkSession, base: str) -> DataFrame:
    """Target bands with the one-band-per-metric-and-period check."""
    return validated_targets(_t(spark, base).targets)


# --- series and marts ----------------------------------------------------------

def load_seed_state(spark: SparkSession, base: str, oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Starting CTL/ATL per athlete."""
    return series.load_seed_state(_t(spark, base).activity_landed, oldest)


def load_series(spark: SparkSession, base: str, as_of: dt.date = settings.AS_OF,
                oldest: dt.date = settings.OLDEST, write: bool = True) -> DataFrame:
    """Daily load, CTL, ATL, TSB per athlete; published as a fully rebuilt table."""
    df = series.load_series(_t(spark, base).activity_landed, as_of, oldest)
    return _publish(spark, df, "load_series", write, _origin(base, as_of, oldest))


def load_series_by_zone(spark: SparkSession, base: str, as_of: dt.date = settings.AS_OF,
                        oldest: dt.date = settings.OLDEST, write: bool = True) -> DataFrame:
    """The load series with days cut by home time zone; published as a fully rebuilt table."""
    t = _t(spark, base)
    df = series.load_series_by_zone(t.activity_landed, t.athletes, as_of, oldest)
    return _publish(spark, df, "load_series_by_zone", write)


def build_daily(spark: SparkSession, base: str, as_of: dt.date = settings.AS_OF,
                oldest: dt.date = settings.OLDEST) -> DataFrame:
    """The daily mart as a lazy plan (not written)."""
    t = _t(spark, base)
    return marts.daily_mart(t.activity_landed, t.weather_landed, t.athletes, t.body_log, t.targets, as_of, oldest)


def daily_mart(spark: SparkSession, base: str, as_of: dt.date = settings.AS_OF,
               oldest: dt.date = settings.OLDEST, write: bool = True) -> DataFrame:
    """One wide row per athlete and day; published as a fully rebuilt table."""
    return _publish(spark, build_daily(spark, base, as_of, oldest), "daily_mart", write, _origin(base, as_of, oldest))


def weekly_mart(spark: SparkSession, base: str, as_of: dt.date = settings.AS_OF,
                oldest: dt.date = settings.OLDEST, write: bool = True) -> DataFrame:
    """Weekly rollup against weekly targets; published as a fully rebuilt table."""
    t = _t(spark, base)
    df = marts.weekly_mart(build_daily(spark, base, as_of, oldest), t.targets)
    return _publish(spark, df, "weekly_mart", write)


def monthly_mart(spark: SparkSession, base: str, as_of: dt.date = settings.AS_OF,
                 oldest: dt.date = settings.OLDEST, write: bool = True) -> DataFrame:
    """Monthly rollup against monthly targets; published as a fully rebuilt table."""
    t = _t(spark, base)
    df = marts.monthly_mart(build_daily(spark, base, as_of, oldest), t.targets)
    return _publish(spark, df, "monthly_mart", write)


def yearly_mart(spark: SparkSession, base: str, as_of: dt.date = settings.AS_OF,
                oldest: dt.date = settings.OLDEST, write: bool = True) -> DataFrame:
    """Year in review per athlete; published as a fully rebuilt table."""
    t = _t(spark, base)
    df = marts.yearly_mart(build_daily(spark, base, as_of, oldest), t.activity_landed, oldest)
    return _publish(spark, df, "yearly_mart", write)


# --- ingest ----------------------------------------------------------------------

def parse_activity_payloads(spark: SparkSession, base: str, oldest: dt.date = settings.OLDEST,
                            newest: dt.date = settings.AS_OF) -> DataFrame:
    """Typed activity records from the fetched payloads."""
    return payload_parsing.parse_activity_payloads(_t(spark, base).activity_payloads, oldest, newest)


def quarantine_activity_payloads(spark: SparkSession, base: str, write: bool = True) -> DataFrame:
    """Rejected payloads and elements with their reason, written as a rejects table."""
    df = payload_parsing.quarantine_activity_payloads(_t(spark, base).activity_payloads)
    return _publish(spark, df, "activity_rejects", write)


def ingest_activities(spark: SparkSession, base: str, now: dt.datetime = settings.NOW,
                      oldest: dt.date = settings.OLDEST, newest: dt.date = settings.AS_OF,
                      write: bool = True, carry_on: bool = False) -> DataFrame:
    """Upsert fetched activities into a new version of the landed table; rejects are written beside it."""
    t = _t(spark, base)
    landed = _start(spark, base, "activity_landed", carry_on)
    if not write:
        return upsert.ingest_activities(landed, t.activity_payloads, now, oldest, newest)
    # Bodies are parsed once; the checkpointed classification feeds both the rejects and the upsert.
    classified = payload_parsing.classify_activity_payloads(t.activity_payloads).checkpoint()
    _publish(spark, payload_parsing.rejects_of(classified), "activity_rejects", True)
    batch = upsert.reduce_activity_records(payload_parsing.records_of(classified, oldest, newest)).checkpoint()
    merged = upsert.apply_activity_batch(landed, batch, now)
    return write_table(spark, merged, "activity_landed", check=quality.refuse_bad_keys(["activity_id"]))


def explode_weather_payloads(spark: SparkSession, base: str, write: bool = True) -> DataFrame:
    """One row per weather fetch and day; fetches that cannot be exploded are written as rejects."""
    fetches = _t(spark, base).weather_payloads
    if write:
        _publish(spark, payload_parsing.quarantine_weather_payloads(fetches), "weather_rejects", True)
    return payload_parsing.explode_weather_payloads(fetches)


def ingest_weather(spark: SparkSession, base: str, now: dt.datetime = settings.NOW, write: bool = True,
                   carry_on: bool = False) -> DataFrame:
    """Upsert fetched weather days into a new version of the landed table; bad fetches are quarantined."""
    t = _t(spark, base)
    landed = _start(spark, base, "weather_landed", carry_on)
    if not write:
        return upsert.ingest_weather(landed, t.weather_payloads, now)
    batch = upsert.reduce_weather_days(payload_parsing.explode_weather_payloads(t.weather_payloads)).checkpoint()
    merged = upsert.apply_weather_batch(landed, batch, now)
    _publish(spark, payload_parsing.quarantine_weather_payloads(t.weather_payloads), "weather_rejects", True)
    return write_table(spark, merged, "weather_landed", check=quality.refuse_bad_keys(["location_id", "weather_date"]))


def weather_request_windows(spark: SparkSession, base: str, as_of: dt.date = settings.AS_OF,
                            oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Date range each weather location must cover."""
    t = _t(spark, base)
    return quality.weather_request_windows(t.activity_landed, t.athletes, as_of, oldest)


def missing_weather_days(spark: SparkSession, base: str, as_of: dt.date = settings.AS_OF,
                         oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Dates inside each location's window that the landed weather lacks."""
    t = _t(spark, base)
    return quality.missing_weather_days(t.activity_landed, t.athletes, t.weather_landed, as_of, oldest)


def validate_body_entries(spark: SparkSession, base: str, write: bool = True) -> DataFrame:
    """Accepted readings or reject reasons for typed-in body entries; rejects written with their texts."""
    v = body.validate_body_entries(_t(spark, base).body_entries)
    if write:
        _publish(spark, v.where(~v.accepted), "body_entry_rejects", True)
    return v.select(*body.VALIDATED_COLUMNS)


def ingest_body_entries(spark: SparkSession, base: str, write: bool = True, carry_on: bool = False) -> DataFrame:
    """Upsert accepted body entries into a new version of the body log."""
    t = _t(spark, base)
    v = body.validate_body_entries(t.body_entries)
    merged = upsert.upsert_body_log(_start(spark, base, "body_log", carry_on), v.where(v.accepted))
    if not write:
        return merged
    _publish(spark, v.where(~v.accepted), "body_entry_rejects", True)
    return write_table(spark, merged, "body_log", check=quality.refuse_bad_keys(["athlete_id", "log_date"]))


def conform_body_log(spark: SparkSession, base: str) -> DataFrame:
    """Legacy body log conformed and combined with the current one."""
    t = _t(spark, base)
    return body.conform_body_log(t.body_log, t.body_log_legacy)


def ingest_reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Reject counts by source and reason."""
    t = _t(spark, base)
    return quality.ingest_reject_summary(
        payload_parsing.quarantine_activity_payloads(t.activity_payloads),
        payload_parsing.quarantine_weather_payloads(t.weather_payloads),
        body.validate_body_entries(t.body_entries))


# --- quality ---------------------------------------------------------------------

def out_of_range_activities(spark: SparkSession, base: str, oldest: dt.date = settings.OLDEST,
                            as_of: dt.date = settings.AS_OF) -> DataFrame:
    """Landed activities outside the accepted date range."""
    return quality.out_of_range_activities(_t(spark, base).activity_landed, oldest, as_of)


def overlapping_recordings(spark: SparkSession, base: str) -> DataFrame:
    """Activities of one athlete recorded at the same time, whose load counts twice."""
    return quality.overlapping_recordings(_t(spark, base).activity_landed)


def raw_constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    """Declared-constraint violations of the landed tables."""
    t = _t(spark, base)
    return quality.raw_constraint_violations(t.activity_landed, t.weather_landed, t.body_log)


def source_freshness(spark: SparkSession, base: str, now: dt.datetime = settings.NOW) -> DataFrame:
    """Age of each source's newest load."""
    t = _t(spark, base)
    return quality.source_freshness(t.activity_landed, t.weather_landed, t.body_log, now)


def all_marts(spark: SparkSession, base: str, as_of: dt.date = settings.AS_OF,
              oldest: dt.date = settings.OLDEST) -> dict[str, DataFrame]:
    """Plans of every mart over the landed tables."""
    t = _t(spark, base)
    return marts_from(t.activity_landed, t.weather_landed, t.athletes, t.body_log, t.targets, as_of, oldest)


def mart_key_tests(spark: SparkSession, base: str, as_of: dt.date = settings.AS_OF,
                   oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Key tests of every mart; empty when all pass."""
    return quality.mart_key_tests(all_marts(spark, base, as_of, oldest))


def reconcile_provider_load(spark: SparkSession, base: str, as_of: dt.date = settings.AS_OF,
                            oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Computed against provider CTL/ATL, by single- and multi-activity days."""
    t = _t(spark, base)
    return quality.reconcile_provider_load(t.activity_landed, series.load_series(t.activity_landed, as_of, oldest),
                                           oldest)


# --- analysis --------------------------------------------------------------------

def _form(spark, base, as_of=settings.AS_OF, oldest=settings.OLDEST) -> DataFrame:
    t = _t(spark, base)
    return analysis.activity_form(t.activity_landed, series.load_series(t.activity_landed, as_of, oldest))


def activity_form(spark: SparkSession, base: str, **build) -> DataFrame:
    """Each activity with its day's TSB, CTL and ATL."""
    return _form(spark, base, **build)


def form_vs_efficiency(spark: SparkSession, base: str, **build) -> DataFrame:
    """Per-athlete Pearson test of TSB against efficiency factor."""
    return analysis.form_vs_efficiency(_form(spark, base, **build))


def form_vs_efficiency_pooled(spark: SparkSession, base: str, **build) -> DataFrame:
    """Pooled Pearson test of TSB against efficiency factor."""
    return analysis.form_vs_efficiency(_form(spark, base, **build), pooled=True)


def speed_residuals(spark: SparkSession, base: str, **build) -> DataFrame:
    """Speed and TSB residuals after each athlete's line on elevation gain.

    The activity rows feed both the per-athlete fit and the residuals, so they
    are checkpointed once rather than recomputing the load series per branch.
    """
    return analysis.speed_residuals(_form(spark, base, **build).checkpoint())


def form_vs_speed_partial(spark: SparkSession, base: str, **build) -> DataFrame:
    """Raw and elevation-controlled correlation of speed with TSB."""
    return analysis.form_vs_speed_partial(_form(spark, base, **build))


def pooled_findings(spark: SparkSession, base: str, as_of: dt.date = settings.AS_OF,
                    oldest: dt.date = settings.OLDEST) -> DataFrame:
    """All athletes' correlations combined into one answer per research question.

    Reads the load series and the daily mart as published for the same inputs, and builds them only if they never were.
    """
    days = _published(spark, "load_series", load_series, base, as_of, oldest)
    form = analysis.activity_form(_t(spark, base).activity_landed, days)
    return analysis.pooled_findings(analysis.athlete_correlations(
        form, _published(spark, "daily_mart", daily_mart, base, as_of, oldest)))


def required_sample_size(spark: SparkSession, base: str, **build) -> DataFrame:
    """Sample size needed to detect each athlete's TSB-efficiency correlation."""
    return analysis.required_sample_size(analysis.form_vs_efficiency(_form(spark, base, **build)))


def daily_rows(spark: SparkSession, base: str, as_of: dt.date = settings.AS_OF, oldest: dt.date = settings.OLDEST,
               stored: bool = False) -> DataFrame:
    """The daily mart a report works on: built from the landed tables, or the published one when ``stored``."""
    return read_published(spark, "daily_mart") if stored else build_daily(spark, base, as_of, oldest)


def activity_vs_temperature(spark: SparkSession, base: str, **build) -> DataFrame:
    """Point-biserial test of active days against temperature."""
    return analysis.activity_vs_temperature(daily_rows(spark, base, **build))


def rain_activity_crosstab(spark: SparkSession, base: str, **build) -> DataFrame:
    """Days by rain day and active day."""
    return analysis.rain_activity_crosstab(daily_rows(spark, base, **build))


def rain_activity_chi2(spark: SparkSession, base: str, **build) -> DataFrame:
    """Yates-corrected chi-square test of rain days against active days."""
    return analysis.rain_activity_chi2(daily_rows(spark, base, **build))


def rain_active_rate(spark: SparkSession, base: str, **build) -> DataFrame:
    """Active rate on rainy and dry days."""
    return analysis.rain_active_rate(daily_rows(spark, base, **build))


def indoor_only_days(spark: SparkSession, base: str, **build) -> DataFrame:
    """Active days without an outdoor-type activity."""
    return analysis.indoor_only_days(daily_rows(spark, base, **build))


def cycling_day_weather(spark: SparkSession, base: str, **build) -> DataFrame:
    """Cycling days with weather and form."""
    return analysis.cycling_day_weather(
        _t(spark, base).activity_landed, daily_rows(spark, base, **build), build.get("oldest", settings.OLDEST))


def cycling_outdoor_share(spark: SparkSession, base: str, oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Share of cycling days with an outdoor ride."""
    return analysis.cycling_outdoor_share(_t(spark, base).activity_landed, oldest)


def weekday_activity_rate(spark: SparkSession, base: str, **build) -> DataFrame:
    """Active rate per weekday."""
    return analysis.weekday_activity_rate(daily_rows(spark, base, **build))


def activity_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Activities per athlete and type."""
    return analysis.activity_type_counts(staging.activity_diary(_t(spark, base).activity_landed, ordered=False))


def null_profile(spark: SparkSession, base: str, **build) -> DataFrame:
    """NULL counts per column of the diary and the daily mart."""
    return analysis.null_profile({
        "activity_diary": staging.activity_diary(_t(spark, base).activity_landed, ordered=False),
        "daily_mart": daily_rows(spark, base, **build)})


def describe_daily_metrics(spark: SparkSession, base: str, **build) -> DataFrame:
    """Summary statistics of daily metrics per athlete."""
    return analysis.describe_daily_metrics(daily_rows(spark, base, **build))


def weekly_target_attainment(spark: SparkSession, base: str, **build) -> DataFrame:
    """Athletes below, within and above weekly targets, per week."""
    return analysis.weekly_target_attainment(marts.weekly_mart(daily_rows(spark, base, **build), _t(spark, base).targets))


def activities_in_range(spark: SparkSession, base: str, athlete_id: str = "a1000001",
                        lo: dt.date = dt.date(2026, 1, 1), hi: dt.date | None = None) -> DataFrame:
    """Drill-down into one athlete's diary over a half-open date range (one day when ``hi`` is None)."""
    diary = staging.activity_diary(_t(spark, base).activity_landed, ordered=False)
    return analysis.activities_in_range(diary, athlete_id, lo, hi)


def training_gaps(spark: SparkSession, base: str, min_days: int = settings.MIN_GAP_DAYS,
                  oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Breaks between consecutive active dates."""
    return analysis.training_gaps(_t(spark, base).activity_landed, min_days, oldest)


def _diary(spark, base):
    return staging.activity_diary(_t(spark, base).activity_landed, ordered=False)


def metric_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Coverage of power and heart-rate metrics per athlete and month."""
    return analysis.metric_coverage(_diary(spark, base))


def segment_means(spark: SparkSession, base: str, **ranges) -> DataFrame:
    """Metric means before and after the training break."""
    return analysis.segment_means(_diary(spark, base), **ranges)


def segment_welch_test(spark: SparkSession, base: str, **ranges) -> DataFrame:
    """Welch's t-test of before against after the break."""
    return analysis.segment_welch_test(_diary(spark, base), **ranges)


def segment_change(spark: SparkSession, base: str, **ranges) -> DataFrame:
    """Percentage change of metric means across the break."""
    return analysis.segment_change(analysis.segment_means(_diary(spark, base), **ranges))


def segment_trend_test(spark: SparkSession, base: str, **ranges) -> DataFrame:
    """Trend of metrics after the break."""
    return analysis.segment_trend_test(_diary(spark, base), **ranges)


def segment_monthly_means(spark: SparkSession, base: str, **ranges) -> DataFrame:
    """Monthly metric means after the break."""
    return analysis.segment_monthly_means(_diary(spark, base), **ranges)


def break_effect_study(spark: SparkSession, base: str, min_days: int = settings.MIN_GAP_DAYS,
                       as_of: dt.date = settings.AS_OF) -> DataFrame:
    """Whether performance and habits change across training breaks, tested over all athletes."""
    return analysis.break_effect_study(_diary(spark, base), min_days, as_of)


def power_confound_check(spark: SparkSession, base: str, **ranges) -> DataFrame:
    """Session length, intensity and load across the break on activities with power."""
    return analysis.power_confound_check(_diary(spark, base), **ranges)


# --- backtests -------------------------------------------------------------------

def holdout_summary(spark: SparkSession, base: str, holdout_days: int = settings.HOLDOUT_DAYS, **build) -> DataFrame:
    """Test period size and active rates per athlete."""
    return backtest.holdout_summary(daily_rows(spark, base, **build), holdout_days)


def load_baseline_predictions(spark: SparkSession, base: str, holdout_days: int = settings.HOLDOUT_DAYS, **build) -> DataFrame:
    """Naive load forecasts per athlete and day."""
    return backtest.load_baseline_predictions(daily_rows(spark, base, **build), holdout_days)


def load_backtest_mae(spark: SparkSession, base: str, holdout_days: int = settings.HOLDOUT_DAYS, **build) -> DataFrame:
    """Mean absolute error of each load baseline over the test period."""
    return backtest.load_backtest_mae(backtest.load_baseline_predictions(daily_rows(spark, base, **build), holdout_days))


def activity_baseline_predictions(spark: SparkSession, base: str,
                                  holdout_days: int = settings.HOLDOUT_DAYS, **build) -> DataFrame:
    """Naive active-day forecasts per athlete and day."""
    return backtest.activity_baseline_predictions(daily_rows(spark, base, **build), holdout_days)


def activity_backtest_scores(spark: SparkSession, base: str, holdout_days: int = settings.HOLDOUT_DAYS, **build) -> DataFrame:
    """Accuracy, precision, recall and F1 of each activity baseline."""
    return backtest.activity_backtest_scores(backtest.activity_baseline_predictions(daily_rows(spark, base, **build), holdout_days))


# --- forecasts -------------------------------------------------------------------

MODEL = "load_forecast_model"


def forecast_training_load(spark: SparkSession, base: str, holdout_days: int = settings.HOLDOUT_DAYS, **build) -> DataFrame:
    """Training load of every test day as forecast by a model learned from all athletes' earlier days.

    The model is saved for ``upcoming_training_load``, and its errors are published beside those of the naive forecasts as
    ``load_forecast_errors``.
    """
    days = forecast.labelled_days(daily_rows(spark, base, **build), holdout_days).checkpoint()
    model = forecast.fit(days)
    forecasts = forecast.predict(model, days)
    if model is not None:
        table, version = VersionedTable(spark, f"{settings.warehouse_root(spark)}/{MODEL}"), settings.run_id()
        model.save(f"{table.root}/v={version}")
        table.publish(version)
        write_table(spark, forecast.errors(forecasts), "load_forecast_errors")
    return forecasts.where("in_test").select("athlete_id", "calendar_date", "actual", "predicted")


def upcoming_training_load(spark: SparkSession, base: str, as_of: dt.date = settings.AS_OF,
                           oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Every athlete's load forecast for the day after ``as_of``, by the model saved last."""
    path = VersionedTable(spark, f"{settings.warehouse_root(spark)}/{MODEL}").current_path()
    if path is None:
        raise LookupError("no forecast model is saved; run forecast_training_load first")
    day = as_of + dt.timedelta(days=1)
    days = forecast.with_features(build_daily(spark, base, day, oldest)).where(F.col("calendar_date") == F.lit(day))
    return forecast.predict(forecast.PipelineModel.load(path), days).select("athlete_id", "calendar_date", "predicted")


# --- export ----------------------------------------------------------------------

def _export_sets(m: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {"daily": m["daily_mart"], "weekly": m["weekly_mart"], "monthly": m["monthly_mart"],
            "yearly": m["yearly_mart"], "activities": m["activity_diary"]}


def _write_dashboards(spark: SparkSession, m: dict[str, DataFrame]) -> tuple[str, DataFrame]:
    """Write the dashboard files of marts that pass their key tests; gives the run's folder and the datasets written."""
    if not quality.mart_key_tests(m).isEmpty():
        raise ValueError("key tests failed; dashboards not published")
    folder = f"{settings.warehouse_root(spark)}/dashboards/{settings.run_id()}"
    return folder, export.write_dashboard_files(_export_sets(m), f"{folder}/files")


def export_dashboard_json(spark: SparkSession, base: str, write: bool = True, as_of: dt.date = settings.AS_OF,
                          oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Per athlete and dataset, the mart rows as an ordered JSON array; files written only when key tests pass."""
    m = all_marts(spark, base, as_of, oldest)
    if write:
        _write_dashboards(spark, m)
    return export.export_dashboard_json(_export_sets(m))


def _marts_after_fetches(spark: SparkSession, base: str, now: dt.datetime, as_of: dt.date, oldest: dt.date) -> dict[str, DataFrame]:
    """Every mart as it is once the fetched payloads are applied."""
    t = _t(spark, base)
    # Both joins of an upsert read the reduced batch, and several marts the merged tables, so these are written once.
    records = payload_parsing.parse_activity_payloads(t.activity_payloads, oldest, as_of)
    batch = keep(upsert.reduce_activity_records(records), "activity_batch")
    acts = keep(upsert.apply_activity_batch(t.activity_landed, batch, now).drop("raw_json"), "activities")  # no mart reads it
    days = payload_parsing.explode_weather_payloads(t.weather_payloads)
    batch = keep(upsert.reduce_weather_days(days), "weather_batch")
    weather = keep(upsert.apply_weather_batch(t.weather_landed, batch, now).drop("raw_json"), "weather")
    return marts_from(acts, weather, t.athletes, t.body_log, t.targets, as_of, oldest)


def changed_exports(spark: SparkSession, base: str, now: dt.datetime = settings.NOW, as_of: dt.date = settings.AS_OF,
                    oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Athlete datasets that change when the fetched payloads are applied."""
    after = _marts_after_fetches(spark, base, now, as_of, oldest)
    return export.changed_exports(_export_sets(all_marts(spark, base, as_of, oldest)), _export_sets(after))


def export_manifest(spark: SparkSession, base: str, now: dt.datetime = settings.NOW, as_of: dt.date = settings.AS_OF,
                    oldest: dt.date = settings.OLDEST) -> DataFrame:
    """Apply the fetched payloads, write the dashboards, and list them with their sizes and whether they changed.

    The list is written beside the files and after all of them, so consumers that find one can fetch what it names.
    """
    after = _marts_after_fetches(spark, base, now, as_of, oldest)
    folder, files = _write_dashboards(spark, after)
    changes = export.changed_exports(_export_sets(all_marts(spark, base, as_of, oldest)), _export_sets(after))
    export.manifest(files, changes, now).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def marts_from(activities: DataFrame, weather: DataFrame, athletes: DataFrame, body_log: DataFrame,
               targets: DataFrame, as_of: dt.date = settings.AS_OF, oldest: dt.date = settings.OLDEST):
    """Plans of every mart from given tables.

    The daily mart feeds three rollups, so it is kept in the shared folder
    once instead of being recomputed in every branch.
    """
    daily = keep(marts.daily_mart(activities, weather, athletes, body_log, targets, as_of, oldest), "daily_mart")
    return {
        "load_series": series.load_series(activities, as_of, oldest),
        "daily_mart": daily,
        "weekly_mart": marts.weekly_mart(daily, targets),
        "monthly_mart": marts.monthly_mart(daily, targets),
        "yearly_mart": marts.yearly_mart(daily, activities, oldest),
        "activity_diary": staging.activity_diary(activities, ordered=False),
    }


# --- streams and the scheduled refresh -------------------------------------------

def stream_activity_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Activity payloads applied as a stream; returns the final landed table."""
    from loadlens.streaming import ingest
    return ingest.stream_activity_ingest(spark, base)


def stream_weather_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Weather fetches applied as a stream; returns the final landed table."""
    from loadlens.streaming import ingest
    return ingest.stream_weather_ingest(spark, base)


def stream_body_entries(spark: SparkSession, base: str) -> DataFrame:
    """Body entries validated and applied as a stream; returns the final body log."""
    from loadlens.streaming import ingest
    return ingest.stream_body_entries(spark, base)


def full_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Ingest, rebuild, test and export in one run; returns the published tables and their row counts."""
    from loadlens.plans import refresh
    return refresh.full_refresh(spark, base)
