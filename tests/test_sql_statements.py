"""Each report with an independent SQL statement gives the same rows as the SQL run in DuckDB."""

from __future__ import annotations

import pytest

from loadlens.plans import jobs, sql_statements
from tests.compare import assert_same_rows, duckdb_rows

SQL = sql_statements.all_sql()

JOBS = {
    "validated_targets": jobs.validated_target_bands,
    "ingest_weather": lambda spark, base: jobs.ingest_weather(spark, base, write=False),
    "load_series": lambda spark, base: jobs.load_series(spark, base, write=False),
    "daily_mart": lambda spark, base: jobs.daily_mart(spark, base, write=False),
    "weekly_mart": lambda spark, base: jobs.weekly_mart(spark, base, write=False),
    "monthly_mart": lambda spark, base: jobs.monthly_mart(spark, base, write=False),
    "yearly_mart": lambda spark, base: jobs.yearly_mart(spark, base, write=False),
    "explode_weather_payloads": lambda spark, base: jobs.explode_weather_payloads(spark, base, write=False),
}

# Statements whose floating-point sums run in another order than Spark's get a looser tolerance.
TOLERANCE = {"speed_residuals": 1e-7, "describe_daily_metrics": 1e-7, "load_backtest_mae": 1e-7,
             "reconcile_provider_load": 1e-7}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_dir, name, folder):
    base = f"{data_dir}/{folder}"
    job = JOBS.get(name) or getattr(jobs, name)
    df = job(spark, base)
    cols, rows = duckdb_rows(SQL[name], base)
    tol = TOLERANCE.get(name, 1e-9)
    assert_same_rows(df.collect(), df.columns, rows, cols, rel_tol=tol, abs_tol=tol)
