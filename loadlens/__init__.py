"""loadlens: training-load analytics for many athletes on Spark.

The package turns landed exercise, weather and body-measurement tables into a
daily fitness/fatigue/form series, period reports against targets, data-quality
checks, statistical tests and forecast backtests.  Every operator takes and
returns DataFrames keyed by athlete so the work spreads across a cluster.

Layout:

* ``sources``   - declared-schema readers, payload parsing, versioned sinks.
* ``functions`` - column helpers (exact rounding, target status, p-values).
* ``operators`` - the DataFrame operators (staging, series, marts, stats ...).
* ``plans``     - jobs that read a folder of tables and compose operators.
* ``streaming`` - Structured Streaming ingest that survives restarts.
"""

__all__ = ["settings"]
