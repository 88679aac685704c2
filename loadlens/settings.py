"""Default parameters and session-level helpers.

The defaults are the values the reports are defined with; every operator takes
them as arguments so a caller can move the reporting date or the time
constants without touching code.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Reporting date that replaces "today" and the earliest local date that counts.
AS_OF = _dt.date(2027, 1, 6)
OLDEST = _dt.date(2000, 1, 1)
# Load time stamped on rows touched by an ingest run; time-zone aware so it is
# the same instant whatever the driver's local zone.
NOW = _dt.datetime(2027, 1, 6, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Exponential time constants, in days, of fitness (CTL) and fatigue (ATL).
CTL_DAYS = 42
ATL_DAYS = 7

# Activity types treated as outdoor, and as cycling.
OUTDOOR_TYPES = ("Ride", "Run", "TrailRun")
CYCLING_TYPES = ("Ride", "VirtualRide")
OUTDOOR_RIDE = "Ride"

# Training-break analysis: the segment before and after the break.
PRE_SEGMENT = (_dt.date(2025, 9, 1), _dt.date(2025, 12, 31))
POST_SEGMENT = (_dt.date(2026, 3, 1), None)
SEGMENT_METRICS = ("efficiency_factor", "decoupling", "weighted_avg_watts")
CONFOUND_METRICS = ("moving_time_min", "intensity", "training_load")
STUDY_METRICS = SEGMENT_METRICS + ("intensity", "training_load", "moving_time_min")
COVERAGE_METRICS = ("efficiency_factor", "decoupling", "weighted_avg_watts", "avg_watts", "avg_heartrate")

# Rows of weather (one per location and day) that are broadcast, about 10 MB; more are shuffled.
BROADCAST_WEATHER_DAYS = 200_000

HOLDOUT_DAYS = 90
MIN_GAP_DAYS = 14

KEYS = ("athlete_id",)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder named by ``spark.checkpoint.dir``.

    Versioned tables, streaming progress and rejects live below it.  The
    setting belongs to the cluster; callers that run without it (tests) set it
    on the session before calling.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; loadlens needs a shared folder for its tables")
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Folder for tables written by jobs: ``loadlens.warehouse`` or below the checkpoint folder."""
    root = spark.conf.get("loadlens.warehouse", None)
    return (root or checkpoint_root(spark) + "/loadlens").rstrip("/")


def run_id() -> str:
    """A fresh identifier for one run's output folders."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
