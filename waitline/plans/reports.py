"""Reports and checks over a table folder; all read-only except the nightly
validation, which writes the day's issues table."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession

from waitline import schemas
from waitline.feeds import normalize
from waitline.operators import audits, forecasts, gaps, hours_draft, landing, operations, profile_review, quality, twins
from waitline.operators import diagnostics as diag
from waitline.operators import schedule as sched
from waitline.session import configure, new_work_dir
from waitline.sources import sinks, tables


def _readings(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return tables.readings(spark, root)


def _checked_day(spark, root, day=None):
    """The day to check: given, or the day before the latest stored date."""
    if day is not None:
        return quality.resolve_day(None, day)
    latest = tables.max_date(spark, root)
    return None if latest is None else latest - _dt.timedelta(days=1)


def observation_counts(spark, root, last_days: int = 2):
    return diag.observation_counts(_readings(spark, root), last_days)


def checkpoint_lifespans(spark, root):
    return diag.checkpoint_lifespans(_readings(spark, root))


def activity_summary(spark, root, since=None):
    return diag.activity_summary(_readings(spark, root), since)


def draft_hours_batch(spark, root, entry_ts="2026-03-01 00:00:00"):
    """The next opening-hours batch as the readings suggest it, to be reviewed."""
    return hours_draft.draft_hours_batch(_readings(spark, root), entry_ts=entry_ts)


def landing_delay(spark, root):
    configure(spark)
    return landing.landing_delay(tables.read_table(spark, root, "landings"), tables.read_table(spark, root, "payloads"))


def twin_series(spark, readings: DataFrame, percent: int = 80):
    """Names of the readings that hold the same series.  The distinct points are
    stored first, because they are read twice."""
    configure(spark)
    points = os.path.join(new_work_dir(spark, "twins"), "points.parquet")
    sinks.replace_table(twins.series_points(readings), points)
    return twins.twin_series(spark.read.parquet(points), percent)


def hourly_coverage(spark, root, since=None):
    return diag.hourly_coverage(_readings(spark, root), since)


def frozen_feed_profile(spark, root, dates=None):
    return diag.frozen_feed_profile(_readings(spark, root), dates)


def dow_hour_profile(spark, root, days: int = 42, floor: int = 5):
    return diag.dow_hour_profile(_readings(spark, root), days, floor)


def closure_profile(spark, root, lane: str = "wait_time", minutes: int = 60):
    return diag.closure_profile(_readings(spark, root), lane, minutes)


def utc_offset_audit(spark, root, dates=None):
    return diag.utc_offset_audit(_readings(spark, root), dates)


def derive_schedule(spark, root):
    return diag.derive_schedule(_readings(spark, root))


def quiet_hours(spark, root, q: float = 0.25):
    return diag.quiet_hours(_readings(spark, root), q)


def audit_closed_hours(spark, root, days: int = 7):
    return diag.audit_closed_hours(_readings(spark, root), tables.hours(spark, root), days)


def compare_series(spark, root, airport="DEN", a="West Security", b="Security Checkpoint"):
    return diag.compare_series(_readings(spark, root), airport, a, b)


def detect_gaps(spark, root, minutes: int = 15):
    return gaps.detect_gaps(_readings(spark, root), minutes=minutes)


def pipeline_gaps(spark, root, minutes: int = 30):
    """Outages of the whole pipeline: no airport at all reported for more
    than ``minutes``."""
    return gaps.detect_gaps_all(_readings(spark, root), minutes=minutes)


def pipeline_gap_summary(spark, root, minutes: int = 30, zone: str = "America/New_York"):
    return gaps.pipeline_gap_summary(_readings(spark, root), minutes, zone)


def audit_feeds(spark, root):
    configure(spark)
    outcomes = normalize.outcomes(tables.read_table(spark, root, "payloads"),
                                  tables.read_table(spark, root, "feed_keys"))
    return audits.audit_feeds(_readings(spark, root), outcomes, tables.read_table(spark, root, "attempts"),
                              tables.read_table(spark, root, "run_log"))


def audit_schedule_names(spark, root):
    return audits.audit_schedule_names(_readings(spark, root), tables.hours(spark, root))


def backtest_profile(spark, root, test_days: int = 28):
    return profile_review.backtest_profile(_readings(spark, root), tables.hours(spark, root), test_days)


def forecast_waits(spark, root, test_days: int = 28, store: str | None = None):
    """Forecast the waits of the last ``test_days`` dates from the readings before
    them.  What was learned stays in the new folder ``store``, and
    :func:`operators.forecasts.forecast` applies it to later weeks."""
    return forecasts.forecast_waits(_readings(spark, root), tables.hours(spark, root),
                                    store or new_work_dir(spark, "forecast"), test_days)


def preview_hours_change(spark, root, days: int = 365):
    return profile_review.preview_hours_change(_readings(spark, root), tables.hours(spark, root), days)


def gap_summary(spark, root, minutes: int = 15):
    return gaps.gap_summary(gaps.detect_gaps(_readings(spark, root), minutes=minutes))


def latest_readings(spark, root, airports=None, k: int = 100, since=None):
    from waitline.operators.serving import latest_readings as op
    return op(_readings(spark, root), airports, k, since)


def gate_by_hours(spark, root):
    return sched.gate_by_hours(_readings(spark, root), tables.hours(spark, root))


def gate_at_ingest(spark, root):
    return sched.gate_at_ingest(_readings(spark, root), tables.hours(spark, root))


def latest_hours(spark, root):
    configure(spark)
    return sched.latest_hours(tables.hours(spark, root))


def nest_schedule(spark, root):
    configure(spark)
    return sched.nest_schedule(sched.latest_hours(tables.hours(spark, root)))


def round_the_clock_hours(spark, root):
    configure(spark)
    return sched.round_the_clock_hours(tables.hours(spark, root))


def validate_day(spark, root, day=None, issues_dir: str | None = None):
    """Run the five day checks and write the day's issues table.

    Issues go to ``issues_dir/day=YYYY-MM-DD`` (a new work folder by
    default), replaced in one overwrite so a rerun of the same day never
    duplicates an issue.  Returns the written issues; empty means clean.
    """
    readings = _readings(spark, root)
    d = _checked_day(spark, root, day)
    if d is None:
        return spark.createDataFrame([], schemas.ISSUES)
    issues = quality.validate_day(readings, d)
    folder = issues_dir or new_work_dir(spark, "issues")
    target = os.path.join(folder, f"day={d}")
    sinks.replace_table(issues, target)
    return spark.read.schema(schemas.ISSUES).parquet(target)


def check_airport_absent(spark, root, day=None):
    return quality.run_check(_readings(spark, root), quality.check_airport_absent,
                             _checked_day(spark, root, day))


def check_volume_drop(spark, root, day=None, ratio: float = 0.5):
    return quality.run_check(_readings(spark, root), quality.check_volume_drop,
                             _checked_day(spark, root, day), ratio=ratio)


def check_checkpoint_dropoff(spark, root, day=None, min_days: int = 5):
    return quality.run_check(_readings(spark, root), quality.check_checkpoint_dropoff,
                             _checked_day(spark, root, day),
                             min_days=min_days)


def check_implausible(spark, root, day=None, ceiling: int = 120):
    return quality.run_check(_readings(spark, root), quality.check_implausible,
                             _checked_day(spark, root, day),
                             ceiling=ceiling)


def check_all_null(spark, root, day=None):
    return quality.run_check(_readings(spark, root), quality.check_all_null,
                             _checked_day(spark, root, day))


def check_freshness(spark, root, **kw):
    configure(spark)
    return quality.check_freshness(tables.read_table(spark, root, "run_log"), **kw)


def duplicate_keys(spark, root):
    return quality.duplicate_keys(_readings(spark, root))


def open_rate(spark, root):
    configure(spark)
    return operations.open_rate(tables.read_table(spark, root, "open_polls"))


def open_rate_matrix(spark, root):
    configure(spark)
    return operations.open_rate_matrix(tables.read_table(spark, root, "open_polls"))


def infer_open_hours(spark, root):
    configure(spark)
    return operations.infer_open_hours(operations.open_rate(
        tables.read_table(spark, root, "open_polls")))


def attempt_success_rate(spark, root, since=None):
    configure(spark)
    return operations.attempt_success_rate(tables.read_table(spark, root, "attempts"), since)


def run_stats(spark, root):
    configure(spark)
    return operations.run_stats(tables.read_table(spark, root, "runs"))


def key_difference(spark, root):
    """Browser feeds with attempts but no successful one (and the reverse)."""
    from pyspark.sql import functions as F

    from waitline.operators.reconcile import key_difference as op
    configure(spark)
    a = tables.read_table(spark, root, "attempts")
    return op(a, a.where(F.col("success")))
