"""The nightly profile: weekday x 15-minute local buckets per checkpoint.

Plan, per the scale rules: the trailing-year bound is a literal (one-row max
collected first), so the scan prunes ``date`` partitions.  Rows are
converted to local time and pre-aggregated per (airport, checkpoint,
weekday, second of day) *before* the schedule is consulted; the map-side
partial aggregate shrinks any data volume to at most 7 x 86400 keys per
checkpoint, so the window tests run on that small table, not on every
reading, and a hot airport never concentrates in one task.  The schedule is
nested to one row per checkpoint and broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline import schemas
from waitline.functions.clock import bucket_seconds, format_hms
from waitline.functions.names import schedule_key
from waitline.operators.schedule import (add_open_flags, attach_schedule, latest_hours,
                                         local_parts, nest_schedule)
from waitline.sources.tables import max_value

# (summary suffix, reading lane, open flag)
SUMMARY_LANES = [
    ("std", "wait_time", "open_std"),
    ("tsa_precheck", "wait_time_pre_check", "open_pre"),
    ("clear", "wait_time_clear", "open_clear"),
]


def trailing_window(df: DataFrame, col: str = "date", days: int = 365, anchor=None) -> DataFrame:
    """Rows with ``col >= anchor - days`` (inclusive), where the anchor is the
    table-wide maximum unless given.  The bound becomes a literal filter."""
    if anchor is None:
        anchor = max_value(df.select(col), col)
        if anchor is None:
            return df.where(F.lit(False))
    return df.where(F.col(col) >= F.date_sub(F.lit(anchor).cast("date"), days))


def build_summary(readings: DataFrame, hours: DataFrame, days: int = 365,
                  anchor=None) -> DataFrame:
    """Gated weekday x bucket profile: ``ceil(mean)`` and ``max`` of the
    standard, PreCheck and CLEAR lanes per airport, upper-cased checkpoint,
    local weekday and 15-minute ceiling bucket, plus ``is_active``.  A value
    counts only when its lane is open and the checkpoint is active; gated
    rows still make their bucket exist with NULL metrics.  ``anchor`` is the
    latest date of the table when the caller knows it (else it is read)."""
    return profile_under(per_second(readings, days, anchor), latest_hours(hours))


def per_second(readings: DataFrame, days: int = 365, anchor=None) -> DataFrame:
    """Sums, counts and maxima per airport, upper-cased checkpoint, local
    weekday and second of the day, before any schedule is applied."""
    r = trailing_window(readings.select("airport", "checkpoint", "date", "time", "timezone",
                                        *[lane for _, lane, _ in SUMMARY_LANES]), days=days,
                         anchor=anchor)
    return by_second(r)


def by_second(readings: DataFrame, *more: Column) -> DataFrame:
    """The sums of :func:`per_second` over all given rows, also per ``more``."""
    return local_parts(readings).groupBy(
        *more, "airport", schedule_key("checkpoint").alias("checkpoint"), "_weekday", "_sec"
    ).agg(*[a for _, lane, _ in SUMMARY_LANES for a in (
        F.sum(lane).alias(f"_s_{lane}"), F.count(lane).alias(f"_n_{lane}"),
        F.max(lane).alias(f"_m_{lane}"))])


def profile_under(seconds: DataFrame, batch: DataFrame) -> DataFrame:
    """The profile of :func:`per_second` rows gated by the opening hours of
    ``batch``, which holds at most one batch per checkpoint."""
    gated = attach_schedule(seconds, nest_schedule(batch), key=F.col("checkpoint"))
    gated = add_open_flags(gated, F.col("_weekday"), F.col("_sec"))
    gated = gated.withColumn("_bucket", bucket_seconds("_sec"))
    aggs = []
    for name, lane, flag in SUMMARY_LANES:
        ok = F.col(flag) & F.col("_active")
        n = F.sum(F.when(ok, F.col(f"_n_{lane}")))
        s = F.sum(F.when(ok, F.col(f"_s_{lane}")))
        aggs.append(F.when(n > 0, F.ceil(s / n).cast("double")).alias(f"avg_time_{name}"))
        aggs.append(F.max(F.when(ok, F.col(f"_m_{lane}"))).cast("double").alias(f"max_time_{name}"))
    out = gated.groupBy("airport", "checkpoint", F.col("_weekday").alias("weekday"), "_bucket").agg(
        *aggs, F.max("_active").alias("is_active"))
    return out.withColumn("bucket_time", format_hms("_bucket")).select(*schemas.SUMMARY_COLUMNS)
