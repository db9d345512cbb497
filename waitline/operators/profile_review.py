"""Reviews of the profile: how well it foretells waits, and what a schedule
change does to it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline import schemas
from waitline.functions.clock import bucket_seconds, format_hms
from waitline.functions.names import schedule_key
from waitline.operators import summary
from waitline.operators.schedule import (add_open_flags, attach_schedule, earlier_hours, latest_hours,
                                         local_parts, nest_schedule)
from waitline.sources.tables import max_value

PROFILE_KEY = ["airport", "checkpoint", "weekday", "bucket_time"]


def same_key(left: DataFrame, right: DataFrame, prefix: str):
    """NULL-safe equality on the profile's key; ``right`` has prefixed names."""
    on = F.lit(True)
    for k in PROFILE_KEY:
        on = on & left[k].eqNullSafe(right[f"{prefix}{k}"])
    return on


def backtest_profile(readings: DataFrame, hours: DataFrame, test_days: int = 28) -> DataFrame:
    """Per airport, how far the standard waits of the last ``test_days`` dates
    were from the profile built of everything before them.

    ``matched`` waits have an average in the profile; the mean error, the mean
    absolute error and the percentage above the profile's maximum are over
    these.  Equal waits of a bucket are counted before the join, so it sees at
    most one row per bucket and distinct wait.
    """
    latest = max_value(readings.select("date"), "date")
    if latest is None:
        latest = _dt.date(1970, 1, 1)
    border = F.lit(latest - _dt.timedelta(days=test_days))
    profile = summary.build_summary(readings.where(F.col("date") <= border), hours)

    waits = local_parts(readings.where((F.col("date") > border) & F.col("wait_time").isNotNull())
                        .select("airport", "checkpoint", "time", "timezone", "wait_time"))
    waits = waits.groupBy("airport", schedule_key("checkpoint").alias("checkpoint"), "_weekday", "_sec",
                          "wait_time").agg(F.count(F.lit(1)).alias("_n"))
    waits = attach_schedule(waits, nest_schedule(latest_hours(hours)), key=F.col("checkpoint"))
    waits = add_open_flags(waits, F.col("_weekday"), F.col("_sec")).where(F.col("open_std") & F.col("_active"))
    waits = waits.groupBy("airport", "checkpoint", F.col("_weekday").alias("weekday"),
                          format_hms(bucket_seconds("_sec")).alias("bucket_time"), "wait_time").agg(
        F.sum("_n").alias("_n"))

    told = profile.where(F.col("avg_time_std").isNotNull()).select(
        *[F.col(k).alias(f"_p_{k}") for k in PROFILE_KEY], "avg_time_std", "max_time_std")
    both = waits.join(told, same_key(waits, told, "_p_"), "left")
    hit = F.col("avg_time_std").isNotNull()
    error = F.col("wait_time") - F.col("avg_time_std")
    out = both.groupBy("airport").agg(
        F.sum("_n").alias("n"), F.coalesce(F.sum(F.when(hit, F.col("_n"))), F.lit(0)).alias("matched"),
        F.sum(error * F.col("_n")).alias("_e"), F.sum(F.abs(error) * F.col("_n")).alias("_a"),
        F.sum(F.when(F.col("wait_time") > F.col("max_time_std"), F.col("_n")).otherwise(0)).alias("_over"))
    per = F.nullif("matched", F.lit(0))
    return out.select("airport", "n", "matched", (F.col("_e") / per).alias("mean_error"),
                      (F.col("_a") / per).alias("mean_abs_error"),
                      (100.0 * F.col("_over") / per).alias("pct_above_max"))


def preview_hours_change(readings: DataFrame, hours: DataFrame, days: int = 365) -> DataFrame:
    """Every profile value that the newest opening-hours batches change, with
    its old and new value (``is_active`` as 1 or 0).

    The old profile falls back to each checkpoint's batch before, or to no
    schedule.  The readings are aggregated once and gated twice.
    """
    seconds = summary.per_second(readings, days)
    new = summary.profile_under(seconds, latest_hours(hours))
    old = summary.profile_under(seconds, latest_hours(earlier_hours(hours)))
    fields = [c for c in schemas.SUMMARY_COLUMNS if c not in PROFILE_KEY]
    old = old.select(*[F.col(c).alias(f"_o_{c}") for c in schemas.SUMMARY_COLUMNS])
    both = new.join(old, same_key(new, old, "_o_"))
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_o_{f}").cast("double").alias("old_value"),
                               F.col(f).cast("double").alias("new_value")) for f in fields])
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return both.select(*PROFILE_KEY, F.inline(changed))
