"""A draft of the next opening hours, read off the waits themselves.

A lane counts as closed in a half-hour of a weekday if most polls then show nothing
or zero.  The stretches between closed half-hours are its windows, so split shifts
and closings after midnight come out as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions.clock import WEEKDAYS, format_hm
from waitline.functions.names import schedule_key
from waitline.operators.schedule import hours_batch, local_parts

LANES = {"standard": "wait_time", "pre_check": "wait_time_pre_check", "clear": "wait_time_clear"}
SLOTS = 48


def draft_windows(readings: DataFrame, percent: int = 75) -> DataFrame:
    """Windows in the form that :func:`hours_batch` takes: one row per airport,
    upper-cased checkpoint, lane, weekday and stretch of open half-hours.

    A half-hour is closed if at least ``percent`` percent of its rows are NULL or
    0, and open without rows.  Stretches go on past midnight on the weekday's own
    clock; a day without a closed half-hour is one window, 00:00 to 00:00.  Lanes
    that never show a wait have no windows, nor do NULL names.
    """
    names = ["airport", "timezone", "checkpoint"]
    idle = {lane: F.coalesce(F.col(c) == 0, F.lit(True)) for lane, c in LANES.items()}
    local = local_parts(readings.where("checkpoint IS NOT NULL")).withColumn("checkpoint", schedule_key("checkpoint"))
    counts = local.groupBy(*names, "_weekday", F.floor(F.col("_sec") / (86400 // SLOTS)).cast("int").alias("slot")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(x).alias(lane) for lane, x in idle.items()])
    each = counts.select(*names, "_weekday", "slot", "n", F.inline(F.array(*[
        F.struct(F.lit(lane).alias("lane"), F.col(lane).alias("idle")) for lane in LANES])))
    shut = F.when(100 * F.col("idle") >= percent * F.col("n"), F.struct("_weekday", "slot"))
    # At most 7 * 48 half-hours for each lane.
    lanes = (each.groupBy(*names, "lane").agg(F.collect_set(shut).alias("shut"), F.sum(F.col("n") - F.col("idle")).alias("waits"))
             .where("waits > 0").select(*names, "lane", "shut", F.explode(F.array(*map(F.lit, WEEKDAYS))).alias("day_of_week"))
             .withColumn("shut", F.array_sort(F.transform(
                 F.filter("shut", lambda x: x["_weekday"] == F.col("day_of_week")), lambda x: x["slot"]))))
    size = F.size("shut")
    # From the end of each closed half-hour to the next closed one, the first one again after the last.
    between = F.transform("shut", lambda slot, i: F.struct(
        F.pmod(slot + 1, F.lit(SLOTS)).alias("first"), F.get("shut", F.pmod(i + 1, size)).alias("end")))
    windows = F.when(size == 0, F.array(F.struct(F.lit(0).alias("first"), F.lit(0).alias("end")))).otherwise(
        F.filter(between, lambda w: w["first"] != w["end"]))
    time = lambda slot: format_hm(F.col(slot) * (86400 // SLOTS))
    order = Window.partitionBy("airport", "checkpoint").orderBy("timezone", "lane", "day_of_week", "first")
    return (lanes.select(*names, "lane", "day_of_week", F.inline(windows))
            .select(*names, F.row_number().over(order).alias("window_seq"), "day_of_week", "lane",
                    time("first").alias("open"), time("end").alias("close")))


def draft_hours_batch(readings: DataFrame, anchor="2025-01-01", entry_ts=None) -> DataFrame:
    """The draft as rows of the hours table, one per window, for review: nothing
    is appended."""
    return hours_batch(draft_windows(readings), anchor, entry_ts)
