"""Diagnostics over readings: coverage, lifespans, frozen feeds, variance
and closure profiles, DST audit, derived schedules and quiet hours.

Medians and percentiles over raw readings are computed from per-group value
histograms (``groupBy(group, value).count()``), which are bounded by the
number of distinct minute values, so no group's values are ever gathered in
one task however large the group is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions.clock import (bucket_seconds, epoch_seconds, format_hm, seconds_of_day,
                                      to_local, weekday_name)
from waitline.operators.schedule import gate_by_hours
from waitline.sources.tables import max_value


def observation_counts(readings: DataFrame, last_days: int | None = 2,
                       by_date: bool = True) -> DataFrame:
    """Rows per airport (and stored date) from ``max(date) - (last_days-1)`` on."""
    r = readings
    if last_days is not None:
        latest = max_value(r.select("date"), "date")
        if latest is None:
            return r.groupBy("airport", "date").agg(F.count(F.lit(1)).alias("n"))
        r = r.where(F.col("date") >= F.lit(latest - _dt.timedelta(days=last_days - 1)))
    keys = ["airport", "date"] if by_date else ["airport"]
    return r.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def checkpoint_lifespans(readings: DataFrame, by_date: bool = False) -> DataFrame:
    """First and last poll, rows and non-NULL counts per lane, per stored name."""
    keys = ["airport", "checkpoint"] + (["date"] if by_date else [])
    return readings.groupBy(*keys).agg(
        F.min("datetime").alias("first_seen"), F.max("datetime").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"), F.count("wait_time").alias("n_std"),
        F.count("wait_time_priority").alias("n_priority"),
        F.count("wait_time_pre_check").alias("n_pre"), F.count("wait_time_clear").alias("n_clear"))


def activity_summary(readings: DataFrame, since=None, by_airport: bool = False) -> DataFrame:
    """Earliest and latest poll, rows and distinct poll times: one row with the
    number of airports, or one row per airport."""
    r = readings if since is None else readings.where(
        F.col("datetime") >= F.lit(since).cast("timestamp_ntz"))
    measures = [F.min("datetime").alias("earliest"), F.max("datetime").alias("latest"),
                F.count(F.lit(1)).alias("rows"), F.count_distinct("datetime").alias("polls")]
    if by_airport:
        return r.groupBy("airport").agg(*measures)
    return r.agg(*measures, F.count_distinct("airport").alias("airports"))


def hourly_coverage(readings: DataFrame, since=None) -> DataFrame:
    """Rows per UTC clock hour since ``since`` (default the last 24 hours of
    data), then hours with data and min, max and median rows per hour."""
    if since is None:
        latest = max_value(readings.select("datetime"), "datetime")
        since = None if latest is None else latest - _dt.timedelta(hours=24)
    r = readings if since is None else readings.where(
        F.col("datetime") >= F.lit(since).cast("timestamp_ntz"))
    per_hour = r.groupBy(F.date_trunc("hour", "datetime").alias("h")).agg(
        F.count(F.lit(1)).alias("n"))
    return per_hour.agg(F.count(F.lit(1)).alias("hours"), F.min("n").alias("min_rows"),
                        F.max("n").alias("max_rows"),
                        F.median("n").cast("double").alias("median_rows"))


def frozen_feed_profile(readings: DataFrame, dates=None) -> DataFrame:
    """Distinct standard values per checkpoint and stored date: ``dead`` with
    none, ``frozen`` with one value over several rows, else ``live``."""
    r = readings
    if dates is not None:
        r = r.where(F.col("date").between(F.lit(dates[0]).cast("date"),
                                          F.lit(dates[1]).cast("date")))
    out = r.groupBy("airport", "checkpoint", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("wait_time").alias("n_values"),
        F.min("wait_time").alias("min_wait"), F.max("wait_time").alias("max_wait"))
    state = (F.when(F.col("n_values") == 0, "dead")
             .when((F.col("n_values") == 1) & (F.col("rows") > 1), "frozen").otherwise("live"))
    return out.withColumn("state", state)


def _local(readings: DataFrame) -> DataFrame:
    return readings.withColumn("_local", to_local("time", "timezone"))


def dow_hour_profile(readings: DataFrame, days: int = 42, floor: int = 5) -> DataFrame:
    """Per checkpoint, local weekday and hour over the last ``days``: rows,
    distinct values (NULL counted once), mean (1 dp), sample SD (2 dp),
    min, max, NULL count and percent of values at the ``floor``."""
    latest = max_value(readings.select("date"), "date")
    r = readings if latest is None else readings.where(
        F.col("date") >= F.lit(latest - _dt.timedelta(days=days)))
    r = _local(r)
    g = r.groupBy("airport", "checkpoint", weekday_name("_local").alias("dow"),
                  F.hour("_local").alias("hr")).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("wait_time")
         + F.max(F.col("wait_time").isNull().cast("int"))).alias("n_distinct"),
        F.bround(F.avg("wait_time"), 1).alias("mean_wait"),
        F.bround(F.stddev_samp("wait_time"), 2).alias("sd_wait"),
        F.min("wait_time").alias("min_wait"), F.max("wait_time").alias("max_wait"),
        F.sum(F.col("wait_time").isNull().cast("long")).alias("n_null"),
        F.count_if(F.col("wait_time") == floor).alias("_at"), F.count("wait_time").alias("_nn"))
    pct = F.when(F.col("_nn") > 0, F.bround(100.0 * F.col("_at") / F.col("_nn"), 1))
    return g.withColumn("pct_floor", pct).drop("_at", "_nn").withColumn(
        "n_distinct", F.col("n_distinct").cast("long"))


def closure_profile(readings: DataFrame, lane: str = "wait_time", minutes: int = 60,
                    by_dow: bool = False) -> DataFrame:
    """Per local time slot: NULL and zero rates, mean and exact median of the
    lane, and ``closed`` when zeros reach 75% or the median is 0.

    The median comes from a per-slot histogram of values: one window over
    (slot, value) counts gives cumulative ranks, so the work per slot is
    bounded by its number of distinct values, not its number of rows.
    """
    r = _local(readings)
    keys = ["airport", "checkpoint", "slot"] + (["dow"] if by_dow else [])
    r = r.withColumn("slot", (bucket_seconds(seconds_of_day("_local"), minutes, "floor") / 60)
                     .cast("int"))
    if by_dow:
        r = r.withColumn("dow", weekday_name("_local"))
    hist = r.groupBy(*keys, F.col(lane).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    nn = F.when(F.col("v").isNotNull(), F.col("c")).otherwise(F.lit(0))
    w = Window.partitionBy(*keys).orderBy(F.col("v").asc_nulls_first())
    h = (hist.withColumn("_cum", F.sum(nn).over(w.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("_tot", F.sum(nn).over(Window.partitionBy(*keys))))
    lo_rank = F.floor((F.col("_tot") + 1) / 2)
    hi_rank = F.floor(F.col("_tot") / 2) + 1
    prev = F.col("_cum") - nn
    valued = F.col("v").isNotNull()
    out = h.groupBy(*keys).agg(
        F.sum("c").alias("rows"), F.sum(F.when(~valued, F.col("c"))).alias("_nul"),
        F.sum(F.when(F.col("v") == 0, F.col("c"))).alias("_zero"), F.sum(nn).alias("_nn"),
        F.sum(F.col("v").cast("long") * F.col("c")).alias("_sum"),
        F.min(F.when(valued & (prev < lo_rank) & (F.col("_cum") >= lo_rank), F.col("v"))).alias("_lo"),
        F.min(F.when(valued & (prev < hi_rank) & (F.col("_cum") >= hi_rank), F.col("v"))).alias("_hi"))
    zero_pct = F.when(F.col("_nn") > 0, 100.0 * F.coalesce("_zero", F.lit(0)) / F.col("_nn"))
    median = (F.col("_lo") + F.col("_hi")) / 2.0
    return out.select(
        *keys, F.col("rows").cast("long").alias("rows"),
        (100.0 * F.coalesce("_nul", F.lit(0)) / F.col("rows")).alias("null_pct"),
        zero_pct.alias("zero_pct"),
        F.when(F.col("_nn") > 0, F.col("_sum") / F.col("_nn")).alias("mean_wait"),
        median.alias("median_wait"),
        F.coalesce((zero_pct >= 75) | (median == 0), F.lit(False)).alias("closed"))


def utc_offset_audit(readings: DataFrame, dates=None) -> DataFrame:
    """Earliest reading per airport and stored date, and the UTC offset (in
    hours) the local conversion applies to it."""
    r = readings
    if dates is not None:
        r = r.where(F.col("date").between(F.lit(dates[0]).cast("date"),
                                          F.lit(dates[1]).cast("date")))
    first = r.groupBy("airport", "date").agg(
        F.min_by(F.struct("datetime", "timezone"), "datetime").alias("_f"))
    local = to_local(F.col("_f.datetime"), F.col("_f.timezone"))
    return first.select("airport", "date", F.col("_f.datetime").alias("first_reading"),
                        ((epoch_seconds(local) - epoch_seconds(F.col("_f.datetime"))) / 3600.0)
                        .alias("offset_hours"))


def derive_schedule(readings: DataFrame) -> DataFrame:
    """Proposed opening hours per checkpoint and local weekday: medians of
    each day's first and last non-NULL standard reading, open rounded down
    and close rounded up to 30 minutes, as ``HH:MM``."""
    r = _local(readings.where(F.col("wait_time").isNotNull()))
    daily = r.groupBy("airport", "checkpoint", F.col("date").alias("_d")).agg(
        F.min_by("_local", "time").alias("_o"), F.max_by("_local", "time").alias("_c"))
    daily = daily.select("airport", "checkpoint", weekday_name("_d").alias("weekday"),
                         seconds_of_day("_o").alias("o"), seconds_of_day("_c").alias("c"))
    med = daily.groupBy("airport", "checkpoint", "weekday").agg(
        F.median("o").alias("o"), F.median("c").alias("c"), F.count(F.lit(1)).alias("days"))
    return med.select(
        "airport", "checkpoint", "weekday",
        format_hm(F.floor(F.col("o") / 1800) * 1800).alias("open_time"),
        format_hm(F.ceil(F.col("c") / 1800) * 1800).alias("close_time"), "days")


def quiet_hours(readings: DataFrame, q: float = 0.25) -> DataFrame:
    """Longest circular run of quiet hours per checkpoint and local weekday.

    Hourly means (2 dp) at or below the checkpoint's exact ``q`` percentile
    of all its hourly means are quiet.  Runs are consecutive present hours
    (23 wraps to 0); the longest wins, earliest start on ties; all 24 quiet
    gives (0, 0), none gives NULLs.  Works on at most 7 x 24 rows per
    checkpoint after the first aggregate.
    """
    r = _local(readings)
    hourly = r.groupBy("airport", "checkpoint", weekday_name("_local").alias("dow"),
                       F.hour("_local").alias("hr")).agg(F.bround(F.avg("wait_time"), 2).alias("m"))
    hourly = hourly.where(F.col("m").isNotNull())
    ck = Window.partitionBy("airport", "checkpoint")
    hourly = hourly.withColumn("_p", F.percentile("m", q).over(ck)).withColumn(
        "quiet", F.col("m") <= F.col("_p"))
    day = ["airport", "checkpoint", "dow"]
    days = hourly.select(*day).distinct()
    quiet = hourly.where("quiet").select(*day, "hr")
    # Runs on a doubled clock (hours and hours + 24) found by the gaps-and-
    # islands difference; starts are limited to the first cycle and lengths
    # capped at 24.
    doubled = quiet.unionByName(quiet.withColumn("hr", F.col("hr") + 24))
    w = Window.partitionBy(*day).orderBy("hr")
    runs = (doubled.withColumn("_g", F.col("hr") - F.row_number().over(w))
            .groupBy(*day, "_g").agg(F.min("hr").alias("start"), F.count(F.lit(1)).alias("len")))
    runs = runs.where(F.col("start") < 24).withColumn("len", F.least("len", F.lit(24)))
    best_w = Window.partitionBy(*day).orderBy(F.col("len").desc(), F.col("start").asc())
    best = runs.withColumn("_rn", F.row_number().over(best_w)).where("_rn = 1")
    best = best.select(*day, F.col("start").alias("quiet_start"),
                       F.pmod(F.col("start") + F.col("len"), F.lit(24)).alias("quiet_end"))
    # NULL is a checkpoint name of its own, so the key is matched null-safe.
    b = best.select(*[F.col(c).alias(f"_b_{c}") for c in day], "quiet_start", "quiet_end")
    on = [days[c].eqNullSafe(b[f"_b_{c}"]) for c in day]
    return days.join(b, on, "left").select(
        *day, F.col("quiet_start").cast("int"), F.col("quiet_end").cast("int"))


def audit_closed_hours(readings: DataFrame, hours: DataFrame, days: int = 7) -> DataFrame:
    """Non-NULL standard readings in closed scheduled hours over the last
    ``days`` dates: one repeated value means a stale feed, several mean the
    schedule is too narrow."""
    latest = max_value(readings.select("date"), "date")
    r = readings if latest is None else readings.where(
        F.col("date") >= F.lit(latest - _dt.timedelta(days=days - 1)))
    g = gate_by_hours(r, hours).where(F.col("has_schedule") & ~F.col("open_std")
                                      & F.col("wait_time").isNotNull())
    out = g.groupBy("airport", "checkpoint").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("wait_time").alias("n_values"))
    return out.withColumn("verdict", F.when(F.col("n_values") == 1, "stale_feed")
                          .otherwise("schedule_too_narrow"))


def compare_series(readings: DataFrame, airport: str = "DEN", a: str = "West Security",
                   b: str = "Security Checkpoint") -> DataFrame:
    """Two names of one airport compared poll by poll (date and minute)."""
    r = readings.where((F.col("airport") == airport) & F.col("checkpoint").isin(a, b))
    per = r.groupBy("date", "time").agg(
        F.max((F.col("checkpoint") == a).cast("int")).alias("in_a"),
        F.max((F.col("checkpoint") == b).cast("int")).alias("in_b"),
        F.collect_set(F.when(F.col("checkpoint") == a, F.col("wait_time"))).alias("va"),
        F.collect_set(F.when(F.col("checkpoint") == b, F.col("wait_time"))).alias("vb"))
    per = per.withColumn("same", F.size(F.array_intersect("va", "vb")) > 0)
    return per.agg(
        F.count_distinct(F.when(F.col("in_a") == 1, F.col("time"))).alias("polls_a"),
        F.count_distinct(F.when(F.col("in_b") == 1, F.col("time"))).alias("polls_b"),
        F.count_distinct(F.when((F.col("in_a") == 1) & (F.col("in_b") == 1), F.col("time")))
        .alias("shared"),
        F.count_distinct(F.when((F.col("in_a") == 1) & (F.col("in_b") == 1) & F.col("same"),
                                F.col("time"))).alias("same_value"),
        F.min(F.when(F.col("in_a") == 1, F.col("time"))).alias("first_a"),
        F.max(F.when(F.col("in_a") == 1, F.col("time"))).alias("last_a"),
        F.min(F.when(F.col("in_b") == 1, F.col("time"))).alias("first_b"),
        F.max(F.when(F.col("in_b") == 1, F.col("time"))).alias("last_b"))
