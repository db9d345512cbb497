"""Lookups over the published profile, answered for many requests at once."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline import schemas
from waitline.functions.clock import (WORKDAYS, bucket_seconds, format_12h, format_hms,
                                      parse_hm, seconds_of_day, to_local, weekday_index,
                                      weekday_name)
from waitline.functions.rows import with_row_index
from waitline.operators.joins import small_side

DEFAULT_AS_OF = _dt.datetime(2026, 2, 25, 12, 0)


def checkpoint_catalog(summary: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL checkpoints per airport, for pickers."""
    return summary.groupBy("airport").agg(
        F.array_sort(F.collect_set("checkpoint")).alias("checkpoints"))


def _bucket_sec(summary: DataFrame) -> DataFrame:
    t = F.col("bucket_time")
    return summary.withColumn("_b", F.split(t, ":").getItem(0).try_cast("int") * 3600
                              + F.split(t, ":").getItem(1).try_cast("int") * 60
                              + F.split(t, ":").getItem(2).try_cast("int"))


def number_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``request_id``, their 0-based position in scan order."""
    return with_row_index(requests, "request_id")


def resolve_requests(requests: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Numbered requests with match keys: upper-cased trimmed checkpoint,
    weekday (``as_of``'s when NULL) and the request time rounded up to 15
    minutes, in seconds (``as_of``'s time when NULL; 24:00 kept)."""
    numbered = requests if "request_id" in requests.columns else number_requests(requests)
    as_of_sec = as_of.hour * 3600 + as_of.minute * 60
    return (numbered
            .withColumn("_ck", F.upper(F.trim("checkpoint")))
            .withColumn("_wd", F.coalesce(F.col("weekday"), F.lit(as_of.strftime("%a"))))
            .withColumn("_t", bucket_seconds(F.coalesce(parse_hm("time"), F.lit(as_of_sec)),
                                             wrap=False)))


def lookup_window(summary: DataFrame, requests: DataFrame,
                  as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Profile buckets within one hour either side of each request's time,
    without wrapping midnight (5 to 9 rows per known request).

    Request times and profile buckets are both multiples of 15 minutes, so
    "within an hour" is exactly the 9 bucket starts ``t - 60 .. t + 60``
    minutes.  Each request is expanded to those 9 keys and joined on equality
    with the profile: no pair outside the window is ever formed, and the join
    key includes the bucket, so a hot checkpoint spreads over 96 x 7 keys.
    The profile side is bounded by the number of checkpoints and goes
    through the broadcast size check.
    """
    req = resolve_requests(requests, as_of).select(
        "request_id", F.col("airport").alias("_ra"), "_ck", "_wd", "_t")
    req = req.withColumn("_cand", F.explode(F.sequence(F.col("_t") - 3600, F.col("_t") + 3600,
                                                       F.lit(900).cast("long"))))
    s = _bucket_sec(summary).withColumn("_b", F.col("_b").cast("long"))
    joined = req.join(small_side(s), (F.col("_ra") == F.col("airport"))
                      & (F.col("_ck") == F.col("checkpoint"))
                      & (F.col("_wd") == F.col("weekday")) & (F.col("_cand") == F.col("_b")))
    return joined.select(
        "request_id", *schemas.SUMMARY_COLUMNS,
        F.when(F.col("_b") == F.col("_t"), "Central").otherwise("Other").alias("position"),
        format_12h("_b").alias("label"))


LOOKUP_LANES = [("std", "avg_time_std"), ("tsa_precheck", "avg_time_tsa_precheck"),
                ("clear", "avg_time_clear")]


def lane_status(summary: DataFrame, requests: DataFrame,
                as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per request and lane, the first of: ``no_data`` (no lookup rows),
    ``ok`` (a usable average), ``inactive`` (every row inactive), ``no_lane``
    (the checkpoint never has an average for the lane), ``closed``."""
    numbered = number_requests(requests)
    looked = lookup_window(summary, numbered, as_of)
    per_req = looked.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.bool_and(~F.coalesce(F.col("is_active"), F.lit(True))).alias("_inactive"),
        *[F.bool_or(F.col(c).isNotNull()).alias(f"_ok_{n}") for n, c in LOOKUP_LANES],
        F.first("airport").alias("_a"), F.first("checkpoint").alias("_c"))
    per_ckpt = summary.groupBy("airport", "checkpoint").agg(
        *[F.bool_or(F.col(c).isNotNull()).alias(f"_has_{n}") for n, c in LOOKUP_LANES])
    base = numbered.select("request_id").join(per_req, "request_id", "left")
    base = base.join(per_ckpt, (F.col("_a") == F.col("airport")) & (F.col("_c") == F.col("checkpoint")),
                     "left")
    lanes = F.array(*[F.struct(F.lit(n).alias("lane"), F.col(f"_ok_{n}").alias("ok"),
                               F.col(f"_has_{n}").alias("has")) for n, _ in LOOKUP_LANES])
    x = base.select("request_id", "_rows", "_inactive", F.explode(lanes).alias("l"))
    status = (F.when(F.col("_rows").isNull(), "no_data")
              .when(F.col("l.ok"), "ok")
              .when(F.col("_inactive"), "inactive")
              .when(~F.coalesce(F.col("l.has"), F.lit(False)), "no_lane")
              .otherwise("closed"))
    return x.select("request_id", F.col("l.lane").alias("lane"), status.alias("status"))


def peak_bucket(summary: DataFrame) -> DataFrame:
    """Each airport's highest standard average from Monday to Friday; NULLs
    rank last; ties by checkpoint, weekday order, then bucket."""
    wd = summary.where(F.col("weekday").isin(*WORKDAYS))
    w = Window.partitionBy("airport").orderBy(
        F.col("avg_time_std").desc_nulls_last(), F.col("checkpoint").asc_nulls_last(),
        weekday_index("weekday").asc(), F.col("bucket_time").asc_nulls_last())
    return wd.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        *schemas.SUMMARY_COLUMNS)


def rank_buckets(readings: DataFrame, airport: str = "DFW", checkpoint: str = "A14",
                 weekday: str = "Mon", local: bool = True, k: int = 24) -> DataFrame:
    """The ``k`` ungated 15-minute buckets of one checkpoint and weekday with
    the highest ``ceil(mean)`` standard wait, in local time or UTC."""
    r = readings.where((F.col("airport") == airport) & (F.col("checkpoint") == checkpoint))
    t = to_local("time", "timezone") if local else F.col("time")
    r = r.withColumn("_t", t).where(weekday_name("_t") == weekday)
    b = r.groupBy(bucket_seconds(seconds_of_day("_t")).alias("_b")).agg(
        F.ceil(F.avg("wait_time")).cast("double").alias("avg_wait"),
        F.count(F.lit(1)).alias("n"))
    return (b.orderBy(F.col("avg_wait").desc_nulls_last(), F.col("_b").asc()).limit(k)
            .select(format_hms("_b").alias("bucket_time"), "avg_wait", "n"))


def slot_profile(readings: DataFrame, airport: str = "DFW", checkpoint: str = "A14",
                 dow: int = 1, hours: tuple[int, int] = (0, 23)) -> DataFrame:
    """Per stored date, hour and floored quarter-hour of one checkpoint on
    weekday ``dow`` (0 = Sunday): ``ceil(mean)`` and ``ceil(max)`` of the
    standard lane, in stored (UTC) time with no zone conversion."""
    r = readings.where((F.col("airport") == airport) & (F.col("checkpoint") == checkpoint)
                       & ((F.dayofweek("date") - 1) == dow)
                       & F.hour("time").between(hours[0], hours[1]))
    return r.groupBy("date", F.hour("time").alias("hour"),
                     (F.floor(F.minute("time") / 15) * 15).cast("int").alias("minute")).agg(
        F.ceil(F.avg("wait_time")).cast("double").alias("avg_wait"),
        F.ceil(F.max("wait_time")).cast("double").alias("max_wait"))



def latest_readings(readings: DataFrame, airports=None, k: int = 100, since=None) -> DataFrame:
    """The newest ``k`` readings of ``airports`` (all when None), or every
    reading since ``since``; newest first.  Top-k runs as a per-task top-k
    followed by one merge (TakeOrderedAndProject)."""
    r = readings if airports is None else readings.where(F.col("airport").isin(*airports))
    # Newest first; the other columns break ties, so the rows kept at the
    # k-th time are the same on every run.
    order = [F.col("datetime").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in schemas.READING_COLUMNS if c != "datetime"]
    if since is not None:
        return r.where(F.col("datetime") >= F.lit(since).cast("timestamp_ntz")).orderBy(*order)
    return r.orderBy(*order).limit(k)
