"""Reports over operational tables: lane open polls, browser-fetch
attempts and benchmark runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.functions.clock import to_local, weekday_name

# Zone of each polled airport, by the code at the start of the checkpoint.
OPEN_POLL_ZONES = {"BOS": "America/New_York", "LAS": "America/Los_Angeles"}


def _zone_of_checkpoint(c: str = "checkpoint"):
    z = None
    for prefix, zone in OPEN_POLL_ZONES.items():
        z = (F.when(F.col(c).startswith(prefix), zone) if z is None
             else z.when(F.col(c).startswith(prefix), zone))
    return z


def _local_polls(open_polls: DataFrame) -> DataFrame:
    p = open_polls.withColumn("_tz", _zone_of_checkpoint()).where(F.col("_tz").isNotNull())
    return p.withColumn("_local", to_local("poll_time", F.col("_tz")))


def half_up(c, digits: int):
    """Round half away from zero (SQL ``round``), as opposed to ``bround``."""
    return F.round(c, digits)


def open_rate(open_polls: DataFrame) -> DataFrame:
    """Polls, open polls and percent open per checkpoint, lane and local hour."""
    p = _local_polls(open_polls)
    g = p.groupBy("checkpoint", "lane", F.hour("_local").alias("hr")).agg(
        F.count(F.lit(1)).alias("polls"), F.count_if(F.col("is_open")).alias("open_polls"))
    return g.withColumn("pct_open", half_up(100.0 * F.col("open_polls") / F.col("polls"), 1))


def open_rate_matrix(open_polls: DataFrame) -> DataFrame:
    """Weekday x hour matrix of percent open (0 dp) per checkpoint and lane.
    The pivot is given its 24 values, so no extra job discovers them."""
    p = _local_polls(open_polls).withColumn("hr", F.hour("_local"))
    pct = half_up(F.try_divide(100.0 * F.count_if(F.col("is_open")), F.count(F.lit(1))), 0)
    m = (p.groupBy("checkpoint", "lane", weekday_name("_local").alias("dow"))
         .pivot("hr", list(range(24))).agg(pct))
    return m.select("checkpoint", "lane", "dow",
                    *[F.col(str(h)).cast("double").alias(f"h{h}") for h in range(24)])


def infer_open_hours(rates: DataFrame, threshold: float = 50.0) -> DataFrame:
    """First and last hour at least ``threshold`` percent open, whether those
    hours are contiguous (no wrap; true when none), and the number of
    transition hours strictly between 5% and 95%."""
    is_open = F.col("pct_open") >= threshold
    g = rates.groupBy("checkpoint", "lane").agg(
        F.min(F.when(is_open, F.col("hr"))).alias("first_open"),
        F.max(F.when(is_open, F.col("hr"))).alias("last_open"),
        F.count_if(is_open).alias("_n"),
        F.count_if((F.col("pct_open") > 5) & (F.col("pct_open") < 95)).alias("transition_hours"))
    contiguous = F.when(F.col("_n") == 0, True).otherwise(
        F.col("last_open") - F.col("first_open") + 1 == F.col("_n"))
    return g.select("checkpoint", "lane", F.col("first_open").cast("int"),
                    F.col("last_open").cast("int"), contiguous.alias("contiguous"),
                    F.col("transition_hours").cast("long"))


def attempt_success_rate(attempts: DataFrame, since=None) -> DataFrame:
    """A cycle (start time, airport) succeeds when any attempt does; cycles,
    successes and percent (1 dp, half up) per airport."""
    a = attempts if since is None else attempts.where(
        F.col("cycle_time") >= F.lit(since).cast("timestamp_ntz"))
    cycles = a.groupBy("airport", "cycle_time").agg(
        F.coalesce(F.bool_or(F.col("success")), F.lit(False)).alias("ok"))
    g = cycles.groupBy("airport").agg(F.count(F.lit(1)).alias("cycles"),
                                      F.count_if("ok").alias("successes"))
    return g.withColumn("pct", half_up(100.0 * F.col("successes") / F.col("cycles"), 1))


def run_stats(runs: DataFrame) -> DataFrame:
    """Runs, successes, mean, min and max duration (1 dp) and rows inserted
    per host and feed."""
    return runs.groupBy("host_label", "scraper").agg(
        F.count(F.lit(1)).alias("cycles"),
        F.count_if(F.col("status") == "success").alias("successes"),
        half_up(F.avg("duration_sec"), 1).alias("avg_sec"),
        half_up(F.min("duration_sec"), 1).alias("min_sec"),
        half_up(F.max("duration_sec"), 1).alias("max_sec"),
        F.coalesce(F.sum("rows_inserted"), F.lit(0)).cast("long").alias("rows"))
