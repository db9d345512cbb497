"""Outage detection on poll times.

Consecutive distinct poll times of an airport more than ``minutes`` apart
are a gap; the length counts minute boundaries crossed (floored epoch
minutes subtracted).  A window over a whole airport would put a third of
the data in one task, so ``lag`` runs per (airport, UTC day) over distinct
poll times (at most 86,400 per day), and day boundaries are bridged from a
small table of each day's first and last poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions.clock import epoch_minutes, floor_minute, to_local


def distinct_poll_times(readings: DataFrame, by=("airport",), col: str = "datetime") -> DataFrame:
    return readings.where(F.col(col).isNotNull()).select(
        *by, F.col(col).alias("_t")).distinct().withColumn("_day", F.to_date("_t"))


def consecutive_pairs(times: DataFrame, by=("airport",)) -> DataFrame:
    """(earlier, later) pairs of consecutive distinct times per ``by`` group,
    computed within days and bridged across days."""
    by = list(by)
    w = Window.partitionBy(*by, "_day").orderBy("_t")
    within = times.select(*by, F.lag("_t").over(w).alias("earlier"), F.col("_t").alias("later"))
    within = within.where(F.col("earlier").isNotNull())
    days = times.groupBy(*by, "_day").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    dw = Window.partitionBy(*by).orderBy("_day")
    across = days.select(*by, F.lag("_last").over(dw).alias("earlier"),
                         F.col("_first").alias("later")).where(F.col("earlier").isNotNull())
    return within.unionByName(across)


def detect_gaps(readings: DataFrame, by=("airport",), minutes: int = 15) -> DataFrame:
    """Gaps longer than ``minutes`` between consecutive distinct poll times."""
    pairs = consecutive_pairs(distinct_poll_times(readings, by), by)
    gap = epoch_minutes("later") - epoch_minutes("earlier")
    return pairs.select(*by, F.col("earlier").alias("gap_start"), F.col("later").alias("gap_end"),
                        gap.alias("gap_minutes")).where(F.col("gap_minutes") > minutes)


def detect_gaps_all(readings: DataFrame, minutes: int = 30) -> DataFrame:
    """Gaps in the poll times of all airports together (the pipeline-wide form)."""
    r = readings.withColumn("_all", F.lit("all"))
    return detect_gaps(r, by=("_all",), minutes=minutes).drop("_all")


def pipeline_gap_summary(readings: DataFrame, minutes: int = 30,
                         zone: str = "America/New_York") -> DataFrame:
    """Outages of the whole poller per calendar date of ``zone``: gaps with a
    minute on the date, their minutes on it, and the most of any one gap.

    Poll times of all airports together count by the minute.  A gap over local
    midnight is split there, so the minutes of all dates add up to the gaps.
    """
    polls = readings.select(floor_minute("datetime").alias("datetime"))
    gaps = detect_gaps_all(polls, minutes)
    first = F.to_date(to_local("gap_start", zone))
    last = F.to_date(to_local("gap_end", zone))
    days = gaps.select("gap_start", "gap_end", F.explode(F.sequence(first, last)).alias("local_date"))

    def midnight(day):
        return F.convert_timezone(F.lit(zone), F.lit("UTC"), day.cast("timestamp_ntz"))
    here = (epoch_minutes(F.least("gap_end", midnight(F.date_add("local_date", 1))))
            - epoch_minutes(F.greatest("gap_start", midnight(F.col("local_date")))))
    return days.withColumn("_m", here).where("_m > 0").groupBy("local_date").agg(
        F.count(F.lit(1)).alias("gaps"), F.sum("_m").alias("total_minutes"),
        F.max("_m").alias("worst_minutes"))


def gap_summary(gaps: DataFrame, by=("airport",)) -> DataFrame:
    """Gap count, total and worst minutes per airport, largest total first."""
    return (gaps.groupBy(*by).agg(F.count(F.lit(1)).alias("gaps"),
                                  F.sum("gap_minutes").alias("total_minutes"),
                                  F.max("gap_minutes").alias("worst_minutes"))
            .orderBy(F.col("total_minutes").desc(), *[F.col(b).asc() for b in by]))
