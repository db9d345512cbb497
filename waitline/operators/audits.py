"""Audits across tables: each feed's activity and failures, and checkpoint
names that schedule and readings don't share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.functions.names import schedule_key, squish
from waitline.operators import gaps

COUNTS = ["rows", "polls", "gaps", "payloads", "quarantined", "attempts", "failed_attempts", "log_ok",
          "log_errors"]


def audit_feeds(readings: DataFrame, outcomes: DataFrame, attempts: DataFrame, run_log: DataFrame) -> DataFrame:
    """One row per airport of any source: activity in the readings, payloads
    and how many were rejected, fetch attempts and failures, and the log's
    ``<airport> ok`` and ``Error in <airport>: ...`` lines.

    An airport with gaps but no failure anywhere fails silently.  ``outcomes``
    has one row per payload, with the reason of rejected ones.  Each source is
    reduced to a row per airport before they meet.
    """
    def n(condition=None):
        return F.count(F.lit(1)) if condition is None else F.count_if(condition)

    polls = readings.groupBy("airport", "datetime").agg(n().alias("_n"))
    activity = polls.groupBy("airport").agg(
        F.min("datetime").alias("first_seen"), F.max("datetime").alias("last_seen"),
        F.sum("_n").alias("rows"), F.count("datetime").alias("polls"))
    silent = gaps.detect_gaps(readings).groupBy("airport").agg(n().alias("gaps"))
    fetched = outcomes.groupBy("airport").agg(n().alias("payloads"),
                                              n(F.col("reason").isNotNull()).alias("quarantined"))
    tried = attempts.groupBy("airport").agg(n().alias("attempts"), n(~F.col("success")).alias("failed_attempts"))
    ok = F.regexp_extract("value", r"(?U)^\s*([A-Z]{3}) ok\s*$", 1)
    error = F.regexp_extract("value", r"(?U)^\s*Error in ([A-Z]{3}): \s*\S", 1)
    lines = run_log.select(F.concat(ok, error).alias("airport"), (ok != "").alias("_ok")).where("airport != ''")
    logged = lines.groupBy("airport").agg(n(F.col("_ok")).alias("log_ok"), n(~F.col("_ok")).alias("log_errors"))

    together = activity
    for part in (silent, fetched, tried, logged):
        together = together.unionByName(part, allowMissingColumns=True)
    return together.groupBy("airport").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS])


def audit_schedule_names(readings: DataFrame, hours: DataFrame) -> DataFrame:
    """Names (airport and upper-cased checkpoint) found only in the readings or
    only in the schedule, where a mismatch silently lifts the opening hours.

    ``likely`` lists the other table's names that differ in white space only.
    """
    read = readings.groupBy("airport", schedule_key("checkpoint").alias("checkpoint")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("datetime").alias("last_seen"))
    planned = hours.select("airport", schedule_key("checkpoint").alias("checkpoint")).distinct()
    names = read.withColumn("side", F.lit("readings_only")).unionByName(
        planned.withColumn("side", F.lit("schedule_only")), allowMissingColumns=True)
    names = names.groupBy("airport", "checkpoint").agg(
        F.collect_set("side").alias("_sides"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.max("last_seen").alias("last_seen"))
    names = names.withColumn("_plain", squish("checkpoint"))
    # Spellings of one name in both tables; there are few, whatever the tables' sizes.
    spellings = names.where(F.col("_plain").isNotNull()).groupBy("airport", "_plain").agg(*[
        F.array_sort(F.collect_set(F.when(F.array_contains("_sides", side), F.col("checkpoint")))).alias(f"_in_{side}")
        for side in ("readings_only", "schedule_only")])
    single = names.where(F.size("_sides") == 1).withColumn("side", F.get("_sides", F.lit(0)))
    other = F.when(F.col("side") == "readings_only", F.col("_in_schedule_only")).otherwise(
        F.col("_in_readings_only"))
    return single.join(spellings, ["airport", "_plain"], "left").select(
        "airport", "checkpoint", "side", "rows", "last_seen",
        F.coalesce(other, F.array().cast("array<string>")).alias("likely"))
