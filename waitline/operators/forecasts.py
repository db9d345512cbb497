"""Forecasts of standard waits, learned from the history.

The profile averages the few readings of each quarter-hour of a weekday, so it is
unsteady where readings are sparse, is pulled up by absurd values, and says nothing
where there were none.  A forecast is built up from coarse to fine instead.  It
starts from the usual wait anywhere.  Each step of :data:`STEPS` then adds what is
usual for its groups beyond the steps before: for the airport, the checkpoint, the
time of day, and so on.  "Usual" is the median, which absurd values hardly move, and
a group with few readings adds only part of its own.  The steps add up logarithms,
because rush hours multiply a checkpoint's wait.

What was learned is one small table, a row for each group.  A checkpoint that it
doesn't know gets the steps that it does know: its airport's level, the time of day.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline.functions.clock import bucket_seconds, format_hms
from waitline.functions.names import schedule_key, squish
from waitline.operators import summary
from waitline.operators.joins import small_side
from waitline.operators.profile_review import PROFILE_KEY, same_key
from waitline.operators.schedule import add_open_flags, attach_schedule, latest_hours, local_parts, nest_schedule
from waitline.sources import sinks
from waitline.sources.tables import max_value

#: What the groups of each step have in common, from coarse to fine.
STEPS = [[], ["airport"], ["airport", "name"], ["slot"], ["weekday", "hour"], ["airport", "hour"],
         ["airport", "name", "hour"], ["airport", "name", "weekday", "hour"]]
#: A group of this many readings adds half of its own median.
HALF_TRUST = 10
#: The time a forecast is for: its place, and its hour in local time.
CELL = ["airport", "name", "weekday", "hour", "slot"]


def counted_waits(readings: DataFrame, hours: DataFrame) -> DataFrame:
    """The readings whose standard wait counts in the profile: the lane is open
    and the checkpoint active.  Adds ``_weekday`` and ``_sec``."""
    waits = local_parts(readings.where("wait_time IS NOT NULL"))
    waits = attach_schedule(waits, nest_schedule(latest_hours(hours)))
    waits = add_open_flags(waits, F.col("_weekday"), F.col("_sec")).where(F.col("open_std") & F.col("_active"))
    return waits.select(*readings.columns, "_weekday", "_sec")


def with_cell(waits: DataFrame) -> DataFrame:
    """Add the columns of :data:`CELL` to counted waits.  Letter case and white
    space of a name don't matter, and a missing name is a name of its own."""
    return waits.withColumns({
        "name": F.upper(squish(F.coalesce("checkpoint", F.lit("")))), "weekday": F.col("_weekday"),
        "hour": F.floor(F.col("_sec") / 3600).cast("int"), "slot": F.floor(F.col("_sec") / 900).cast("int")})


def _group(step: int) -> Column:
    """The group of a cell in a step, as text."""
    return F.to_json(F.struct(F.lit(step).alias("step"), *STEPS[step]))


def learn(waits: DataFrame, store: str) -> DataFrame:
    """Learn from counted waits and keep the result in the new folder ``store``.

    The readings are counted per cell and wait first, so the steps work on a table
    that doesn't grow with the number of polls.  Returns the learned table: ``grp``
    and ``usual``, the logarithm that the group adds.
    """
    spark = waits.sparkSession
    cells = with_cell(waits).groupBy(*CELL, F.greatest("wait_time", F.lit(0)).alias("wait")).agg(
        F.count(F.lit(1)).alias("n")).withColumn("rest", F.log1p("wait"))
    path = os.path.join(store, "terms.parquet")
    for step in range(len(STEPS)):
        counted = os.path.join(store, "steps", f"before={step}")
        sinks.replace_table(cells, counted)
        cells = spark.read.parquet(counted).withColumn("grp", _group(step))
        # Hundredths keep the number of distinct values per median small.
        usual = F.percentile(F.round("rest", 2), 0.5, F.col("n")) * F.sum("n") / (F.sum("n") + HALF_TRUST)
        terms = cells.groupBy("grp").agg(usual.alias("usual"))
        terms.write.mode("overwrite").parquet(os.path.join(path, f"step={step}"))
        terms = spark.read.parquet(os.path.join(path, f"step={step}"))
        cells = cells.join(small_side(terms), "grp").withColumn("rest", F.col("rest") - F.col("usual")).drop("grp", "usual")
    return read_learned(spark, store)


def read_learned(spark, store: str) -> DataFrame:
    """The table that :func:`learn` kept in ``store``."""
    return spark.read.schema("grp string, usual double").parquet(os.path.join(store, "terms.parquet"))


def forecast(waits: DataFrame, learned: DataFrame) -> DataFrame:
    """Add ``predicted_wait`` in minutes to rows with the columns of :data:`CELL`.

    Each distinct cell is forecast once.  Cells without any known group get 0.
    """
    cells = waits.select(*CELL).distinct().withColumn("grp", F.explode(F.array(*[_group(s) for s in range(len(STEPS))])))
    told = cells.join(small_side(learned), "grp", "left").groupBy(*CELL).agg(
        F.greatest(F.expm1(F.coalesce(F.sum(F.round("usual", 6).cast("decimal(18,6)")), F.lit(0)).cast("double")),
                   F.lit(0.0)).alias("predicted_wait"))
    told = told.select(F.struct(*CELL).alias("_cell"), "predicted_wait")
    return waits.withColumn("_cell", F.struct(*CELL)).join(small_side(told), "_cell").drop("_cell")


def forecast_waits(readings: DataFrame, hours: DataFrame, store: str, test_days: int = 28) -> DataFrame:
    """Learn from all but the last ``test_days`` dates, then forecast each counted
    standard wait of those, next to what the profile of the same history says
    (NULL where it has no average)."""
    latest = max_value(readings.select("date"), "date") or _dt.date(1970, 1, 1)
    border = F.lit(latest - _dt.timedelta(days=test_days))
    history = readings.where(F.col("date") <= border)
    columns = ["airport", "checkpoint", "datetime", "time", "timezone", "wait_time"]
    learned = learn(counted_waits(history.select(*columns), hours), store)
    actual = forecast(with_cell(counted_waits(readings.where(F.col("date") > border).select(*columns), hours)), learned)
    actual = actual.withColumns({"checkpoint": schedule_key("checkpoint"), "bucket_time": format_hms(bucket_seconds("_sec"))})
    profile = summary.build_summary(history, hours).select(
        *[F.col(k).alias(f"_p_{k}") for k in PROFILE_KEY], F.col("avg_time_std").alias("profile_wait"))
    return actual.join(profile, same_key(actual, profile, "_p_"), "left").select(
        "airport", "checkpoint", "datetime", "wait_time", "profile_wait", "predicted_wait")
