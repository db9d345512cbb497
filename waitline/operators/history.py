"""The whole history as one clean table, and pages in retired layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline import schemas
from waitline.functions.clock import to_local
from waitline.functions.names import squish
from waitline.operators import reshape
from waitline.operators.repair import KEY

PLAUSIBLE_LANES = ("wait_time", "wait_time_pre_check", "wait_time_clear")


def clean_history(readings: DataFrame, longest: int = 120):
    """Uniform upper-case names, true local dates, plausible waits and one row
    per airport, checkpoint and poll time.

    Rows without a name go.  Waits below 0 or above ``longest`` minutes become
    NULL.  Of several rows the one with the lowest waits stays (NULL after any
    number), chosen in each task before the shuffle, so a poll with a huge
    number of copies stays cheap.  Returns ``(clean, report)``; the report
    counts rows dropped and cells changed per rule.
    """
    name = F.upper(squish("checkpoint"))
    named = F.coalesce(name != "", F.lit(False))
    day = F.to_date(to_local("datetime", "timezone"))

    def odd(lane):
        return F.coalesce(~F.col(lane).between(0, longest), F.lit(False))
    rules = {"unnamed_rows": ~named, "names": named & (name != F.col("checkpoint")),
             "dates": named & ~day.eqNullSafe(F.col("date")),
             **{f"implausible_{lane}": named & odd(lane) for lane in PLAUSIBLE_LANES}}
    changed = readings.agg(*[F.count_if(c).alias(r) for r, c in rules.items()])

    tidy = readings.where(named).withColumns({
        "checkpoint": name, "date": day,
        **{lane: F.when(~odd(lane), F.col(lane)) for lane in PLAUSIBLE_LANES}})
    copies = tidy.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_rows"))

    def long(counts, names):
        return counts.select(F.inline(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("n")) for r in names])))
    report = long(changed, rules).unionByName(long(copies, ["repeated_rows"]))

    lowest = [F.col(c).asc_nulls_last() for c in (*schemas.LANES, "time", "timezone", "holiday_travel")]
    first = Window.partitionBy(*KEY).orderBy(*lowest)
    clean = tidy.withColumn("_rn", F.row_number().over(first)).where("_rn = 1")
    return clean.select(*schemas.READING_COLUMNS), report


GRID = ("checkpoint", *schemas.LANES)
# Marks after a name in the footnoted layout, and the further lane that has the wait too.
FOOTNOTES = {"*": "wait_time_pre_check", "**": "wait_time_clear", "***": "wait_time_pre_check"}


def read_grid_pages(pages: DataFrame, cells: str = "cells"):
    """Pages with one flat list of cells, five per checkpoint: its name and the
    four lanes' ``0 / 12 min``.  Returns ``(rows, rejected pages)``; a page is
    rejected when its number of cells is no multiple of five."""
    rows = reshape.align_flat_cells(pages, cells, GRID)
    good, rejected = reshape.guard_payloads(rows, [("misaligned", F.col("reason").isNotNull())])
    read = good.select("airport", "datetime", F.inline("aligned"))
    for lane in schemas.LANES:
        read = reshape.parse_wait_text(read, lane, "after_slash")
    return _one_per_name(read), rejected


def read_footnoted_pages(pages: DataFrame, items: str = "items") -> DataFrame:
    """Pages that list ``name`` and ``wait`` per checkpoint, where stars after
    the name say which other lane has the same wait."""
    read = pages.select("airport", "datetime", F.inline(items))
    read = reshape.parse_wait_text(read, "wait", "first")
    read = (read.withColumn("_mark", F.regexp_extract("name", r"(?U)(\**)\s*$", 1))
            .withColumn("checkpoint", F.regexp_replace("name", r"(?U)\*+\s*$", "")))
    lanes = {"": ["wait_time"], **{mark: ["wait_time", lane] for mark, lane in FOOTNOTES.items()}}
    return _one_per_name(reshape.route_lanes(read, "_mark", lanes, "wait"))


def _one_per_name(read: DataFrame) -> DataFrame:
    return read.groupBy("airport", squish("checkpoint").alias("checkpoint"), "datetime").agg(
        *[F.max(lane).alias(lane) for lane in schemas.LANES])
