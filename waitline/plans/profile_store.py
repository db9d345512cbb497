"""The profile kept up to date from stored sums per day.

A store holds the sums, counts and maxima of each day, and of aligned blocks of
2, 4, 8, ... days merged from them.  Any stretch of days is a few such blocks, so a
year of 366 days takes at most 16 of them, and a day that leaves the year simply
isn't part of them any more.  That holds for maxima too, which can't be taken back
out of a running total.

A nightly run counts the readings of each date.  Only days whose number changed
are read: the new one, and older ones with late rows.  Each run writes its blocks
into its own folder and then, in one small table, which run holds which block.  A
run that fails changes nothing, and the next one starts from the last whole run.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline import schemas
from waitline.operators import schedule, summary
from waitline.session import configure, new_work_dir
from waitline.sources import sinks, tables

#: The largest blocks span 2**TOP days.
TOP = 8
EPOCH = _dt.date(1970, 1, 1)
KEYS = ["airport", "checkpoint", "_weekday", "_sec"]
INDEX = "run long, folder string, level int, block int, n long"
Blocks = dict[tuple[int, int], tuple[str, int]]


def _day(number: int) -> _dt.date:
    return EPOCH + _dt.timedelta(days=number)


def stored_blocks(spark: SparkSession, store: str) -> tuple[int, Blocks]:
    """The number of the last whole run, and for each (level, block) the folder
    that holds it and its number of readings."""
    runs = tables.versions(spark, os.path.join(store, "index"), "run")
    if not runs:
        return 0, {}
    index = spark.read.schema(INDEX).parquet(os.path.join(store, "index", f"run={max(runs)}"))
    return max(runs), {(r["level"], r["block"]): (r["folder"], r["n"]) for r in index.collect()}


def covering(first: int, last: int, blocks: Blocks) -> list[tuple[int, int]]:
    """The fewest aligned blocks that make up the days ``first`` to ``last``,
    without those that hold no readings."""
    out = []
    while first <= last:
        level = 0
        while level < TOP and first % 2 ** (level + 1) == 0 and first + 2 ** (level + 1) - 1 <= last:
            level += 1
        out.append((level, first >> level))
        first += 2 ** level
    return [b for b in out if b in blocks]


def read_blocks(spark: SparkSession, store: str, blocks: Blocks, wanted: list[tuple[int, int]]) -> DataFrame:
    """The rows of the wanted blocks, with ``block`` as a column."""
    paths = [os.path.join(store, blocks[b][0], f"level={b[0]}", f"block={b[1]}") for b in wanted]
    return spark.read.option("basePath", store).parquet(*paths)


def merged(rows: DataFrame, *more) -> DataFrame:
    lanes = [lane for _, lane, _ in summary.SUMMARY_LANES]
    return rows.groupBy(*more, *KEYS).agg(*[a for lane in lanes for a in (
        F.sum(f"_s_{lane}").alias(f"_s_{lane}"), F.sum(f"_n_{lane}").alias(f"_n_{lane}"), F.max(f"_m_{lane}").alias(f"_m_{lane}"))])


def halved(rows: DataFrame) -> DataFrame:
    """Blocks of the next level.  Rows are dealt by block, so they are merged where
    they are written and shuffled only once."""
    return merged(rows.withColumn("block", F.shiftright("block", 1)).repartition("block"), "block")


def refresh(spark: SparkSession, readings: DataFrame, store: str, days: int = 365,
            changed: list[_dt.date] = ()) -> tuple[Blocks, list[_dt.date], int | None]:
    """Bring the store up to date with the trailing year of ``readings``.

    Returns its blocks, the dates that were read, and the number of the latest
    day.  Dates whose rows were changed in place, with as many rows as before,
    have to be named in ``changed``.
    """
    run, blocks = stored_blocks(spark, store)
    counts = {(d - EPOCH).days: n for d, n in readings.where("date IS NOT NULL").groupBy("date").count().collect()}
    if not counts:
        return blocks, [], None
    last = max(counts)
    first = last - days
    again = {(d - EPOCH).days for d in changed}
    held = {day: n for (level, day), (_, n) in blocks.items() if level == 0}
    stale = sorted(day for day in range(first, last + 1)
                   if counts.get(day, 0) != held.get(day, 0) or (day in again and day in counts))
    if not stale:
        return blocks, [], last
    run, folder = run + 1, f"run={run + 1}-{uuid.uuid4().hex[:8]}"
    full = {b: x for b, x in blocks.items() if b[0] or b[1] >= first}
    lanes = [lane for _, lane, _ in summary.SUMMARY_LANES]
    columns = ["airport", "checkpoint", "date", "time", "timezone", *lanes]
    dates = [_day(d) for d in stale if d in counts]
    for day in stale:
        full.pop((0, day), None)
        if day in counts:
            full[0, day] = folder, counts[day]
    write = lambda rows, level: rows.write.mode("overwrite").partitionBy("block").parquet(
        os.path.join(store, folder, f"level={level}"))
    if dates:
        # A range for the scan to prune by, and the very days.
        fresh = readings.select(*columns).where(F.col("date").between(min(dates), max(dates)) & F.col("date").isin(dates))
        write(summary.by_second(fresh, F.datediff("date", F.lit(EPOCH)).alias("block")).repartition("block"), 0)
    changed_blocks = set(stale)
    for level in range(1, TOP + 1):
        # Blocks that end after the latest day would change again tomorrow.
        changed_blocks = {b >> 1 for b in changed_blocks if ((b >> 1) + 1 << level) - 1 <= last and (b >> 1 << level) >= first}
        parts = {b: [c for c in ((level - 1, 2 * b), (level - 1, 2 * b + 1)) if c in full] for b in changed_blocks}
        for b, inside in parts.items():
            full.pop((level, b), None)
            if inside:
                full[level, b] = folder, sum(full[c][1] for c in inside)
        if inside := sorted(c for x in parts.values() for c in x):
            write(halved(read_blocks(spark, store, full, inside)), level)
    index = [(run, at, level, block, n) for (level, block), (at, n) in full.items()]
    spark.createDataFrame(index, INDEX).coalesce(1).write.mode("overwrite").parquet(os.path.join(store, "index", f"run={run}"))
    return full, dates, last


def update_summary(spark: SparkSession, root: str, store: str | None = None, days: int = 365,
                   changed: list[_dt.date] = ()) -> DataFrame:
    """The same profile as a full build, from the stored sums in ``store`` and
    the readings of the days that are new or have changed.

    The opening hours in force are applied to the sums, so new hours count for
    the whole year at once.  Without ``store`` a new one is made.
    """
    configure(spark)
    store = store or new_work_dir(spark, "profile-store")
    blocks, _, last = refresh(spark, tables.readings(spark, root), store, days, changed)
    wanted = [] if last is None else covering(last - days, last, blocks)
    if not wanted:
        return spark.createDataFrame([], schemas.SUMMARY)
    built = os.path.join(new_work_dir(spark, "summary"), "summary.parquet")
    seconds = merged(read_blocks(spark, store, blocks, wanted))
    sinks.publish_summary(summary.profile_under(seconds, schedule.latest_hours(tables.hours(spark, root))), built)
    return spark.read.schema(schemas.SUMMARY).parquet(built)
