"""Day-versus-baseline data-quality checks, the watchdog and key audits.

Each day check compares ``day`` with the 7 stored dates before it, after
collapsing white space in checkpoint names (case kept), and returns rows of
``(check, airport, checkpoint, detail)``.  The date bound is a literal, so
the scan reads only the 8 date partitions involved.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.functions.names import squish
from waitline.session import checkpoint_root
from waitline.sources.tables import max_value

ISSUE_COLUMNS = ["check", "airport", "checkpoint", "detail"]


def resolve_day(readings: DataFrame, day=None) -> _dt.date | None:
    """The checked day: given, or the day before the latest stored date."""
    if day is not None:
        return day if isinstance(day, _dt.date) else _dt.date.fromisoformat(str(day))
    latest = max_value(readings.select("date"), "date")
    return None if latest is None else latest - _dt.timedelta(days=1)


def day_window(readings: DataFrame, day: _dt.date) -> DataFrame:
    """Rows of ``day`` and its 7-day baseline, names squished, flagged."""
    lo = day - _dt.timedelta(days=7)
    return (readings.where(F.col("date").between(F.lit(lo), F.lit(day)))
            .withColumn("checkpoint", squish("checkpoint"))
            .withColumn("_is_day", F.col("date") == F.lit(day)))


LANES_CHECKED = ["wait_time", "wait_time_pre_check", "wait_time_clear"]


def daily_counts(w: DataFrame, ceiling: int = 120) -> DataFrame:
    """The window reduced to one row per (airport, checkpoint, date): rows,
    standard values, and rows with a checked lane outside 0..``ceiling``
    with their lowest and highest lane value.  Every check reads this small
    table, so the readings are scanned once for all of them."""
    bad = F.lit(False)
    for c in LANES_CHECKED:
        bad = bad | F.coalesce((F.col(c) < 0) | (F.col(c) > ceiling), F.lit(False))
    return w.groupBy("airport", "checkpoint", "date", "_is_day").agg(
        F.count(F.lit(1)).alias("rows"), F.count("wait_time").alias("n_std"),
        F.count_if(bad).alias("n_bad"),
        F.min(F.when(bad, F.least(*LANES_CHECKED))).alias("bad_lo"),
        F.max(F.when(bad, F.greatest(*LANES_CHECKED))).alias("bad_hi"))


def _issues(df: DataFrame, check: str, detail) -> DataFrame:
    return df.select(F.lit(check).alias("check"), "airport",
                     (F.col("checkpoint") if "checkpoint" in df.columns
                      else F.lit(None).cast("string")).alias("checkpoint"),
                     detail.alias("detail"))


def _per_airport(d: DataFrame) -> DataFrame:
    base, today = ~F.col("_is_day"), F.col("_is_day")
    return d.groupBy("airport").agg(
        F.coalesce(F.sum(F.when(base, F.col("rows"))), F.lit(0)).alias("base_rows"),
        F.count_distinct(F.when(base, F.col("date"))).alias("base_days"),
        F.coalesce(F.sum(F.when(today, F.col("rows"))), F.lit(0)).alias("day_rows"),
        F.coalesce(F.sum(F.when(today, F.col("n_std"))), F.lit(0)).alias("day_std"))


def check_airport_absent(d: DataFrame) -> DataFrame:
    a = _per_airport(d).where((F.col("base_rows") > 0) & (F.col("day_rows") == 0))
    return _issues(a, "airport_absent", F.format_string(
        "no rows on the day; %d rows on %d baseline days", "base_rows", "base_days"))


def check_volume_drop(d: DataFrame, ratio: float = 0.5) -> DataFrame:
    a = _per_airport(d).where(F.col("base_rows") > 0)
    mean = F.col("base_rows") / F.col("base_days")
    a = a.where(F.col("day_rows") < F.lit(ratio) * mean)
    return _issues(a, "volume_drop", F.format_string(
        "%d rows vs %d rows on %d baseline days", "day_rows", "base_rows", "base_days"))


def check_checkpoint_dropoff(d: DataFrame, min_days: int = 5) -> DataFrame:
    per = d.groupBy("airport", "checkpoint").agg(
        F.count_distinct(F.when(~F.col("_is_day"), F.col("date"))).alias("base_days"),
        F.coalesce(F.sum(F.when(F.col("_is_day"), F.col("rows"))), F.lit(0)).alias("day_rows"))
    # The detail's denominator: baseline dates present table-wide (at most 7).
    total = d.where(~F.col("_is_day")).agg(F.count_distinct("date").alias("n")).first()["n"]
    hit = per.where((F.col("base_days") >= min_days) & (F.col("day_rows") == 0))
    return _issues(hit, "checkpoint_dropoff", F.format_string(
        "absent on the day; seen on %d of %d baseline days", "base_days", F.lit(total)))


def check_implausible(d: DataFrame, ceiling: int = 120) -> DataFrame:
    """Reads the out-of-range counts of :func:`daily_counts`, built with the
    same ``ceiling``."""
    per = d.where(F.col("_is_day") & (F.col("n_bad") > 0)).groupBy("airport", "checkpoint").agg(
        F.sum("n_bad").alias("n"), F.min("bad_lo").alias("lo"), F.max("bad_hi").alias("hi"))
    return _issues(per, "implausible", F.format_string(
        "%d rows outside 0..%d (min %d, max %d)", "n", F.lit(ceiling), "lo", "hi"))


def check_all_null(d: DataFrame) -> DataFrame:
    a = _per_airport(d).where((F.col("day_rows") > 0) & (F.col("day_std") == 0))
    return _issues(a, "all_null", F.format_string("%d rows, no standard value", "day_rows"))


def validate_day(readings: DataFrame, day=None) -> DataFrame:
    """All five checks for ``day`` as one issues table; empty means clean.

    The day and its baseline are reduced once to :func:`daily_counts`,
    which is checkpointed (a small table in the shared checkpoint folder),
    so the five checks share one scan of the readings.
    """
    d = resolve_day(readings, day)
    if d is None:
        return readings.sparkSession.createDataFrame([], "check string, airport string, "
                                                     "checkpoint string, detail string")
    checkpoint_root(readings.sparkSession)
    w = day_window(readings.select("airport", "checkpoint", "date", *LANES_CHECKED), d)
    counts = daily_counts(w).checkpoint()
    parts = [check_airport_absent(counts), check_volume_drop(counts),
             check_checkpoint_dropoff(counts), check_implausible(counts), check_all_null(counts)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_check(readings: DataFrame, check, day=None, **kw) -> DataFrame:
    d = resolve_day(readings, day) or _dt.date(1970, 1, 1)  # a table without rows has no issues on any day
    counts = daily_counts(day_window(readings, d), kw.get("ceiling", 120))
    return check(counts, **kw)


START_PATTERN = r"Start Run (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})"


def check_freshness(run_log: DataFrame, as_of: _dt.datetime = _dt.datetime(2026, 2, 25),
                    minutes: int = 20) -> DataFrame:
    """Time since the latest start-of-run stamp not after ``as_of``; stale
    above ``minutes`` or when no start line exists.  Line order is not used:
    the latest stamp wins."""
    stamp = F.try_to_timestamp(F.regexp_extract("value", START_PATTERN, 1),
                               F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    last = (run_log.where(F.col("value").rlike(START_PATTERN)).select(stamp.alias("s"))
            .where(F.col("s") <= as_of_col).agg(F.max("s").alias("last_start")))
    since = (F.unix_seconds(as_of_col.cast("timestamp"))
             - F.unix_seconds(F.col("last_start").cast("timestamp"))) / 60.0
    return last.select(as_of_col.alias("as_of"), "last_start",
                       since.cast("double").alias("minutes_since"),
                       (F.col("last_start").isNull() | (since > minutes)).alias("stale"))


def duplicate_keys(readings: DataFrame, keys=("airport", "checkpoint", "datetime")) -> DataFrame:
    """Key groups holding more than one row (NULL key parts group together)."""
    # Few keys repeat, so counting before the shuffle would hold nearly every row
    # of a scan task, and a row group of 128 MB has some 20 million.
    return (readings.repartition(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))
