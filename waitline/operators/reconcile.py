"""Replica reconciliation: incremental sync, backfill, comparisons, diffs.

Keys are (airport, checkpoint, datetime) compared null-safe.  Catalyst
plans ``<=>`` join keys as ordinary equi-join keys, so anti-joins stay
shuffle or broadcast hash joins; both sides are bounded by time first.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline import schemas
from waitline.operators.joins import small_side
from waitline.sources.tables import max_value

KEY = ("airport", "checkpoint", "datetime")
EMPTY_WATERMARK = _dt.datetime(1900, 1, 1)


def null_safe_on(left: DataFrame, right: DataFrame, keys=KEY):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def watermark(target: DataFrame, col: str = "datetime") -> _dt.datetime:
    """The target's latest time, or 1900-01-01 when it is empty."""
    m = max_value(target.select(col), col)
    return EMPTY_WATERMARK if m is None else m


def rows_after(source: DataFrame, mark: _dt.datetime, col: str = "datetime") -> DataFrame:
    """Source rows strictly newer than ``mark`` (a literal, pushed to the scan).
    Late, tied and NULL-time rows are not copied."""
    return source.where(F.col(col) > F.lit(mark).cast("timestamp_ntz"))


def missing_keys(source: DataFrame, target: DataFrame, start=None, end=None,
                 keys=KEY, col: str = "datetime") -> DataFrame:
    """Source rows (repeats kept) whose key the target lacks, optionally in an
    inclusive time range applied to both sides before the anti-join."""
    s, t = source, target.select(*keys)
    if start is not None:
        s = s.where(F.col(col) >= F.lit(start).cast("timestamp_ntz"))
        t = t.where(F.col(col) >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        s = s.where(F.col(col) <= F.lit(end).cast("timestamp_ntz"))
        t = t.where(F.col(col) <= F.lit(end).cast("timestamp_ntz"))
    t = t.distinct()
    return s.join(t, null_safe_on(s, t, keys), "left_anti")


def counts_by_airport(rows: DataFrame) -> DataFrame:
    return rows.groupBy("airport").agg(F.count(F.lit(1)).alias("n"))


def compare_replicas(a: DataFrame, b: DataFrame, since=None) -> DataFrame:
    """Rows and last-seen time per airport in both replicas, ordered by the
    absolute difference in rows."""
    def side(df, tag):
        d = df if since is None else df.where(F.col("datetime") >= F.lit(since).cast("timestamp_ntz"))
        return d.groupBy("airport").agg(F.count(F.lit(1)).alias(f"rows_{tag}"),
                                        F.max("datetime").alias(f"last_{tag}"))
    j = side(a, "a").join(side(b, "b"), "airport", "full")
    j = (j.withColumn("rows_a", F.coalesce("rows_a", F.lit(0)).cast("long"))
         .withColumn("rows_b", F.coalesce("rows_b", F.lit(0)).cast("long")))
    j = j.withColumn("diff", F.col("rows_a") - F.col("rows_b"))
    return j.select("airport", "rows_a", "rows_b", "last_a", "last_b", "diff").orderBy(
        F.abs("diff").desc(), F.col("airport").asc())


def key_difference(a: DataFrame, b: DataFrame, keys=("airport",)) -> DataFrame:
    """Distinct keys on exactly one side, with ``side`` = only_a / only_b."""
    ka, kb = a.select(*keys).distinct(), b.select(*keys).distinct()
    return (ka.subtract(kb).withColumn("side", F.lit("only_a"))
            .unionByName(kb.subtract(ka).withColumn("side", F.lit("only_b"))))


def schema_differences(old: DataFrame, new: DataFrame) -> list[str]:
    """Column name and type differences between two schemas, as text."""
    o = {f.name: f.dataType.simpleString() for f in old.schema.fields}
    n = {f.name: f.dataType.simpleString() for f in new.schema.fields}
    out = [f"only_old column {c} {t}" for c, t in o.items() if c not in n]
    out += [f"only_new column {c} {t}" for c, t in n.items() if c not in o]
    out += [f"type of {c}: {o[c]} -> {n[c]}" for c in o if c in n and o[c] != n[c]]
    return out


def diff_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Multiset difference both ways in one aggregation: each distinct row
    with ``n`` = surplus count on the side that has more (NULLs equal)."""
    cols = [c for c in new.columns if c in old.columns]
    tagged = (new.select(*cols, F.lit(1).alias("_d"))
              .unionByName(old.select(*cols, F.lit(-1).alias("_d"))))
    # Most rows are distinct on their side, so counting before the shuffle would
    # hold nearly every row of a scan task and merge few.
    g = tagged.repartition(*cols).groupBy(*cols).agg(F.sum("_d").alias("_n")).where(F.col("_n") != 0)
    return g.select(*cols, F.when(F.col("_n") > 0, "only_new").otherwise("only_old").alias("side"),
                    F.abs("_n").cast("long").alias("n"))


def digest_tree(table: DataFrame) -> DataFrame:
    """Row count and digest of each branch of ``table``: all of it (depth 0), each
    airport (1), each month of an airport (2) and each date (3).

    A branch's digest sums hashes of its rows, so it doesn't depend on their
    order and a branch's digest is the sum of those below it.  The tree is small
    and can be stored beside a replica, or sent to where the other one is.
    """
    keys = ["airport", "month", "date"]
    value = F.xxhash64(*sorted(table.columns))
    leaves = table.groupBy("airport", F.trunc("date", "month").alias("month"), "date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(value.cast("decimal(38,0)")).alias("digest"),
        F.sum(F.xxhash64(value, F.lit(1)).cast("decimal(38,0)")).alias("check"))
    depth = F.lit(3) - F.bit_count(F.grouping_id())
    return leaves.rollup(*keys).agg(F.sum("rows").alias("rows"), F.sum("digest").alias("digest"), F.sum("check").alias("check"),
                                    depth.cast("int").alias("depth"))


def differing_days(a: DataFrame, b: DataFrame) -> DataFrame:
    """``airport``, ``month`` and ``date`` of the leaves that differ between two
    trees of :func:`digest_tree`, found from the root down: below a branch that
    is equal, nothing is compared."""
    changed = None
    for depth, keys in enumerate([[], ["airport"], ["airport", "month"], ["airport", "month", "date"]]):
        below = [t.where(F.col("depth") == depth).select("airport", "month", "date", "rows", "digest", "check") for t in (a, b)]
        if changed is not None and keys[:-1]:
            below = [t.join(F.broadcast(changed), null_safe_on(t, changed, keys[:-1]), "left_semi") for t in below]
        both = below[0].withColumn("side", F.lit(1)).unionByName(below[1].withColumn("side", F.lit(-1)))
        changed = (both.groupBy("airport", "month", "date").agg(
            *[F.sum(F.col(c) * F.col("side")).alias(c) for c in ("rows", "digest", "check")])
            .where("rows != 0 OR digest != 0 OR check != 0").select("airport", "month", "date"))
    return changed


def rows_of_days(table: DataFrame, days: DataFrame, limit: int = 1000) -> DataFrame:
    """The rows of ``table`` on those days.  Up to ``limit`` dates also become a
    literal filter, by which the scan skips other files and partitions."""
    dates = [r[0] for r in days.select("date").distinct().limit(limit + 1).collect()]
    if len(dates) <= limit:
        known = F.col("date").isin([d for d in dates if d is not None])
        table = table.where(known | F.col("date").isNull() if None in dates else known)
    return table.join(small_side(days), null_safe_on(table, days, ["airport", "date"]), "left_semi")


def readings_columns(df: DataFrame) -> DataFrame:
    return df.select(*schemas.READING_COLUMNS)
