"""DataFrame-level building blocks of the feed normalisers.

The feed jobs fuse these steps into one projection per payload (see
:mod:`waitline.feeds`), so each body is parsed once.  The same steps are
offered here as table operators for one-off reshapes, repairs and new
feeds: each takes and returns a DataFrame and uses the same column
expressions the feeds use, so both paths agree.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline import schemas
from waitline.feeds.core import LANE_FIELDS, first_reason, stamp
from waitline.functions.clock import bucket_seconds, format_hms
from waitline.functions.names import squish
from waitline.functions.text import (after_last_dash, after_slash, first_int, largest_int, num,
                                     to_minutes_int)
from waitline.operators.joins import small_side
from waitline.operators.schedule import local_parts
from waitline.sources import airports, tables


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Captured payloads (id, airport, request key, fetch time, body) with
    their declared schema."""
    return tables.scan_table(spark, path, schemas.PAYLOADS)


def load_airports(spark: SparkSession, csv_path: str) -> DataFrame:
    """The headerless world airport list, typed, with its unknown-value
    marker turned into '' (codes, DST, zone name) or NULL (UTC offset)."""
    return airports.normalize_airport_codes(airports.read_airport_csv(spark, csv_path))


def stamp_readings(df: DataFrame, ts: str = "fetched_at") -> DataFrame:
    """Add ``datetime``, ``time`` (minute), ``timezone`` (the airport's zone)
    and ``date`` (airport-local) from the UTC fetch time ``ts``."""
    return stamp(df, ts)


def normalize_names(df: DataFrame, col: str = "checkpoint", squish_spaces: bool = True,
                    upper: bool = False, drop_blank: bool = False) -> DataFrame:
    """Clean a name column: collapse any Unicode white space and trim, upper
    case, and drop rows whose name is NULL or blank, each when asked."""
    c = F.col(col)
    if squish_spaces:
        c = squish(c)
    if upper:
        c = F.upper(c)
    out = df.withColumn(col, c)
    if drop_blank:
        out = out.where(F.col(col).isNotNull() & (F.trim(F.col(col)) != ""))
    return out


_PARSERS = {"first": first_int, "largest": largest_int, "after_dash": after_last_dash,
            "after_slash": after_slash}


def parse_wait_text(df: DataFrame, col: str, mode: str = "first", out: str | None = None,
                    null_tokens: Sequence[str] = ("-", "n/a", "closed"),
                    zero_tokens: Sequence[str] = ("no wait",)) -> DataFrame:
    """Free-text wait to whole minutes in ``out`` (default ``col``).

    A zero token is 0 and a NULL token NULL (both matched trimmed, any
    case); otherwise ``first`` takes the first integer, ``largest`` the
    largest (``4-7 mins`` is 7), ``after_dash`` the number after the last
    ``-`` (``9-13`` is 13) and ``after_slash`` the one after a ``/``
    (``0 / 12 min`` is 12).  Text without digits is NULL.
    """
    t = F.lower(F.trim(F.col(col)))
    value = _PARSERS[mode](F.col(col))
    parsed = (F.when(t.isin(*zero_tokens), F.lit(0))
              .when(t.isin(*null_tokens), F.lit(None).cast("int"))
              .otherwise(value))
    return df.withColumn(out or col, parsed)


def conservative_minutes(df: DataFrame, estimates: Mapping[str, str], out: str) -> DataFrame:
    """The larger non-NULL of several estimates, in whole minutes (half to
    even).  ``estimates`` maps a column to its unit, ``seconds`` or
    ``minutes``; text and numbers are both read."""
    mins = [num(c) / 60.0 if unit == "seconds" else num(c) for c, unit in estimates.items()]
    best = mins[0] if len(mins) == 1 else F.greatest(*mins)
    return df.withColumn(out, to_minutes_int(best))


def mask_closed(df: DataFrame, flag: str, lanes: Sequence[str] = LANE_FIELDS,
                closed_when: bool = True) -> DataFrame:
    """NULL the lane values of rows whose ``flag`` says closed: the flag is
    ``closed_when`` (true for an ``isClosed`` flag, false for ``isOpen``).
    A NULL flag counts as false, so a lane that doesn't say it is open is closed."""
    closed = F.coalesce(F.col(flag).cast("boolean") == F.lit(closed_when), F.lit(not closed_when))
    for lane in lanes:
        df = df.withColumn(lane, F.when(~closed, F.col(lane)))
    return df


def route_lanes(df: DataFrame, selector: str, rules: Mapping[str, str | Sequence[str]], value: str,
                reason: str = "reason", available: Column | None = None) -> DataFrame:
    """Send ``value`` to lane columns by the text in ``selector``.

    ``rules`` maps selector text to a lane (``wait_time``,
    ``wait_time_pre_check`` ...) or to several that share the value; each lane
    column gets the value on its rows and NULL elsewhere, and so does every
    lane of a row that isn't ``available``.  Rows whose selector matches no
    rule get ``reason`` = ``unknown_lane`` so the caller can reject their poll.
    """
    if available is not None:
        df = df.withColumn(value, F.when(available, F.col(value)))
    for lane in LANE_FIELDS:
        hit = [k for k, v in rules.items() if lane in ([v] if isinstance(v, str) else v)]
        df = df.withColumn(lane, F.when(F.col(selector).isin(*hit), F.col(value))
                           if hit else F.lit(None).cast("int"))
    known = F.coalesce(F.col(selector).isin(*rules.keys()), F.lit(False))
    return df.withColumn(reason, F.when(~known, F.lit("unknown_lane")))


def pivot_lanes(long: DataFrame, keys: Sequence[str], lane: str = "lane", value: str = "value",
                lane_map: Mapping[str, str] | None = None) -> DataFrame:
    """Long (keys, lane, value) rows to one wide row per key with a column
    per lane; two values for one lane keep the larger.  The lane list is
    given, so no extra job discovers the pivot values."""
    lane_map = lane_map or {f: f for f in LANE_FIELDS}
    aggs = []
    for name in LANE_FIELDS:
        sources = [k for k, v in lane_map.items() if v == name]
        aggs.append((F.max(F.when(F.col(lane).isin(*sources), F.col(value)))
                     if sources else F.max(F.lit(None).cast("int"))).cast("int").alias(name))
    return long.groupBy(*keys).agg(*aggs)


def align_cells(df: DataFrame, columns: Sequence[str], out: str = "aligned",
                reason: str = "reason") -> DataFrame:
    """Zip parallel array columns (names, messages, times ...) by position
    into one array of structs; unequal lengths set ``reason`` =
    ``misaligned`` and leave ``out`` NULL, so a shifted page is rejected
    instead of pairing the wrong cells."""
    sizes = [F.coalesce(F.size(c), F.lit(0)) for c in columns]
    equal = F.lit(True)
    for s in sizes[1:]:
        equal = equal & (s == sizes[0])
    return (df.withColumn(out, F.when(equal, F.arrays_zip(*[F.col(c) for c in columns])))
            .withColumn(reason, F.when(~equal, F.lit("misaligned"))))


def align_flat_cells(df: DataFrame, column: str, names: Sequence[str], out: str = "aligned",
                     reason: str = "reason") -> DataFrame:
    """Cut one flat list of cells into records of ``len(names)`` cells, as an
    array of structs; a list that doesn't divide sets ``reason`` =
    ``misaligned`` and leaves ``out`` NULL."""
    n = len(names)
    size = F.coalesce(F.size(column), F.lit(0))
    starts = F.when(size > 0, F.sequence(F.lit(0), size - 1, F.lit(n))).otherwise(F.array().cast("array<int>"))
    records = F.transform(starts, lambda i: F.struct(*[
        F.get(F.col(column), i + k).alias(name) for k, name in enumerate(names)]))
    whole = size % n == 0
    return (df.withColumn(out, F.when(whole, records))
            .withColumn(reason, F.when(~whole, F.lit("misaligned"))))


def guard_payloads(parsed: DataFrame, rules: Sequence[tuple[str, Column]]):
    """Split parsed payloads into ``(good, rejected)``.

    ``rules`` are (reason, failed) pairs checked in order; the first that
    fails (a NULL check counts as failing) names the rejection.  Both sides
    come from one expression, so every row lands in exactly one of them.
    """
    tagged = parsed.withColumn("reason", first_reason(*[(c, r) for r, c in rules]))
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


def localize(readings: DataFrame, ts: str = "time", tz: str = "timezone") -> DataFrame:
    """Add the local wall clock ``local_time``, its weekday ``weekday``
    (``Sun`` .. ``Sat``) and ``local_seconds`` (second of the day), with
    daylight saving applied per row's zone."""
    return (local_parts(readings, ts, tz)
            .withColumnRenamed("_local", "local_time").withColumnRenamed("_weekday", "weekday")
            .withColumnRenamed("_sec", "local_seconds"))


def bucket_time(df: DataFrame, seconds_col: str = "local_seconds", minutes: int = 15,
                mode: str = "ceil", out: str = "bucket_time") -> DataFrame:
    """Add the ``HH:MM:SS`` bucket of a second-of-day column: ``ceil``
    rounds up and keeps boundaries (24:00 becomes 00:00, same weekday),
    ``floor`` rounds down."""
    return df.withColumn(out, format_hms(bucket_seconds(seconds_col, minutes, mode)))


def missing_zones(metrics: DataFrame, zones: DataFrame, zone_col: str = "zone_id",
                  payload: str = "payload_id") -> DataFrame:
    """Payloads that lack a zone which the lookup expects of their airport, with
    the ``missing`` zones, so that the caller can reject them."""
    expected = zones.where(F.col("zone_id").isNotNull()).groupBy("airport").agg(
        F.collect_set("zone_id").alias("_expected"))
    sent = metrics.groupBy(payload, "airport").agg(F.collect_set(zone_col).alias("_sent"))
    return (sent.join(small_side(expected), "airport")
            .select(payload, "airport", F.array_sort(F.array_except("_expected", "_sent")).alias("missing"))
            .where(F.size("missing") > 0))


def map_zones(metrics: DataFrame, zones: DataFrame, zone_col: str = "zone_id") -> DataFrame:
    """Attach ``checkpoint`` and ``lane`` to sensor rows through the zone
    lookup (airport, zone_id); zones missing from the lookup are dropped.
    The lookup is a fixed table, joined through the broadcast size check."""
    z = zones.where(F.col("zone_id").isNotNull()).select(
        F.col("airport").alias("_za"), F.col("zone_id").alias("_zid"), "checkpoint", "lane") \
        .dropDuplicates(["_za", "_zid"])
    j = metrics.join(small_side(z), (F.col("airport") == F.col("_za"))
                     & (F.col(zone_col) == F.col("_zid")), "inner")
    return j.drop("_za", "_zid")
