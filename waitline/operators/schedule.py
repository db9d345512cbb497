"""Versioned opening hours: latest batch, nested windows, and gating.

``checkpoint_hours`` is an append-only log of batches; the newest batch per
(airport, upper-cased checkpoint) is the schedule in force and applies to all
history.  Windows are local wall clock; only their time of day counts, and a
close on a later date than its open wraps past midnight.  Both ends are
inclusive.  A lane with no windows is always open; a lane whose windows are
all for other weekdays is closed on this weekday.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitline import schemas
from waitline.functions.clock import parse_hm, seconds_of_day, to_local, weekday_name
from waitline.functions.names import schedule_key
from waitline.operators.joins import small_side

LANE_WINDOWS = {
    "gen": ("open_time_gen", "close_time_gen"),
    "prechk": ("open_time_prechk", "close_time_prechk"),
    "clear": ("open_time_clear", "close_time_clear"),
}

WINDOW_TYPE = "array<struct<open:timestamp_ntz,close:timestamp_ntz,day_of_week:string>>"


def latest_hours(hours: DataFrame, with_ties: bool = True,
                 null_discards: bool = False) -> DataFrame:
    """Every row of the newest batch per airport and upper-cased checkpoint.

    A NULL ``entry_timestamp`` is older than any time, so NULL rows survive
    only in a group with no stamped batch.  ``with_ties=False`` keeps exactly
    one row per group.  ``null_discards=True`` reproduces the legacy rule in
    which one NULL stamp discards the group's whole schedule.
    """
    w = Window.partitionBy("airport", schedule_key("checkpoint"))
    out = hours.withColumn("_newest", F.max("entry_timestamp").over(w))
    if null_discards:
        out = out.withColumn("_nulls", F.max(F.col("entry_timestamp").isNull().cast("int")).over(w))
        out = out.where(F.col("_nulls") == 0).drop("_nulls")
    out = out.where(F.col("entry_timestamp").eqNullSafe(F.col("_newest"))).drop("_newest")
    if not with_ties:
        order = Window.partitionBy("airport", schedule_key("checkpoint")).orderBy(
            F.col("window_seq").asc_nulls_last())
        out = out.withColumn("_rn", F.row_number().over(order)).where("_rn = 1").drop("_rn")
    return out.select(*schemas.HOURS_COLUMNS)


def earlier_hours(hours: DataFrame) -> DataFrame:
    """``hours`` without the newest batch of each airport and upper-cased
    checkpoint: the log as it stood before those batches were added."""
    w = Window.partitionBy("airport", schedule_key("checkpoint"))
    return (hours.withColumn("_newest", F.max("entry_timestamp").over(w))
            .where(~F.col("entry_timestamp").eqNullSafe(F.col("_newest")))
            .select(*schemas.HOURS_COLUMNS))


def nest_schedule(latest: DataFrame) -> DataFrame:
    """One row per (airport, upper-cased checkpoint) with ``is_active`` (from
    the lowest ``window_seq``, NULL kept) and a sorted window array per lane;
    pairs with a NULL end are skipped.  Nesting before the join keeps the
    readings from fanning out over overlapping windows."""
    aggs = []
    for lane, (o, c) in LANE_WINDOWS.items():
        item = F.when(F.col(o).isNotNull() & F.col(c).isNotNull(),
                      F.struct(F.col("window_seq").alias("seq"), F.col(o).alias("open"),
                               F.col(c).alias("close"), F.col("day_of_week")))
        sorted_items = F.array_sort(F.collect_list(item))
        aggs.append(F.transform(sorted_items, lambda x: F.struct(
            x["open"].alias("open"), x["close"].alias("close"),
            x["day_of_week"].alias("day_of_week"))).alias(f"{lane}_windows"))
    order_key = F.struct(F.col("window_seq").isNull(), F.col("window_seq"))
    return (latest.groupBy("airport", schedule_key("checkpoint").alias("checkpoint"))
            .agg(F.min_by("is_active", order_key).alias("is_active"), *aggs))


def _prepared(windows: Column) -> Column:
    """Windows as (open second, close second, wraps, weekday), computed once
    per checkpoint on the small schedule side instead of once per row."""
    return F.transform(windows, lambda w: F.struct(
        seconds_of_day(w["open"]).alias("o"), seconds_of_day(w["close"]).alias("c"),
        (F.to_date(w["close"]) > F.to_date(w["open"])).alias("wraps"),
        w["day_of_week"].alias("day_of_week")))


def window_contains(w: Column, t: Column) -> Column:
    """Inclusive test of local second-of-day ``t`` against one prepared
    window; a close on a later date than the open wraps past midnight."""
    return F.when(w["wraps"], (t >= w["o"]) | (t <= w["c"])).otherwise((t >= w["o"]) & (t <= w["c"]))


def lane_open(windows: Column, weekday: Column, t: Column) -> Column:
    """Open when the lane has no windows at all, else when an applicable
    window (no weekday, or this weekday) contains ``t``; one pass over the
    prepared windows."""
    hit = F.exists(windows, lambda w: (w["day_of_week"].isNull() | (w["day_of_week"] == weekday))
                   & window_contains(w, t))
    return F.when(windows.isNull() | (F.size(windows) == 0), F.lit(True)).otherwise(
        F.coalesce(hit, F.lit(False)))


def attach_schedule(df: DataFrame, nested: DataFrame, airport: str = "airport",
                    key: Column | None = None) -> DataFrame:
    """Left-join the nested schedule on airport and upper-cased checkpoint.

    The nested schedule has one row per checkpoint; it is broadcast behind a
    size check.  Adds ``has_schedule``, ``_active`` and the three prepared
    window arrays (``_gen``, ``_prechk``, ``_clear``).
    """
    key = schedule_key("checkpoint") if key is None else key
    sched = nested.select(
        F.col("airport").alias("_s_airport"), F.col("checkpoint").alias("_s_key"),
        F.col("is_active").alias("_s_active"), _prepared(F.col("gen_windows")).alias("_gen"),
        _prepared(F.col("prechk_windows")).alias("_prechk"),
        _prepared(F.col("clear_windows")).alias("_clear"),
        F.lit(True).alias("has_schedule"))
    joined = df.withColumn("_key", key).join(
        small_side(sched), (F.col(airport) == F.col("_s_airport")) & (F.col("_key") == F.col("_s_key")),
        "left")
    return (joined.withColumn("has_schedule", F.coalesce("has_schedule", F.lit(False)))
            .withColumn("_active", F.coalesce("_s_active", F.lit(True)))
            .drop("_s_airport", "_s_key", "_s_active", "_key"))


def add_open_flags(df: DataFrame, weekday: Column, t: Column) -> DataFrame:
    """``open_std``, ``open_pre``, ``open_clear`` from attached windows."""
    return (df.withColumn("open_std", lane_open(F.col("_gen"), weekday, t))
            .withColumn("open_pre", lane_open(F.col("_prechk"), weekday, t))
            .withColumn("open_clear", lane_open(F.col("_clear"), weekday, t)))


def gate_by_hours(readings: DataFrame, hours: DataFrame) -> DataFrame:
    """Every reading with ``has_schedule``, ``is_active`` and per-lane open
    flags under the latest opening hours, in the reading's local time."""
    nested = nest_schedule(latest_hours(hours))
    local = to_local("time", "timezone")
    df = attach_schedule(readings, nested)
    df = df.withColumn("_local", local)
    df = add_open_flags(df, weekday_name("_local"), seconds_of_day("_local"))
    return df.select(*schemas.READING_COLUMNS, "has_schedule",
                     F.col("_active").alias("is_active"), "open_std", "open_pre", "open_clear")


# Checkpoints whose feeds keep reporting stale values after closing, and the
# lanes nulled at ingest: (airport, checkpoint or None for all, lane column,
# window used, also closed when that window's lane has no schedule).
INGEST_GATE_SCOPE = [
    ("DCA", None, "wait_time", "gen", False),
    ("DCA", None, "wait_time_pre_check", "gen", False),
    ("MCO", None, "wait_time", "gen", False),
    ("MCO", None, "wait_time_pre_check", "prechk", False),
    ("MIA", None, "wait_time", "gen", False),
    ("MIA", None, "wait_time_pre_check", "prechk", False),
    ("PDX", None, "wait_time", "gen", False),
    ("IAH", "IAH Terminal A South", "wait_time", "gen", False),
    ("MSP", "T2 Checkpoint 1", "wait_time", "gen", False),
    ("MSP", "T2 Checkpoint 1", "wait_time_pre_check", "gen", False),
    ("MSP", "T2 Checkpoint 2", "wait_time", "gen", False),
    ("MSP", "T2 Checkpoint 2", "wait_time_pre_check", "gen", False),
    ("PHL", "Terminal A-East", "wait_time", "gen", False),
    ("PHL", "Terminal A-East", "wait_time_pre_check", "prechk", False),
    ("PHL", "Terminal F", "wait_time", "gen", False),
    ("PHL", "Terminal A-West 1", "wait_time_pre_check", "prechk", True),
]


def gate_at_ingest(readings: DataFrame, hours: DataFrame,
                   scope: list[tuple] = INGEST_GATE_SCOPE) -> DataFrame:
    """Null stale overnight values of the scoped checkpoints and lanes when
    the latest schedule says the lane is closed; all other values and rows
    pass through unchanged."""
    nested = nest_schedule(latest_hours(hours))
    df = attach_schedule(readings, nested).withColumn("_local", to_local("time", "timezone"))
    wd, t = weekday_name("_local"), seconds_of_day("_local")
    flags = {lane: lane_open(F.col(f"_{lane}"), wd, t) for lane in LANE_WINDOWS}
    for lane_col in sorted({s[2] for s in scope}):
        kill = F.lit(False)
        for airport, ckpt, target, window, closed_if_none in scope:
            if target != lane_col:
                continue
            match = F.col("airport") == airport
            if ckpt is not None:
                match = match & (F.col("checkpoint") == ckpt)
            closed = ~flags[window]
            if closed_if_none:
                w = F.col(f"_{window}")
                closed = closed | w.isNull() | (F.size(w) == 0)
            kill = kill | F.coalesce(match & closed, F.lit(False))
        df = df.withColumn(lane_col, F.when(kill, F.lit(None).cast("int")).otherwise(F.col(lane_col)))
    return df.select(*schemas.READING_COLUMNS)


def round_the_clock_hours(hours: DataFrame, min_hours: int = 23) -> DataFrame:
    """Schedule rows whose standard or PreCheck window lasts at least
    ``min_hours`` (timestamps compared as stored)."""
    span = F.expr(f"INTERVAL {int(min_hours)} HOURS")
    gen = F.coalesce(F.col("close_time_gen") - F.col("open_time_gen") >= span, F.lit(False))
    pre = F.coalesce(F.col("close_time_prechk") - F.col("open_time_prechk") >= span, F.lit(False))
    return hours.where(gen | pre).select(*schemas.HOURS_COLUMNS)


def upgrade_hours(hours: DataFrame) -> DataFrame:
    """Bring legacy rows to the current schema: ``window_seq`` 1, active, and
    a batch time at midnight of the first known window end.  Idempotent."""
    first_time = F.coalesce(*[F.col(c) for c in ("open_time_gen", "close_time_gen",
                                                  "open_time_prechk", "close_time_prechk",
                                                  "open_time_clear", "close_time_clear")])
    out = hours
    for f in schemas.HOURS.fields:
        if f.name not in out.columns:
            out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    return (out.withColumn("window_seq", F.coalesce("window_seq", F.lit(1)))
            .withColumn("is_active", F.coalesce("is_active", F.lit(True)))
            .withColumn("entry_timestamp", F.coalesce(
                "entry_timestamp", F.to_date(first_time).cast("timestamp_ntz")))
            .select(*schemas.HOURS_COLUMNS))


_LANE_ALIASES = {
    "standard": "gen", "gen": "gen", "general": "gen",
    "pre_check": "prechk", "precheck": "prechk", "prechk": "prechk",
    "clear": "clear",
}


def hours_batch(windows: DataFrame, anchor: _dt.date | str = "2025-01-01",
                entry_ts: _dt.datetime | str | None = None,
                mirror_precheck: bool = False) -> DataFrame:
    """Rows of a new schedule batch from local ``HH:MM`` windows.

    ``windows``: airport, timezone, checkpoint, window_seq, day_of_week, lane
    (standard, pre_check or clear), open, close.  Each window is anchored to
    ``anchor``; a close at or before the open goes to the next day, so
    00:00-00:00 means always open.  All rows share one ``entry_timestamp``.
    Two different windows of one lane under one (airport, checkpoint,
    window_seq, day_of_week) are an error; exact repeats count once.
    """
    anchor_ts = F.lit(anchor).cast("date").cast("timestamp_ntz")
    lane_map = F.create_map(*[x for k, v in _LANE_ALIASES.items() for x in (F.lit(k), F.lit(v))])
    o, c = parse_hm("open"), parse_hm("close")
    w = (windows.withColumn("_lane", lane_map[F.lower(F.trim("lane"))])
         .withColumn("_o", F.timestamp_add("SECOND", o, anchor_ts))
         .withColumn("_c", F.timestamp_add("SECOND", c + F.when(c <= o, 86400).otherwise(0),
                                          anchor_ts)))
    keys = ["airport", "checkpoint", "window_seq", "day_of_week"]
    aggs = [F.first("timezone", ignorenulls=True).alias("timezone")]
    clash = F.raise_error(F.lit("two windows of one lane under one window_seq and day_of_week"))

    def only(end: Column) -> Column:
        return F.when(F.min(end) < F.max(end), clash.cast("timestamp_ntz")).otherwise(F.max(end))

    for lane, (oc, cc) in LANE_WINDOWS.items():
        aggs.append(only(F.when(F.col("_lane") == lane, F.col("_o"))).alias(oc))
        aggs.append(only(F.when(F.col("_lane") == lane, F.col("_c"))).alias(cc))
    batch = w.groupBy(*keys).agg(*aggs)
    if mirror_precheck:
        absent = F.col("open_time_prechk").isNull() & F.col("close_time_prechk").isNull()
        batch = (batch.withColumn("open_time_prechk", F.when(absent, F.col("open_time_gen"))
                                  .otherwise(F.col("open_time_prechk")))
                 .withColumn("close_time_prechk", F.when(absent, F.col("close_time_gen"))
                             .otherwise(F.col("close_time_prechk"))))
    ts = F.current_timestamp().cast("timestamp_ntz") if entry_ts is None else \
        F.lit(entry_ts).cast("timestamp_ntz")
    return (batch.withColumn("entry_timestamp", ts).withColumn("is_active", F.lit(True))
            .select(*schemas.HOURS_COLUMNS))


def append_hours_batch(hours: DataFrame, windows: DataFrame, anchor="2025-01-01",
                       entry_ts=None, mirror_precheck: bool = False) -> DataFrame:
    """``hours`` plus the new batch built by :func:`hours_batch`."""
    return hours.select(*schemas.HOURS_COLUMNS).unionByName(
        hours_batch(windows, anchor, entry_ts, mirror_precheck))


def windows_of(latest: DataFrame) -> DataFrame:
    """The windows of schedule rows as local ``HH:MM`` text, one per lane,
    in the shape :func:`hours_batch` takes (used to re-issue a batch)."""
    parts = []
    for lane, (o, c) in LANE_WINDOWS.items():
        name = {"gen": "standard", "prechk": "pre_check", "clear": "clear"}[lane]
        parts.append(latest.where(F.col(o).isNotNull() & F.col(c).isNotNull()).select(
            "airport", "timezone", "checkpoint", "window_seq", "day_of_week",
            F.lit(name).alias("lane"), F.date_format(o, "HH:mm").alias("open"),
            F.date_format(c, "HH:mm").alias("close")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def local_parts(df: DataFrame, ts: str = "time", tz: str = "timezone") -> DataFrame:
    """Add ``_local`` wall clock, ``_weekday`` and ``_sec`` (second of day)."""
    return (df.withColumn("_local", to_local(ts, tz))
            .withColumn("_weekday", weekday_name("_local"))
            .withColumn("_sec", seconds_of_day("_local")))

