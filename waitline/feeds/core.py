"""Outcome rows, stamping, and the readings/quarantine split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline import schemas
from waitline.functions.clock import floor_minute, to_local

# IANA zone of each polled airport.
AIRPORT_ZONES = {
    "ATL": "America/New_York", "BOS": "America/New_York", "CLT": "America/New_York",
    "DCA": "America/New_York", "EWR": "America/New_York", "JFK": "America/New_York",
    "LGA": "America/New_York", "MCO": "America/New_York", "MIA": "America/New_York",
    "PHL": "America/New_York",
    "DTW": "America/Detroit",
    "DFW": "America/Chicago", "IAH": "America/Chicago", "MSP": "America/Chicago",
    "DEN": "America/Denver", "SLC": "America/Denver",
    "PHX": "America/Phoenix",
    "LAS": "America/Los_Angeles", "LAX": "America/Los_Angeles", "PDX": "America/Los_Angeles",
    "SEA": "America/Los_Angeles", "SFO": "America/Los_Angeles",
}

LANE_FIELDS = ("wait_time", "wait_time_priority", "wait_time_pre_check", "wait_time_clear")
ITEM_TYPE = ("struct<checkpoint:string,wait_time:int,wait_time_priority:int,"
             "wait_time_pre_check:int,wait_time_clear:int>")
OUTCOME_COLUMNS = ["payload_id", "airport", "request_keys", "fetched_at", "reason", "items"]


def zone_of(airport: str | Column = "airport") -> Column:
    a = F.col(airport) if isinstance(airport, str) else airport
    return F.create_map(*[x for k, v in AIRPORT_ZONES.items() for x in (F.lit(k), F.lit(v))])[a]


def item(checkpoint: Column, wait_time: Column | None = None, priority: Column | None = None,
         pre_check: Column | None = None, clear: Column | None = None) -> Column:
    """One checkpoint item; lanes not given are NULL."""
    def lane(c):
        return (F.lit(None) if c is None else c).cast("int")
    return F.struct(checkpoint.cast("string").alias("checkpoint"), lane(wait_time).alias("wait_time"),
                    lane(priority).alias("wait_time_priority"),
                    lane(pre_check).alias("wait_time_pre_check"), lane(clear).alias("wait_time_clear"))


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The first failing check's name, NULL when all pass.  A NULL check
    counts as failing, so a missing structure rejects."""
    out = None
    for failed, name in checks:
        cond = F.coalesce(failed, F.lit(True))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def body_shape(body: Column, kind: str) -> Column:
    """Reason for a body that is empty, not of the feed's top-level kind
    (``object``, ``array`` or ``html``), or not one JSON value from end to end;
    NULL when it may be parsed."""
    b = F.regexp_replace(body, r"^\s+", "")
    first = F.substring(b, 1, 1)
    expected = {"object": "{", "array": "[", "html": "<"}[kind]
    # Few bodies start with white space, so few are copied without it.
    reason = (F.when(body.startswith(expected), F.lit(None).cast("string"))
              .when(body.isNull() | (F.length(b) == 0), F.lit("empty_body"))
              .when(first != expected, F.lit(f"not_{kind}")))
    if kind == "html":
        return reason
    # The readers below stop at the end of the first value.  As the only
    # element of an array, a value with text after it is malformed.
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    return F.coalesce(reason, F.when(~alone.eqNullSafe(F.lit(1)), F.lit("not_json")))


# Most payload rows that one task reads: a few minutes' work.
TASK_ROWS = 200_000


def spread(payloads: DataFrame) -> DataFrame:
    """Spread payload rows round-robin where the scan yields fewer tasks than the
    cluster has cores, or a task of more than ``TASK_ROWS`` rows.

    Parsing costs far more per byte than moving the bytes.  A small payload table
    can arrive as a single split, and a row group always does, however many splits
    its file has: the others are then empty.  So rows are counted, for which the
    scan reads no bodies.  Round-robin keeps tasks even however many copies one
    payload has; the count is explicit, so adaptive execution does not merge the
    partitions back.  Other tables are left as they are, with no extra shuffle of
    the bodies.
    """
    cores = payloads.sparkSession.sparkContext.defaultParallelism
    tasks = payloads.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    most, rows = tasks[0] or 0, tasks[1] or 0
    if most <= TASK_ROWS and payloads.rdd.getNumPartitions() >= cores:
        return payloads
    # Two tasks per core balance uneven pages.
    return payloads.repartition(max(2 * cores, -(-rows // TASK_ROWS)))


def outcome(payloads: DataFrame, reason: Column, items: Column) -> DataFrame:
    """Assemble outcome rows; accepted payloads with no items are rejected
    too, so every payload either yields rows or is quarantined."""
    empty = F.coalesce(F.size(items), F.lit(0)) == 0
    final = F.coalesce(reason, F.when(empty, F.lit("no_rows")))
    return payloads.select(
        "payload_id", "airport", F.array(F.col("request_key")).alias("request_keys"),
        "fetched_at", final.alias("reason"),
        F.when(final.isNull(), items).cast(f"array<{ITEM_TYPE}>").alias("items"))


def stamp(df: DataFrame, ts: str = "fetched_at") -> DataFrame:
    """Reading time stamps from the fetch time: UTC instant, minute, zone and
    airport-local date (NULL for an airport without a known zone)."""
    tz = zone_of("airport")
    return (df.withColumn("datetime", F.col(ts)).withColumn("time", floor_minute(ts))
            .withColumn("timezone", tz)
            .withColumn("date", F.when(tz.isNotNull(), F.to_date(to_local(ts, tz)))))


def stamp_payload_times(payloads: DataFrame) -> DataFrame:
    """One row per payload id with its reading stamps."""
    ids = payloads.groupBy("payload_id").agg(F.first("airport").alias("airport"),
                                            F.min("fetched_at").alias("fetched_at"))
    return stamp(ids).select("payload_id", "airport", "datetime", "time", "timezone", "date")


def readings_of(outcomes: DataFrame) -> DataFrame:
    """Accepted items as one reading per payload and checkpoint."""
    good = outcomes.where(F.col("reason").isNull()).select(
        "payload_id", "airport", "fetched_at", F.explode("items").alias("it"))
    per = good.groupBy("payload_id", "airport", F.col("it.checkpoint").alias("checkpoint")).agg(
        F.min("fetched_at").alias("fetched_at"),
        *[F.max(F.col(f"it.{lane}")).alias(lane) for lane in LANE_FIELDS])
    return stamp(per).select(*schemas.FEED_COLUMNS)


def rejected_of(outcomes: DataFrame) -> DataFrame:
    """One row per rejected (payload_id, request_key)."""
    bad = outcomes.where(F.col("reason").isNotNull()).select(
        "payload_id", "airport", F.explode("request_keys").alias("request_key"), "fetched_at",
        "reason")
    return bad.dropDuplicates(["payload_id", "request_key"]).select(*schemas.QUARANTINE.fieldNames())


class FeedSpec:
    """One feed as column expressions over a payload row.

    ``columns(active)`` returns parse columns to add, each computed only
    where ``active`` holds (so a fused projection parses each body once, with
    its own feed's schema); ``reason`` and ``items`` read those columns.
    """

    def __init__(self, name: str, airports: tuple[str, ...], kind: str, columns, reason, items):
        self.name, self.airports, self.kind = name, airports, kind
        self._columns, self._reason, self._items = columns, reason, items

    def active(self) -> Column:
        return F.col("airport").isin(*self.airports)

    def columns(self) -> dict[str, Column]:
        return {k: F.when(self.active(), v) for k, v in self._columns().items()}

    def reason(self) -> Column:
        if self.kind is None:
            return self._reason()
        return F.coalesce(body_shape(F.col("body"), self.kind), self._reason())

    def items(self) -> Column:
        return self._items()
