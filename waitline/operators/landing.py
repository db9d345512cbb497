"""When payloads land, and how long after their fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.feeds import normalize


def completed(arrivals: DataFrame) -> DataFrame:
    """``payload_id``, ``airport`` and ``landed_at`` of each payload: the first
    landing by which all its rows were there.  Others are left out."""
    first = arrivals.groupBy("payload_id", "airport", "request_key").agg(F.min("landed_at").alias("_at"))
    at = F.min("_at")
    for airport, keys in normalize.REQUEST_KEYS.items():
        per_key = [F.min(F.when(F.col("request_key") == k, F.col("_at"))) for k in keys]
        last = F.array_max(F.array(*per_key))
        known = F.lit(True)
        for k in per_key:
            known = known & k.isNotNull()
        at = F.when(F.first("airport") == airport, F.when(known, last)).otherwise(at)
    return first.groupBy("payload_id", "airport").agg(at.alias("landed_at")).where("landed_at IS NOT NULL")


def landing_delay(landings: DataFrame, payloads: DataFrame) -> DataFrame:
    """How long after their fetch payloads land, per airport and UTC date of
    landing: ``payloads``, ``median_minutes``, ``worst_minutes`` and
    ``late_share``, the share that took over an hour.

    A payload lands once, when its last row first comes.  Landings without a
    stored payload, repeated ones and payloads that never become whole don't count.
    """
    rows = payloads.groupBy("payload_id", "request_key", "airport").agg(F.min("fetched_at").alias("fetched_at"))
    landed = completed(landings.join(rows, ["payload_id", "request_key"]))
    fetched = rows.groupBy("payload_id", "airport").agg(F.min("fetched_at").alias("fetched_at"))
    took = (F.unix_micros(F.col("landed_at").cast("timestamp")) - F.unix_micros(F.col("fetched_at").cast("timestamp"))) / 60e6
    return (landed.join(fetched, ["payload_id", "airport"])
            .select("airport", F.to_date("landed_at").alias("landed_date"), took.alias("took"))
            .groupBy("airport", "landed_date").agg(
                F.count(F.lit(1)).alias("payloads"), F.median("took").alias("median_minutes"), F.max("took").alias("worst_minutes"),
                F.avg((F.col("took") > 60).cast("int")).alias("late_share")))
