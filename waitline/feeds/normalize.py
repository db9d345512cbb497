"""All feeds in one pass over the payloads.

Plan: one scan of ``payloads``; two broadcast lookups (journeys for BOS and
LAS, zones for PHL, both fixed tables checked for size); one projection in
which ``CASE airport`` picks each row's parser, so each body is parsed once;
the HTML reader (a pandas UDF) receives bodies of HTML feeds only.  Copies
of a payload row are dropped right after parsing (map-side, so a payload
with many copies never lands in one task), outcome rows are reduced per
``payload_id`` (a shuffle of small parsed rows), which merges PHL's two
rows, and accepted items are exploded into readings per checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline.feeds import core
from waitline.feeds.html_cells import with_fields
from waitline.feeds.html_feeds import HTML_FEEDS, PAGE_SPECS, PHL
from waitline.feeds.json_feeds import JSON_FEEDS
from waitline.operators.joins import small_side

ALL_FEEDS = JSON_FEEDS + HTML_FEEDS + [PHL]
FEEDS_BY_NAME = {f.name: f for f in ALL_FEEDS}
HTML_AIRPORTS = tuple(a for f in HTML_FEEDS for a in f.airports) + ("PHL",)

# Payloads that come in several rows, by airport, and their request keys.
REQUEST_KEYS = {"PHL": ("metrics", "page")}


def _lookups(payloads: DataFrame, feed_keys: DataFrame | None) -> DataFrame:
    if feed_keys is None:
        return (payloads.withColumn("_journey", F.lit(None).cast("string"))
                .withColumn("_zones", F.lit(None).cast("array<int>"))
                .withColumn("_zone_map", F.lit(None).cast("map<int,struct<checkpoint:string,lane:string>>")))
    keys = feed_keys.distinct()
    journeys = keys.where(F.col("zone_id").isNull()).select(
        F.col("airport").alias("_ja"), F.col("key").alias("_jk"),
        F.col("checkpoint").alias("_journey")).dropDuplicates(["_ja", "_jk"])
    zones = (keys.where(F.col("zone_id").isNotNull()).dropDuplicates(["airport", "zone_id"])
             .groupBy(F.col("airport").alias("_za")).agg(
                 F.array_distinct(F.collect_list("zone_id")).alias("_zones"),
                 F.map_from_entries(F.collect_list(F.struct(
                     "zone_id", F.struct("checkpoint", "lane")))).alias("_zone_map")))
    df = payloads.join(small_side(journeys), (F.col("airport") == F.col("_ja"))
                       & (F.col("request_key") == F.col("_jk")), "left")
    df = df.join(small_side(zones), F.col("airport") == F.col("_za"), "left")
    return df.drop("_ja", "_jk", "_za")


def row_outcomes(payloads: DataFrame, feed_keys: DataFrame | None = None,
                 feeds=ALL_FEEDS) -> DataFrame:
    """One outcome per payload row: reason (NULL when accepted) and items."""
    df = _lookups(core.spread(payloads), feed_keys)
    html_airports = [a for f in feeds if f.kind in ("html", None) for a in f.airports]
    if html_airports:
        page = F.col("airport").isin(*html_airports) & (F.col("body").startswith("<") | F.col("body").rlike(r"^\s*<"))
        df = df.withColumn("_html_body", F.when(page, F.col("body")))
        df = with_fields(df, PAGE_SPECS, source="_html_body")
    for f in feeds:
        for name, c in f.columns().items():
            df = df.withColumn(name, c)
    reason: Column | None = None
    items: Column | None = None
    for f in feeds:
        reason = (F.when(f.active(), f.reason()) if reason is None
                  else reason.when(f.active(), f.reason()))
        items = (F.when(f.active(), f.items()) if items is None
                 else items.when(f.active(), f.items()))
    reason = reason.otherwise(F.lit("unknown_feed"))
    items = items.otherwise(F.lit(None))
    return df.select("payload_id", "airport", "request_key", "fetched_at",
                     reason.alias("reason"),
                     items.cast(f"array<{core.ITEM_TYPE}>").alias("items"))


def outcomes(payloads: DataFrame, feed_keys: DataFrame | None = None,
             feeds=ALL_FEEDS) -> DataFrame:
    """One outcome per payload id.  A payload is rejected when any of its
    rows is (PHL sends a metrics and a page row per poll), or when it was
    accepted but yields no checkpoint."""
    # Rows equal in (payload_id, request_key) are copies with equal outcomes.
    # Dropping them is a map-side partial aggregate, so even a payload with
    # a huge number of copies collapses inside each task, and the collect
    # below sees at most one row per request key.
    rows = row_outcomes(payloads, feed_keys, feeds).dropDuplicates(["payload_id", "request_key"])
    per = rows.groupBy("payload_id", "airport").agg(
        F.array_sort(F.collect_set("request_key")).alias("request_keys"),
        F.min("fetched_at").alias("fetched_at"),
        F.min("reason").alias("_reason"),
        F.count_if(F.col("request_key") == "metrics").alias("_metrics"),
        F.flatten(F.collect_list(F.coalesce("items", F.array().cast(f"array<{core.ITEM_TYPE}>"))))
        .alias("_items"))
    missing_metrics = (F.col("airport") == "PHL") & (F.col("_metrics") == 0)
    reason = F.coalesce(F.col("_reason"), F.when(missing_metrics, F.lit("missing_metrics")),
                        F.when(F.size("_items") == 0, F.lit("no_rows")))
    return per.select("payload_id", "airport", "request_keys", "fetched_at", reason.alias("reason"),
                      F.when(reason.isNull(), F.col("_items")).alias("items"))


def feed_readings(payloads: DataFrame, feed: str, feed_keys: DataFrame | None = None) -> DataFrame:
    """Readings of one feed (by name, e.g. ``clt`` or ``ewr_jfk_lga``)."""
    spec = FEEDS_BY_NAME[feed]
    p = payloads.where(F.col("airport").isin(*spec.airports))
    return core.readings_of(outcomes(p, feed_keys, [spec]))


def normalize_all(payloads: DataFrame, feed_keys: DataFrame | None = None):
    """``(readings, rejected)`` for every feed at once.  Callers that need
    both should materialise :func:`outcomes` once and split it."""
    o = outcomes(payloads, feed_keys)
    return core.readings_of(o), core.rejected_of(o)
