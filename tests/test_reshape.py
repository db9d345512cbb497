"""DataFrame-level reshaping operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from waitline import schemas
from waitline.operators import reshape

T = dt.datetime


def test_parse_wait_text_modes(spark):
    df = spark.createDataFrame([("No Wait",), ("12 min",), ("< 10",), ("-",), ("N/A",),
                                ("Closed",), ("X",), ("4-7 mins",), ("9-13",), (None,)], "t string")
    got = reshape.parse_wait_text(df, "t", "first", out="a")
    got = reshape.parse_wait_text(got, "t", "largest", out="b")
    got = reshape.parse_wait_text(got, "t", "after_dash", out="c")
    rows = [tuple(r) for r in got.select("a", "b", "c").collect()]
    assert [r[0] for r in rows] == [0, 12, 10, None, None, None, None, 4, 9, None]
    assert rows[7][1] == 7 and rows[8][2] == 13 and rows[2][1] == 10


def test_conservative_minutes_and_mask_closed(spark):
    df = spark.createDataFrame([("300", "420", False), ("150", None, True), ("210", None, None)],
                               "s string, m_s string, closed boolean")
    got = reshape.conservative_minutes(df, {"s": "seconds", "m_s": "seconds"}, "wait_time")
    got = got.withColumn("wait_time_pre_check", F.col("wait_time"))
    got = reshape.mask_closed(got, "closed", ["wait_time"])
    assert [tuple(r) for r in got.select("wait_time", "wait_time_pre_check").collect()] == \
        [(7, 7), (None, 2), (4, 4)]


def test_route_and_pivot_lanes(spark):
    long = spark.createDataFrame([(1, "A", "Standard", 5), (1, "A", "PreCheck", 2),
                                  (1, "A", "Standard", 7), (2, "A", "Family", 9)],
                                 "payload_id long, checkpoint string, lane string, value int")
    routed = reshape.route_lanes(long, "lane", {"Standard": "wait_time",
                                                "PreCheck": "wait_time_pre_check"}, "value")
    assert [r["reason"] for r in routed.orderBy("payload_id").collect()][-1] == "unknown_lane"
    wide = reshape.pivot_lanes(long, ["payload_id", "checkpoint"],
                               lane_map={"Standard": "wait_time", "PreCheck": "wait_time_pre_check"})
    got = {r["payload_id"]: (r["wait_time"], r["wait_time_pre_check"]) for r in wide.collect()}
    assert got == {1: (7, 2), 2: (None, None)}


def test_align_cells_and_guard(spark):
    df = spark.createDataFrame([(1, ["a", "b"], ["1", "2"]), (2, ["a"], ["1", "2"]),
                                (3, [], [])], "id int, names array<string>, times array<string>")
    aligned = reshape.align_cells(df, ["names", "times"])
    good, bad = reshape.guard_payloads(aligned, [
        ("misaligned", F.col("reason").isNotNull()),
        ("empty", F.size("aligned") == 0)])
    assert [r["id"] for r in good.collect()] == [1]
    assert sorted((r["id"], r["reason"]) for r in bad.collect()) == [(2, "misaligned"), (3, "empty")]


def test_localize_bucket_and_names(spark):
    rows = [("JFK", "  Main  Hall ", T(2025, 3, 3, 12, 16), dt.date(2025, 3, 3),
             T(2025, 3, 3, 12, 16), "America/New_York", None, 5, None, None, None),
            ("JFK", " ", T(2025, 3, 3, 12, 16), dt.date(2025, 3, 3), T(2025, 3, 3, 12, 16),
             "America/New_York", None, 5, None, None, None)]
    r = spark.createDataFrame(rows, schemas.READINGS)
    r = reshape.normalize_names(r, upper=True, drop_blank=True)
    out = reshape.bucket_time(reshape.localize(r)).first()
    assert (out["checkpoint"], out["weekday"], out["bucket_time"]) == ("MAIN HALL", "Mon", "07:30:00")
    assert r.count() == 1


def test_map_zones_drops_unknown_zones(spark):
    metrics = spark.createDataFrame([(1, "PHL", 11, 6), (1, "PHL", 99, 40)],
                                    "payload_id long, airport string, zone_id int, minutes int")
    zones = spark.createDataFrame([("PHL", "11", 11, "Terminal A-East", "standard"),
                                   ("BOS", "jr-1", None, "Checkpoint A", None)], schemas.FEED_KEYS)
    got = [(r["zone_id"], r["checkpoint"], r["lane"]) for r in reshape.map_zones(metrics, zones).collect()]
    assert got == [(11, "Terminal A-East", "standard")]


def test_stamp_readings(spark):
    df = spark.createDataFrame([(1, "PHX", "", T(2025, 7, 1, 6, 30, 15), "{}")], schemas.PAYLOADS)
    s = reshape.stamp_readings(df).first()
    assert (s["timezone"], s["date"], s["time"]) == ("America/Phoenix", dt.date(2025, 6, 30),
                                                     T(2025, 7, 1, 6, 30))


def test_load_airports_turns_the_unknown_marker_into_empty_or_null(spark, work_dir):
    import os

    # Made-up airport list rows in the headerless 14-column layout.
    path = os.path.join(work_dir, "airports.csv")
    with open(path, "w") as f:
        f.write('1,"Alpha Field","Alpha","Nowhere","AAA","KAAA",40.5,-73.5,12,-5,"A",'
                '"America/New_York","airport","Made-up"\n')
        f.write('2,"Beta Strip","Beta","Nowhere",\\N,\\N,10.0,20.0,3,\\N,\\N,\\N,"airport",'
                '"Made-up"\n')
    rows = {r["Airport_ID"]: r for r in reshape.load_airports(spark, path).collect()}
    assert rows[1]["IATA_Code"] == "AAA" and rows[1]["Timezone"] == -5.0
    assert (rows[2]["IATA_Code"], rows[2]["ICAO_Code"], rows[2]["DST"],
            rows[2]["TZ_db_Timezone"], rows[2]["Timezone"]) == ("", "", "", "", None)


def test_read_payloads_uses_the_declared_schema(spark, small_dir):
    import os

    df = reshape.read_payloads(spark, os.path.join(small_dir, "payloads.parquet"))
    assert df.schema == schemas.PAYLOADS
    assert df.count() > 0
