"""Column helpers on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from waitline.functions import clock, names, text
from waitline.functions.rows import with_row_index
from waitline.operators.joins import small_side


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_bucket_ceil_keeps_boundaries_and_wraps_midnight(spark):
    secs = [0, 1, 899, 900, 901, 86399, 43200]
    df = _one_col(spark, secs, "long")
    got = [r[0] for r in df.select(clock.bucket_seconds("v")).collect()]
    assert got == [0, 900, 900, 900, 1800, 0, 43200]


def test_bucket_floor(spark):
    df = _one_col(spark, [0, 899, 900, 86399], "long")
    got = [r[0] for r in df.select(clock.bucket_seconds("v", mode="floor")).collect()]
    assert got == [0, 0, 900, 85500]


def test_time_formats(spark):
    df = _one_col(spark, [0, 3600 * 13 + 60 * 5 + 7, 3600 * 12], "long")
    got = df.select(clock.format_hms("v"), clock.format_hm("v"), clock.format_12h("v")).collect()
    assert [tuple(r) for r in got] == [("00:00:00", "00:00", "12:00 AM"),
                                       ("13:05:07", "13:05", "01:05 PM"),
                                       ("12:00:00", "12:00", "12:00 PM")]


def test_parse_hm_rejects_malformed(spark):
    df = _one_col(spark, ["07:30", " 7:05 ", "24:00", "25:00", "7:5", "abc", None])
    got = [r[0] for r in df.select(clock.parse_hm("v")).collect()]
    assert got == [27000, 25500, 86400, None, None, None, None]


def test_local_time_follows_daylight_saving(spark):
    rows = [(dt.datetime(2025, 1, 15, 12, 0), "America/New_York"),
            (dt.datetime(2025, 7, 15, 12, 0), "America/New_York"),
            (dt.datetime(2025, 7, 15, 12, 0), "America/Phoenix")]
    df = spark.createDataFrame(rows, "t timestamp_ntz, tz string")
    got = [r[0] for r in df.select(clock.to_local("t", F.col("tz"))).collect()]
    assert got == [dt.datetime(2025, 1, 15, 7, 0), dt.datetime(2025, 7, 15, 8, 0),
                   dt.datetime(2025, 7, 15, 5, 0)]


def test_weekday_names_and_index(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 5),), (dt.date(2025, 1, 11),)], "d date")
    got = df.select(clock.weekday_name("d").alias("n")).select(
        "n", clock.weekday_index("n")).collect()
    assert [tuple(r) for r in got] == [("Sun", 0), ("Sat", 6)]


def test_squish_collapses_unicode_spaces_and_keeps_case(spark):
    df = _one_col(spark, ["  Main  Checkpoint ", "Main Checkpoint", "main checkpoint", "", None])
    got = [r[0] for r in df.select(names.squish("v")).collect()]
    assert got == ["Main Checkpoint", "Main Checkpoint", "main checkpoint", "", None]


def test_text_numbers(spark):
    df = _one_col(spark, ["4-7 mins", "No Wait", "  12 ", "closed", None, "9-13"])
    got = df.select(text.largest_int("v"), text.wait_text_minutes("v"), text.first_int("v"),
                    text.num("v"), text.after_last_dash("v")).collect()
    assert [tuple(r) for r in got] == [
        (7, 4, 4, None, None), (None, 0, None, None, None), (12, 12, 12, 12.0, 12),
        (None, None, None, None, None), (None, None, None, None, None), (13, 9, 9, None, 13)]


def test_flags_and_minute_rounding(spark):
    df = _one_col(spark, ["true", "TRUE ", "1", "false", None, "150", "90"])
    got = df.select(text.is_true("v"), text.is_one("v"), text.seconds_to_minutes("v")).collect()
    assert [tuple(r) for r in got] == [
        (True, True, None), (True, True, None), (False, True, 0), (False, False, None),
        (False, False, None), (False, False, 2), (False, False, 2)]


def test_row_index_is_dense_and_follows_scan_order(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "v")
    got = with_row_index(df).orderBy("v").collect()
    assert [r["row_index"] for r in got] == list(range(1000))


def test_small_side_broadcasts_only_below_the_limit(spark):
    small = spark.range(10)
    big = spark.range(100)
    left = spark.range(1000)
    plan_small = left.join(small_side(small, limit=50), "id")._jdf.queryExecution() \
        .executedPlan().toString()
    plan_big = left.join(small_side(big, limit=50), "id")._jdf.queryExecution() \
        .logical().toString()
    assert "Broadcast" in plan_small
    assert "broadcast" not in plan_big.lower()
