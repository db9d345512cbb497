"""Forecasts of waits: better than the profile, fixed by the history alone, and
there for every wait."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from waitline import schemas
from waitline.operators import forecasts
from waitline.operators.profile_review import backtest_profile
from waitline.sources import tables


def _readings(spark, rows):
    df = spark.createDataFrame(rows, "airport string, checkpoint string, datetime timestamp_ntz, wait_time int")
    df = df.withColumns({"time": F.col("datetime"), "date": F.to_date("datetime"), "timezone": F.lit("UTC")})
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schemas.READINGS.fields])


def test_forecasts_are_nearer_than_the_profile(spark, odd_dir, work_dir):
    readings, hours = tables.readings(spark, odd_dir), tables.hours(spark, odd_dir)
    got = forecasts.forecast_waits(readings, hours, work_dir)
    error = lambda c: F.avg(F.when(F.col("profile_wait").isNotNull(), F.abs(F.col(c) - F.col("wait_time"))))
    r = got.agg(F.count(F.lit(1)).alias("n"), F.count("profile_wait").alias("matched"), error("profile_wait").alias("profile"),
                error("predicted_wait").alias("forecast"), F.count_if(F.col("predicted_wait") >= 0).alias("usable")).first()
    want = backtest_profile(readings, hours).agg(F.sum("n").alias("n"), F.sum("matched").alias("matched"),
                                                 F.sum(F.col("mean_abs_error") * F.col("matched")).alias("sum")).first()
    assert (r["n"], r["matched"], r["usable"]) == (want["n"], want["matched"], want["n"])
    assert r["profile"] == pytest.approx(want["sum"] / want["matched"])
    assert r["forecast"] < 0.9 * r["profile"]


def test_waits_of_the_test_weeks_change_no_forecast(spark, small_dir, work_dir):
    readings, hours = tables.readings(spark, small_dir), tables.hours(spark, small_dir)
    border = F.date_sub(F.lit(tables.max_date(spark, small_dir)), 28)
    changed = readings.withColumn("wait_time", F.when(F.col("date") > border, F.col("wait_time") * 7 + 1).otherwise(F.col("wait_time")))
    keys = ["airport", "checkpoint", "datetime", "predicted_wait"]
    seen = [sorted(map(repr, forecasts.forecast_waits(r, hours, os.path.join(work_dir, n)).select(*keys).collect()))
            for n, r in (("as-is", readings), ("changed", changed))]
    assert seen[0] == seen[1] and seen[0]


def test_unknown_names_take_what_is_known_of_their_airport(spark, small_dir, work_dir):
    # Made-up waits: 20 minutes at AAA, 5 at BBB, one of them absurd.
    day = dt.datetime(2025, 3, 3, 12)
    history = [(a, "Main", day + dt.timedelta(days=d), w) for d in range(40) for a, w in (("AAA", 20), ("BBB", 5))]
    later = day + dt.timedelta(days=60)
    tests = [("AAA", "Main", later, 1), ("AAA", " MAIN ", later, 1), ("AAA", "New", later, 1), ("BBB", None, later, 1), ("CCC", "", later, -4)]
    readings = _readings(spark, [*history, ("BBB", "Main", day, 9999), *tests])
    hours = tables.hours(spark, small_dir).where("false")
    got = {(r["airport"], r["checkpoint"]): r["predicted_wait"] for r in forecasts.forecast_waits(readings, hours, work_dir).collect()}
    assert got["AAA", "MAIN"] == got["AAA", " MAIN "] == pytest.approx(20, abs=1.5)
    assert got["AAA", "NEW"] > 12 > 8 > got["BBB", None] >= 0
    assert 0 <= got["CCC", ""] < 30

    # What was learned serves later weeks without learning again.
    learned = forecasts.read_learned(spark, work_dir)
    week = forecasts.with_cell(forecasts.counted_waits(_readings(spark, [("AAA", "Main", later + dt.timedelta(days=7), 3)]), hours))
    assert forecasts.forecast(week, learned).first()["predicted_wait"] == got["AAA", "MAIN"]


def test_without_history_forecasts_are_zero(spark, small_dir, work_dir):
    hours = tables.hours(spark, small_dir).where("false")
    one = _readings(spark, [("AAA", "Main", dt.datetime(2025, 3, 3, 12), 8)])
    got = forecasts.forecast_waits(one, hours, os.path.join(work_dir, "one")).collect()
    assert [(r["profile_wait"], r["predicted_wait"]) for r in got] == [(None, 0.0)]
    assert forecasts.forecast_waits(one.where("false"), hours, os.path.join(work_dir, "none")).count() == 0
