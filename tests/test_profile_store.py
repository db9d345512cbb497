"""Nightly updates of the stored profile give what a full build gives."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, rows
from waitline import schemas
from waitline.operators import summary
from waitline.plans import profile_store
from waitline.sources import tables

DAY = dt.date(2025, 3, 1)


def polls(days, seed):
    rng = random.Random(seed)
    out = []
    for day in days:
        for _ in range(6):
            t = dt.datetime.combine(day, dt.time(rng.randrange(24), rng.randrange(60)))
            out.append(("LAX", rng.choice(["North", "north ", None]), t, day, t, "America/Los_Angeles", None,
                        rng.choice([None, 0, 5, 90]), None, rng.randrange(9), None))
    return out


@pytest.fixture()
def root(spark, work_dir):
    at = lambda h: dt.datetime(2025, 1, 1, h)
    spark.createDataFrame([("LAX", "America/Los_Angeles", "NORTH", 1, None, at(4), at(20), None, None, None, None, at(0), True)],
                          schemas.HOURS).write.parquet(os.path.join(work_dir, "checkpoint_hours.parquet"))
    return work_dir


def test_updates_equal_full_builds(spark, root):
    store = os.path.join(root, "store")
    path = os.path.join(root, "readings.parquet")
    days = [DAY + dt.timedelta(n) for n in range(40) if n not in (7, 8, 20)]
    nights = [polls(days[:30], 1), polls(days[30:31], 2), polls(days[31:], 3) + polls(days[5:6], 4), []]
    read = []
    for night in nights:
        spark.createDataFrame(night, schemas.READINGS).write.mode("append").parquet(path)
        before = profile_store.stored_blocks(spark, store)[1]
        got = profile_store.update_summary(spark, root, store, days=20)
        want = summary.build_summary(tables.readings(spark, root), tables.hours(spark, root), days=20)
        assert_same_rows(rows(got.collect()), rows(want.collect()))
        after = profile_store.stored_blocks(spark, store)[1]
        read.append(sorted(day for (level, day), x in after.items() if level == 0 and before.get((0, day)) != x))
    number = lambda d: (d - dt.date(1970, 1, 1)).days
    assert read[1] == [number(days[30])] and read[3] == []
    assert len(read[2]) == len(days[31:])  # the late rows lie before the 21 days that count


def test_rows_changed_in_place_have_to_be_named(spark, root):
    store, path = os.path.join(root, "store"), os.path.join(root, "readings.parquet")
    days = [DAY + dt.timedelta(n) for n in range(9)]
    first = spark.createDataFrame(polls(days, 5), schemas.READINGS)
    first.write.parquet(path)
    profile_store.update_summary(spark, root, store)
    first.withColumn("wait_time", F.when(F.col("date") == days[2], 70).otherwise(F.col("wait_time"))).write.mode("overwrite").parquet(path)
    got = profile_store.update_summary(spark, root, store, changed=[days[2]])
    want = summary.build_summary(tables.readings(spark, root), tables.hours(spark, root))
    assert_same_rows(rows(got.collect()), rows(want.collect()))


def test_any_stretch_is_a_few_blocks():
    every = {(level, b): ("", 1) for level in range(9) for b in range(2000 >> level)}
    for first in range(700, 1000, 7):
        blocks = profile_store.covering(first, first + 365, every)
        assert sorted(d for level, b in blocks for d in range(b << level, b + 1 << level)) == list(range(first, first + 366))
        assert len(blocks) <= 16


def test_no_readings_give_an_empty_profile(spark, root):
    spark.createDataFrame([], schemas.READINGS).write.parquet(os.path.join(root, "readings.parquet"))
    assert profile_store.update_summary(spark, root).count() == 0


def test_blocks_are_merged_with_one_shuffle(spark):
    lanes = [lane for _, lane, _ in summary.SUMMARY_LANES]
    sums = ", ".join(f"2L AS _s_{lane}, 1L AS _n_{lane}, 2 AS _m_{lane}" for lane in lanes)
    rows = spark.range(4).selectExpr("id AS block", "'DEN' AS airport", "'NORTH' AS checkpoint", "'Mon' AS _weekday", "60 AS _sec", *sums.split(", "))
    out = profile_store.halved(rows)
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r["block"], r["_s_wait_time"]) for r in out.collect()) == [(0, 4), (1, 4)]
