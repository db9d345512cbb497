"""Lookups read the profile that was published, or one built from the tables
as they are now."""

from __future__ import annotations

import datetime as dt
import os

from waitline import schemas
from waitline.plans import nightly

T = dt.datetime


def _write_tables(spark, root, n):
    rows = [("JFK", "T4", T(2025, 3, 3, 15, m), dt.date(2025, 3, 3), T(2025, 3, 3, 15, m),
             "America/New_York", None, m, None, None, None) for m in range(n)]
    spark.createDataFrame(rows, schemas.READINGS).write.mode("append").parquet(
        os.path.join(root, "readings.parquet"))
    hours = [("JFK", "America/New_York", "T4", 1, None, T(2025, 1, 1), T(2025, 1, 2), None, None,
              None, None, T(2025, 1, 1), True)]
    spark.createDataFrame(hours, schemas.HOURS).write.mode("ignore").parquet(
        os.path.join(root, "checkpoint_hours.parquet"))


def test_lookups_follow_the_tables_or_the_published_profile(spark, work_dir):
    _write_tables(spark, work_dir, 3)
    published = os.path.join(work_dir, "published")
    nightly.build_summary(spark, work_dir, publish_to=published)
    assert nightly.peak_bucket(spark, work_dir).first()["max_time_std"] == 2.0
    _write_tables(spark, work_dir, 10)       # new readings arrive
    assert nightly.peak_bucket(spark, work_dir).first()["max_time_std"] == 9.0
    assert nightly.peak_bucket(spark, work_dir, published).first()["max_time_std"] == 2.0
    nightly.build_summary(spark, work_dir, publish_to=published)
    assert nightly.peak_bucket(spark, work_dir, published).first()["max_time_std"] == 9.0
