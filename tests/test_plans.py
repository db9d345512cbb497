"""Physical plans of the jobs over the fact table: the profile build has a
broadcast join, no Python evaluation and a pushed-down date filter, and no
window over readings lacks a partition key."""

from __future__ import annotations

import re

import pytest

from waitline.operators import diagnostics, gaps, repair, summary
from waitline.session import configure
from waitline.sources import tables


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_profile_plan(spark, small_dir):
    configure(spark)
    plan = _plan(summary.build_summary(tables.readings(spark, small_dir), tables.hours(spark, small_dir)))
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date,", plan)
    assert "ReadSchema: struct<airport:string,checkpoint:string,date:date,time:timestamp_ntz," \
           "timezone:string,wait_time:int,wait_time_pre_check:int,wait_time_clear:int>" in plan


@pytest.mark.parametrize("job", [
    lambda r: gaps.detect_gaps(r),
    lambda r: gaps.detect_gaps_all(r),
    lambda r: repair.dedupe_readings(r)[0],
    lambda r: diagnostics.quiet_hours(r),
    lambda r: diagnostics.closure_profile(r),
])
def test_windows_over_readings_are_partitioned(spark, small_dir, job):
    configure(spark)
    plan = _plan(job(tables.readings(spark, small_dir)))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows
    assert all(part.strip() for part in windows)
