"""Literal cases for time handling, gating, the profile, lookups, checks,
gaps and replica catch-up, each on a few hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from waitline import schemas
from waitline.functions import clock, text
from waitline.operators import gaps, quality, reconcile, schedule, serving, summary

T = dt.datetime
NY = "America/New_York"


def _readings(spark, rows, tz=NY):
    """Rows of (checkpoint, UTC datetime, wait_time[, pre_check[, priority]]) at JFK."""
    out = []
    for r in rows:
        ckpt, t, wait = r[:3]
        pre = r[3] if len(r) > 3 else None
        prio = r[4] if len(r) > 4 else None
        out.append(("JFK", ckpt, t, t.date(), t.replace(second=0), tz, None, wait, prio, pre, None))
    return spark.createDataFrame(out, schemas.READINGS)


def _hours(spark, windows):
    """Rows of (checkpoint, open, close, day_of_week) for JFK's general lane, one batch."""
    rows = [("JFK", NY, c, i + 1, dow, o, cl, None, None, None, None, T(2025, 1, 1), True)
            for i, (c, o, cl, dow) in enumerate(windows)]
    return spark.createDataFrame(rows, schemas.HOURS)


def test_seconds_become_minutes_half_to_even_and_the_larger_estimate_wins(spark):
    df = spark.createDataFrame([("300", "420"), ("150", None), ("210", None)], "a string, b string")
    best = text.to_minutes_int(F.greatest(text.num("a"), text.num("b")) / 60.0)
    assert [r[0] for r in df.select(best).collect()] == [7, 2, 4]


def test_local_time_across_the_spring_change_and_in_phoenix(spark):
    rows = [(T(2025, 3, 9, 6, 59), NY), (T(2025, 3, 9, 7, 0), NY),
            (T(2025, 7, 1, 10, 0), "America/Phoenix")]
    df = spark.createDataFrame(rows, "t timestamp_ntz, tz string")
    got = [r[0] for r in df.select(clock.to_local("t", F.col("tz"))).collect()]
    assert got == [T(2025, 3, 9, 1, 59), T(2025, 3, 9, 3, 0), T(2025, 7, 1, 3, 0)]


def test_trailing_year_keeps_the_boundary_date(spark):
    df = spark.createDataFrame([(dt.date(2026, 8, 15),), (dt.date(2025, 8, 15),),
                                (dt.date(2025, 8, 14),)], "date date")
    got = sorted(r[0] for r in summary.trailing_window(df, days=365).collect())
    assert got == [dt.date(2025, 8, 15), dt.date(2026, 8, 15)]


def _open_at(spark, windows, local_times):
    # Local wall clock in January (UTC-5) back to UTC instants.
    r = _readings(spark, [("T4", t + dt.timedelta(hours=5), 5) for t in local_times])
    g = schedule.gate_by_hours(r, _hours(spark, windows))
    return [x["open_std"] for x in g.orderBy("datetime").collect()]


def test_window_edges_are_inclusive(spark):
    w = [("T4", T(2025, 1, 1, 15, 0), T(2025, 1, 1, 17, 30), None)]
    times = [T(2025, 1, 6, 14, 59), T(2025, 1, 6, 15, 0), T(2025, 1, 6, 17, 30), T(2025, 1, 6, 17, 31)]
    assert _open_at(spark, w, times) == [False, True, True, False]


def test_weekday_window_that_wraps_applies_on_its_own_weekday_only(spark):
    w = [("T4", T(2025, 1, 1, 22, 0), T(2025, 1, 2, 2, 0), "Fri")]
    times = [T(2025, 1, 10, 1, 0), T(2025, 1, 11, 1, 0)]     # Friday and Saturday, 01:00
    assert _open_at(spark, w, times) == [True, False]


def test_profile_buckets_closed_between_two_windows(spark):
    h = _hours(spark, [("T4", T(2025, 1, 1, 8, 0), T(2025, 1, 2, 1, 0), None),
                       ("T4", T(2025, 1, 1, 3, 30), T(2025, 1, 1, 6, 0), None)])
    monday = T(2025, 1, 6, 5, 0)                                  # local midnight in UTC
    r = _readings(spark, [("T4", monday + dt.timedelta(minutes=15 * i), 10) for i in range(96)])
    s = summary.build_summary(r, h)
    null_buckets = sorted(x["bucket_time"] for x in s.where("avg_time_std IS NULL").collect())
    expected = [f"{m // 60:02d}:{m % 60:02d}:00" for m in range(75, 196, 15)] + \
               [f"{m // 60:02d}:{m % 60:02d}:00" for m in range(375, 466, 15)]
    assert null_buckets == expected


def test_profile_average_is_the_ceiling_of_the_mean(spark):
    h = _hours(spark, [("T4", T(2025, 1, 1, 0, 0), T(2025, 1, 2, 0, 0), None)])
    t = T(2025, 1, 6, 15, 0)
    r = _readings(spark, [("T4", t, 1), ("T4", t, 2), ("T4", t, None),
                          ("T5", t, None), ("T5", t, None)])
    got = {x["checkpoint"]: (x["avg_time_std"], x["max_time_std"])
           for x in summary.build_summary(r, h).collect()}
    assert got == {"T4": (2.0, 2.0), "T5": (None, None)}


def test_lookup_window_sizes_at_noon_and_at_either_end_of_the_day(spark):
    rows = [("JFK", "T4", "Mon", f"{b // 3600:02d}:{b % 3600 // 60:02d}:00", 5.0, 5.0,
             None, None, None, None, True) for b in range(0, 86400, 900)]
    full = spark.createDataFrame(rows, schemas.SUMMARY)
    req = spark.createDataFrame([("JFK", "t4 ", "Mon", "12:00"), ("JFK", "T4", "Mon", "00:00"),
                                 ("JFK", "T4", "Mon", "23:45")],
                                "airport string, checkpoint string, weekday string, time string")
    got = serving.lookup_window(full, req).groupBy("request_id").count().orderBy("request_id")
    assert [r["count"] for r in got.collect()] == [9, 5, 5]


def test_volume_drop_is_strictly_under_half(spark):
    def case(n_day):
        base = [("T4", T(2025, 3, d, 12, 0) + dt.timedelta(seconds=i), 5)
                for d in range(1, 8) for i in range(100)]
        day = [("T4", T(2025, 3, 8, 12, 0) + dt.timedelta(seconds=i), 5) for i in range(n_day)]
        r = _readings(spark, base + day)
        return quality.run_check(r, quality.check_volume_drop, dt.date(2025, 3, 8)).count()
    assert case(50) == 0
    assert case(49) == 1


def test_implausible_values_are_outside_zero_to_two_hours_in_checked_lanes(spark):
    def flagged(row):
        r = _readings(spark, [row])
        return quality.run_check(r, quality.check_implausible, row[1].date()).count() == 1
    t = T(2025, 3, 8, 12, 0)
    assert [flagged(("T4", t, 120)), flagged(("T4", t, 121)), flagged(("T4", t, None, -1)),
            flagged(("T4", t, 5, None, 500))] == [False, True, True, False]


def test_freshness_is_stale_after_twenty_minutes_or_without_a_start(spark):
    as_of = T(2026, 2, 25, 12, 0)

    def stale(lines):
        df = spark.createDataFrame([(x,) for x in lines], "value string")
        return quality.check_freshness(df, as_of=as_of).first()["stale"]
    assert stale(["******-- Start Run 2026-02-25 11:40:00 --******", "CLT ok"]) is False
    assert stale(["******-- Start Run 2026-02-25 11:39:00 --******", "******-- Start Run 2026-02"]) is True
    assert stale(["", "CLT ok"]) is True


def test_gap_minutes_count_minute_boundaries(spark):
    r = _readings(spark, [("T4", T(2025, 3, 1, 0, 0, 0), 5), ("T4", T(2025, 3, 1, 0, 15, 59), 5)])
    assert gaps.detect_gaps(r).count() == 0
    r = _readings(spark, [("T4", T(2025, 3, 1, 0, 0, 59), 5), ("T4", T(2025, 3, 1, 0, 16, 0), 5)])
    assert [x["gap_minutes"] for x in gaps.detect_gaps(r).collect()] == [16]


def test_catch_up_copies_only_rows_after_the_watermark(spark):
    target = _readings(spark, [("T4", T(2025, 3, 1, 10, 0), 5)])
    source = _readings(spark, [("T4", T(2025, 3, 1, 9, 0), 5), ("T4", T(2025, 3, 1, 10, 0), 6),
                               ("T4", T(2025, 3, 1, 11, 0), 7)])
    got = reconcile.rows_after(source, reconcile.watermark(target)).collect()
    assert [x["datetime"] for x in got] == [T(2025, 3, 1, 11, 0)]
    assert reconcile.watermark(target.where("false")) == T(1900, 1, 1)


def test_catch_up_reads_only_the_newest_partitions_of_a_partitioned_replica(spark, work_dir):
    import os

    from waitline.plans import maintenance
    from waitline.sources import tables

    replica = os.path.join(work_dir, "replica")
    old = _readings(spark, [("T4", T(2025, 3, d, 15, 0), d) for d in (1, 2, 10)])
    old.write.partitionBy("date").parquet(replica)
    assert tables.latest_partition(spark, replica) == dt.date(2025, 3, 10)
    source = _readings(spark, [("T4", T(2025, 3, d, 15, 0), d) for d in (1, 2, 10, 11, 12)])
    copied = maintenance.sync_incremental(spark, source, replica)
    assert sorted(r["datetime"].day for r in copied.collect()) == [11, 12]
    assert tables.latest_partition(spark, replica) == dt.date(2025, 3, 12)
    assert spark.read.parquet(replica).count() == 5
    assert tables.latest_partition(spark, os.path.join(work_dir, "nothing")) is None


def test_latest_date_of_a_partitioned_table_comes_from_its_folders(spark, work_dir):
    import os

    from waitline.plans import reports
    from waitline.sources import tables

    rows = [("T4", T(2025, 3, d, 15, m), 5) for d in range(1, 10) for m in (0, 10)]
    _readings(spark, rows).write.partitionBy("date").parquet(os.path.join(work_dir, "readings.parquet"))
    assert tables.max_date(spark, work_dir) == dt.date(2025, 3, 9)
    issues = reports.validate_day(spark, work_dir, issues_dir=os.path.join(work_dir, "issues"))
    assert issues.count() == 0
    assert os.path.isdir(os.path.join(work_dir, "issues", "day=2025-03-08"))
