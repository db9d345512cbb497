"""Operators on small hand-built readings and schedules."""

from __future__ import annotations

import datetime as dt

from waitline import schemas
from waitline.operators import gaps, quality, reconcile, repair, schedule, summary

T = dt.datetime


def readings(spark, rows):
    """Rows of (airport, checkpoint, datetime, wait_time[, pre_check]) in New York."""
    full = []
    for r in rows:
        airport, ckpt, t, wait = r[:4]
        pre = r[4] if len(r) > 4 else None
        full.append((airport, ckpt, t, t.date(), t.replace(second=0), "America/New_York", None,
                     wait, None, pre, None))
    return spark.createDataFrame(full, schemas.READINGS)


def hours(spark, rows):
    """Rows of (checkpoint, open, close, entry, day_of_week, is_active) for JFK, general lane."""
    full = [("JFK", "America/New_York", c, 1, dow, o, cl, None, None, None, None, e, act)
            for c, o, cl, e, dow, act in rows]
    return spark.createDataFrame(full, schemas.HOURS)


def test_detect_gaps_bridges_days_and_ignores_repeats(spark):
    r = readings(spark, [
        ("JFK", "T4", T(2025, 3, 1, 23, 50), 5), ("JFK", "T4", T(2025, 3, 1, 23, 50), 6),
        ("JFK", "T1", T(2025, 3, 2, 0, 20), 5), ("JFK", "T1", T(2025, 3, 2, 0, 30), 5),
        ("JFK", "T1", T(2025, 3, 2, 1, 0), 5), ("EWR", "A", T(2025, 3, 2, 1, 0), 1)])
    got = sorted(tuple(x) for x in gaps.detect_gaps(r).collect())
    assert got == [("JFK", T(2025, 3, 1, 23, 50), T(2025, 3, 2, 0, 20), 30),
                   ("JFK", T(2025, 3, 2, 0, 30), T(2025, 3, 2, 1, 0), 30)]
    s = gaps.gap_summary(gaps.detect_gaps(r)).collect()
    assert [tuple(x) for x in s] == [("JFK", 2, 60, 30)]


def test_dedupe_keeps_lowest_wait_with_nulls_last(spark):
    r = readings(spark, [
        ("JFK", "T4", T(2025, 3, 1, 10, 0), None), ("JFK", "T4", T(2025, 3, 1, 10, 0), 9),
        ("JFK", "T4", T(2025, 3, 1, 10, 0), 4), ("JFK", None, T(2025, 3, 1, 10, 0), 3),
        ("JFK", None, T(2025, 3, 1, 10, 0), 3), ("JFK", "T1", T(2025, 3, 1, 10, 0), None)])
    kept, report = repair.dedupe_readings(r)
    got = sorted((x["checkpoint"] or "", x["wait_time"]) for x in kept.collect())
    assert got == [("", 3), ("T1", None), ("T4", 4)]
    assert tuple(report.first()) == (3, 2)


def test_latest_batch_wins_and_ties_are_kept(spark):
    h = hours(spark, [
        ("T4", T(2025, 1, 1, 4, 0), T(2025, 1, 1, 22, 0), T(2025, 1, 1), None, True),
        ("T4", T(2025, 1, 1, 5, 0), T(2025, 1, 1, 12, 0), T(2025, 6, 1), None, True),
        ("T4", T(2025, 1, 1, 13, 0), T(2025, 1, 1, 21, 0), T(2025, 6, 1), None, True),
        ("t4 ", T(2025, 1, 1, 0, 0), T(2025, 1, 2, 0, 0), None, None, None)])
    got = sorted((x["checkpoint"], x["open_time_gen"].hour)
                 for x in schedule.latest_hours(h).collect())
    assert ("T4", 5) in got and ("T4", 13) in got and ("T4", 4) not in got


def test_gate_by_hours_wraps_past_midnight_and_respects_weekday(spark):
    h = hours(spark, [
        # 22:00 to 02:00 next day, every day
        ("T4", T(2025, 1, 1, 22, 0), T(2025, 1, 2, 2, 0), T(2025, 1, 1), None, True),
        # Terminal 1 only on Saturdays, 08:00 to 10:00
        ("T1", T(2025, 1, 1, 8, 0), T(2025, 1, 1, 10, 0), T(2025, 1, 1), "Sat", True)])
    # UTC instants; New York is UTC-5 in March before the switch (2025-03-09).
    r = readings(spark, [
        ("JFK", "T4", T(2025, 3, 2, 4, 0), 5),    # 23:00 local: open
        ("JFK", "T4", T(2025, 3, 2, 8, 0), 5),    # 03:00 local: closed
        ("JFK", "T1", T(2025, 3, 1, 14, 0), 5),   # Sat 09:00: open
        ("JFK", "T1", T(2025, 3, 2, 14, 0), 5),   # Sun 09:00: closed
        ("JFK", "Unknown", T(2025, 3, 2, 14, 0), 5)])
    got = sorted((x["checkpoint"], x["datetime"].day, x["datetime"].hour, x["has_schedule"],
                  x["open_std"]) for x in schedule.gate_by_hours(r, h).collect())
    assert got == [("T1", 1, 14, True, True), ("T1", 2, 14, True, False),
                   ("T4", 2, 4, True, True), ("T4", 2, 8, True, False),
                   ("Unknown", 2, 14, False, True)]


def test_summary_rounds_buckets_up_and_gates_values(spark):
    h = hours(spark, [("T4", T(2025, 1, 1, 6, 0), T(2025, 1, 1, 20, 0), T(2025, 1, 1), None, True)])
    r = readings(spark, [
        ("JFK", "t4", T(2025, 3, 3, 14, 1), 10),   # Mon 09:01 local -> 09:15
        ("JFK", "T4", T(2025, 3, 3, 14, 15), 11),  # Mon 09:15 stays
        ("JFK", "T4", T(2025, 3, 3, 14, 15), 11),  # repeated row counts again
        ("JFK", "T4", T(2025, 3, 3, 3, 0), 40)])   # Sun 22:00 local: closed, value dropped
    got = {(x["checkpoint"], x["weekday"], x["bucket_time"]): (x["avg_time_std"], x["max_time_std"])
           for x in summary.build_summary(r, h).collect()}
    assert got == {("T4", "Mon", "09:15:00"): (11.0, 11.0), ("T4", "Sun", "22:00:00"): (None, None)}


def test_validate_day_flags_each_check_once(spark):
    base = [("JFK", "T4", T(2025, 3, d, 15, m), 5) for d in range(1, 8) for m in (0, 10, 20, 30)]
    base += [("EWR", "A", T(2025, 3, d, 15, 0), 5) for d in range(1, 8)]
    # JFK keeps 2 rows against a mean of 4: not strictly under half, no volume drop.
    day = [("JFK", "T4 ", T(2025, 3, 8, 15, 0), 150), ("JFK", "T4", T(2025, 3, 8, 15, 5), None)]
    latest = [("JFK", "T4", T(2025, 3, 9, 15, 0), 5)]
    r = readings(spark, base + day + latest)
    got = sorted((x["check"], x["airport"], x["checkpoint"])
                 for x in quality.validate_day(r).collect())
    assert got == [("airport_absent", "EWR", None), ("checkpoint_dropoff", "EWR", "A"),
                   ("implausible", "JFK", "T4"), ("volume_drop", "EWR", None)]


def test_quiet_hours_wraps_midnight_and_keeps_null_names(spark):
    from waitline.operators import diagnostics

    def day_rows(ckpt, day, quiet_hours_local):
        # New York is UTC-5 on these March dates (before the daylight-saving switch).
        rows = []
        for h in range(24):
            t = T(2025, 3, day, 0, 30) + dt.timedelta(hours=h + 5)
            rows.append(("JFK", ckpt, t, 1 if h in quiet_hours_local else 30))
        return rows
    r = readings(spark, day_rows("T4", 3, {22, 23, 0, 1, 10})     # Mon
                 + day_rows(None, 3, {22, 23, 0, 1, 10})           # unnamed checkpoint
                 + day_rows(None, 4, set(range(24)))
                 + day_rows("T4", 4, set(range(24)))               # Tue: all quiet
                 + day_rows("T4", 5, set()))                       # Wed: nothing quiet
    got = sorted((x["checkpoint"] or "", x["dow"], x["quiet_start"], x["quiet_end"])
                 for x in diagnostics.quiet_hours(r).collect())
    assert got == [("", "Mon", 22, 2), ("", "Tue", 0, 0), ("T4", "Mon", 22, 2),
                   ("T4", "Tue", 0, 0), ("T4", "Wed", None, None)]


def test_duplicate_keys_are_counted_after_the_shuffle(spark):
    """Before it, one scan task would hold every key of a large row group."""
    rows = spark.createDataFrame([("A", "x", 1), ("A", "x", 1), ("A", None, 2), ("A", None, 2), ("B", "x", 1)],
                                 "airport string, checkpoint string, datetime int")
    found = quality.duplicate_keys(rows)
    assert {tuple(r) for r in found.collect()} == {("A", "x", 1, 2), ("A", None, 2, 2)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_count") < plan.index("Exchange")


def test_dedupe_sorts_and_counts_after_the_shuffle(spark):
    """Before it, one scan task would sort every row of a large row group."""
    kept, report = repair.dedupe_readings(readings(spark, [("JFK", "T4", T(2025, 3, 1), 1)]))
    chosen, counted = (df._jdf.queryExecution().executedPlan().toString() for df in (kept, report))
    assert chosen.rindex("Sort [") < chosen.rindex("Exchange")
    assert counted.rindex("partial_count") < counted.rindex("Exchange")


def test_tables_are_compared_after_the_shuffle(spark):
    """Before it, one scan task would hold every row of a large row group."""
    old, new = (spark.createDataFrame(rows, "a string, b int") for rows in ([("x", 1), ("x", 1), (None, 2)], [("x", 1), ("y", None)]))
    found = reconcile.diff_tables(old, new)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("partial_sum") < plan.index("Exchange")
    assert {tuple(r) for r in found.collect()} == {("x", 1, "only_old", 1), (None, 2, "only_old", 1), ("y", None, "only_new", 1)}
