"""History cleaning, profile reviews, audits and retired pages on hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest

from waitline import schemas
from waitline.operators import audits, diagnostics, gaps, history, profile_review, reshape

T = dt.datetime
NY = "America/New_York"


def readings(spark, rows):
    """(airport, checkpoint, datetime, date, wait_time, wait_time_pre_check)"""
    return spark.createDataFrame([(a, c, t, d or t.date(), t.replace(second=0), NY, None, w, None, p, None)
                                  for a, c, t, d, w, p in rows], schemas.READINGS)


def hours(spark, rows):
    """(checkpoint, open hour, close hour, batch time, active)"""
    day = T(2025, 1, 1)
    return spark.createDataFrame([("JFK", NY, c, 1, None, day.replace(hour=o), day.replace(hour=e), None, None, None,
                                   None, at, active) for c, o, e, at, active in rows], schemas.HOURS)


def test_clean_history_and_its_report(spark):
    t = T(2025, 3, 2, 3, 0)  # the evening before in New York
    r = readings(spark, [("JFK", "T4  main ", t, None, 130, 5), ("JFK", "T4 MAIN", t, dt.date(2025, 3, 1), 9, None),
                         ("JFK", "t4 main", t, dt.date(2025, 3, 1), 9, 2), ("JFK", "  ", t, None, 1, 1),
                         ("JFK", None, t, None, 1, 1)])
    clean, report = history.clean_history(r)
    assert [(x["checkpoint"], x["date"], x["wait_time"], x["wait_time_pre_check"]) for x in clean.collect()] == [
        ("T4 MAIN", dt.date(2025, 3, 1), 9, 2)]
    assert {x["rule"]: x["n"] for x in report.collect()} == {
        "unnamed_rows": 2, "names": 2, "dates": 1, "implausible_wait_time": 1, "implausible_wait_time_pre_check": 0,
        "implausible_wait_time_clear": 0, "repeated_rows": 2}
    again, _ = history.clean_history(clean)
    assert again.collect() == clean.collect()
    assert history.clean_history(r.limit(0))[0].count() == 0


def test_backtest_compares_with_what_came_before_only(spark):
    old, new = T(2025, 1, 6, 15, 0), T(2025, 3, 3, 15, 0)  # Mondays, 10:00 in New York
    r = readings(spark, [("JFK", "T4", old, None, 10, None), ("JFK", "T4", old, None, 20, None),
                         ("JFK", "t4", new, None, 12, None), ("JFK", "T4", new, None, 25, None),
                         ("JFK", "T5", new, None, 7, None), ("EWR", "A", new, None, None, None)])
    got = profile_review.backtest_profile(r, hours(spark, []))
    assert [tuple(x) for x in got.collect()] == [("JFK", 3, 2, 3.5, 6.5, 50.0)]
    assert profile_review.backtest_profile(r.limit(0), hours(spark, [])).count() == 0


def test_preview_shows_only_what_the_newest_hours_change(spark):
    r = readings(spark, [("JFK", "T4", T(2025, 3, 3, 15, 0), None, 10, None), ("JFK", "T5", T(2025, 3, 3, 15, 0), None, 8, None)])
    h = hours(spark, [("T4", 8, 18, T(2025, 1, 1), True), ("t4", 12, 18, T(2025, 2, 1), True),
                      ("T5", 8, 18, T(2025, 1, 1), True), ("T5", 8, 18, T(2025, 2, 1), True)])
    got = sorted(tuple(x) for x in profile_review.preview_hours_change(r, h).collect())
    assert got == [("JFK", "T4", "Mon", "10:00:00", "avg_time_std", 10.0, None),
                   ("JFK", "T4", "Mon", "10:00:00", "max_time_std", 10.0, None)]


def test_gaps_are_split_at_local_midnight(spark):
    # 23:30 to 01:00 in New York, and a gap of exactly 30 minutes, which is none.
    r = readings(spark, [("JFK", "A", T(2025, 3, 2, 4, 30, 20), None, 1, 1), ("EWR", "A", T(2025, 3, 2, 6, 0), None, 1, 1),
                         ("JFK", "A", T(2025, 3, 2, 6, 30), None, 1, 1)])
    got = sorted(tuple(x) for x in gaps.pipeline_gap_summary(r).collect())
    assert got == [(dt.date(2025, 3, 1), 1, 30, 30), (dt.date(2025, 3, 2), 1, 60, 60)]


def test_audit_feeds_joins_every_source(spark):
    r = readings(spark, [("JFK", "A", T(2025, 3, 2, 4), None, 1, 1), ("JFK", "B", T(2025, 3, 2, 4), None, 1, 1),
                         ("JFK", "A", T(2025, 3, 2, 5), None, 1, 1)])
    outcomes = spark.createDataFrame([(1, "DTW", None), (2, "DTW", "empty_body")], "payload_id long, airport string, reason string")
    attempts = spark.createDataFrame([(T(2025, 3, 2), "BOS", 1, False, None, 1.0), (T(2025, 3, 2), "BOS", 2, True, None, 1.0)],
                                     schemas.ATTEMPTS)
    log = spark.createDataFrame([(" JFK ok\t",), ("Error in ATL: timeout",), ("Error in ATL: ",), ("JFK okay",), (None,)],
                                schemas.RUN_LOG)
    got = {x["airport"]: tuple(x)[1:] for x in audits.audit_feeds(r, outcomes, attempts, log).collect()}
    assert got == {"JFK": (T(2025, 3, 2, 4), T(2025, 3, 2, 5), 3, 2, 1, 0, 0, 0, 0, 1, 0),
                   "DTW": (None, None, 0, 0, 0, 2, 1, 0, 0, 0, 0), "BOS": (None, None, 0, 0, 0, 0, 0, 2, 1, 0, 0),
                   "ATL": (None, None, 0, 0, 0, 0, 0, 0, 0, 0, 1)}


def test_names_that_differ_in_white_space_are_likely_the_same(spark):
    t = T(2025, 3, 2, 4)
    r = readings(spark, [("JFK", "t4  main", t, None, 1, 1), ("JFK", "T5", t, None, 1, 1), ("JFK", None, t, None, 1, 1)])
    h = hours(spark, [("T4 Main", 8, 18, t, True), ("t5", 8, 18, t, True)])
    got = {(x["checkpoint"], x["side"]): (x["rows"], x["likely"]) for x in audits.audit_schedule_names(r, h).collect()}
    assert got == {("T4  MAIN", "readings_only"): (1, ["T4 MAIN"]), ("T4 MAIN", "schedule_only"): (0, ["T4  MAIN"]),
                   (None, "readings_only"): (1, [])}


def test_retired_pages(spark):
    t = T(2019, 3, 2, 4)
    # Made-up pages: a whole grid, one that lost a cell, and a footnoted list.
    grid = spark.createDataFrame([("MIA", t, [" A  1", "0 / 12 min", "Closed", "0 / 3 min", "Closed", "A 1", "0 / 9 min",
                                             "0 / 4 min", "Closed", "Closed"]), ("MIA", T(2019, 3, 3), ["A 1", "Closed"])],
                                 "airport string, datetime timestamp_ntz, cells array<string>")
    rows, rejected = history.read_grid_pages(grid)
    assert [tuple(x) for x in rows.collect()] == [("MIA", "A 1", t, 12, 4, 3, None)]
    assert [x["reason"] for x in rejected.collect()] == ["misaligned"]
    listed = spark.createDataFrame([("IAH", t, [("A", "5 min"), ("B *", "6 min"), ("C**", "7 min"), ("D***", "8 min"),
                                               ("E*", "Closed")])],
                                   "airport string, datetime timestamp_ntz, items array<struct<name:string,wait:string>>")
    got = sorted(tuple(x)[1:2] + tuple(x)[3:] for x in history.read_footnoted_pages(listed).collect())
    assert got == [("A", 5, None, None, None), ("B", 6, None, 6, None), ("C", 7, None, None, 7), ("D", 8, None, 8, None),
                   ("E", None, None, None, None)]


def test_lanes_by_availability_and_zones_that_are_missing(spark):
    df = spark.createDataFrame([("all", True, 5), ("all", False, 6)], "option string, open boolean, v int")
    got = reshape.route_lanes(df, "option", {"all": ["wait_time", "wait_time_clear"]}, "v", available=df["open"])
    assert [(x["wait_time"], x["wait_time_clear"]) for x in got.collect()] == [(5, 5), (None, None)]
    zones = spark.createDataFrame([("PHL", "1", 1, "A", "standard"), ("PHL", "2", 2, "A", "pre_check")], schemas.FEED_KEYS)
    metrics = spark.createDataFrame([(1, "PHL", 1), (1, "PHL", 2), (2, "PHL", 1)], "payload_id long, airport string, zone_id int")
    assert [tuple(x) for x in reshape.missing_zones(metrics, zones).collect()] == [(2, "PHL", [2])]


def test_activity_per_airport(spark):
    r = readings(spark, [("JFK", "A", T(2025, 3, 2, 4), None, 1, 1), ("EWR", "A", T(2025, 3, 2, 5), None, 1, 1)])
    assert {x["airport"]: x["polls"] for x in diagnostics.activity_summary(r, by_airport=True).collect()} == {"JFK": 1, "EWR": 1}


@pytest.mark.parametrize("body, good", [('\n [{"Name": "North", "WaitTime": 4}] ', True),
                                        ('[{"Name": "North", "WaitTime": 4}] and more', False),
                                        ('[{"Name": "North", "WaitTime": 4}', False)])
def test_a_json_body_is_one_whole_value(spark, body, good):
    from waitline.feeds import normalize

    # Made-up DTW payload.
    payload = spark.createDataFrame([(1, "DTW", "", T(2025, 3, 1), body)], schemas.PAYLOADS)
    assert (normalize.feed_readings(payload, "dtw").count() == 1) == good
