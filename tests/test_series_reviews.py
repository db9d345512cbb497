"""Changes of opening hours, twin series, replica digests and landing delays on hand-written rows."""

import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest

from tests.helpers import assert_same_rows, rows
from waitline import schemas
from waitline.operators import hours_changes, landing, reconcile, twins
from waitline.plans import maintenance

UTC = "America/Phoenix"  # seven hours behind UTC all year


def reading(airport, checkpoint, at, wait, date=None):
    return (airport, checkpoint, at, date or at.date(), at, UTC, None, wait, None, None, None)


def test_planted_changes_of_opening_hours_are_dated(spark):
    table = []
    for n in range(90):
        day = dt.datetime(2025, 4, 1) + dt.timedelta(n)
        opens, closes = (5, 20) if n < 33 else (9, 20) if n < 61 else (9, 22)
        if n == 50:
            opens = 14  # a single odd day
        table += [reading("PHX", "North" if n % 2 else "NORTH", day + dt.timedelta(hours=h + 7), w)
                  for h, w in ((opens, 3), (12, 0), (closes, 8), (1, None))]
    table += [reading("PHX", None, day, 4), reading("PHX", "Shut", day, None), reading("PHX", "New", day + dt.timedelta(hours=12), 4)]
    got = hours_changes.hours_changes(spark.createDataFrame(table, schemas.READINGS)).collect()
    day = lambda n: dt.date(2025, 4, 1) + dt.timedelta(n)
    assert sorted(map(tuple, got)) == [
        ("PHX", "NEW", day(89), day(89), 1, 300.0, 300.0), ("PHX", "NORTH", day(0), day(32), 33, 300.0, 1200.0),
        ("PHX", "NORTH", day(33), day(60), 28, 540.0, 1200.0), ("PHX", "NORTH", day(61), day(89), 29, 540.0, 1320.0)]


def test_divisions_are_the_best_of_all():
    rng = random.Random(1)
    off = lambda x: sum(abs(v - np.median(x)) for v in x)
    for _ in range(60):
        n = rng.randrange(1, 13)
        opens, closes = ([rng.randrange(4) + 5 * (i > n // 2) for i in range(n)] for _ in range(2))
        price = rng.choice([0, 1, 2])
        mean = (off(opens) + off(closes)) / n
        found = []
        for k in range(n):
            for cuts in itertools.combinations(range(1, n), k):
                ends = [0, *cuts, n]
                if not cuts or min(b - a for a, b in zip(ends, ends[1:])) >= 3:
                    cost = sum(off(x[a:b]) for x in (opens, closes) for a, b in zip(ends, ends[1:])) + price * mean * k
                    found.append((round(cost, 9), k, ends[:-1]))
        assert hours_changes.divided(opens, closes, least=3, price=price) == min(found)[2]


def test_twins_are_found_without_their_names(spark):
    rng = random.Random(2)
    minute = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(minutes=n)
    series = {("LAX", f"c{i}"): {(n, rng.randrange(4)) for n in range(0, 900, 3)} for i in range(12)}
    series["JFK", "copy"] = set(rng.sample(sorted(series["LAX", "c3"]), 250))
    series["LAX", "half"] = set(rng.sample(sorted(series["LAX", "c4"]), 170))
    series["SEA", "tiny"], series["SEA", "Tiny"] = {(1, 0), (2, 0), (3, 0), (4, 0), (5, 0)}, {(1, 0), (2, 0), (3, 0), (4, 0)}
    table = [reading(*name, minute(n), w) for name, points in series.items() for n, w in points]
    table += [reading("SEA", "empty", minute(1), None), reading("SEA", None, minute(1), 0)] + table[:50]
    got = twins.twin_series(twins.series_points(spark.createDataFrame(table, schemas.READINGS))).collect()
    want = []
    for a, b in itertools.combinations(sorted(series), 2):
        shared, union = len(series[a] & series[b]), len(series[a] | series[b])
        if 100 * shared >= 80 * union:
            want.append((*a, *b, shared, shared / union))
    assert sorted(map(tuple, got)) == want and len(want) == 2


def test_points_are_read_once_for_sketches_and_once_to_count(spark, work_dir):
    minute = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(minutes=n)
    names = [("LAX", "a"), ("LAX", "b"), ("SEA", "a")]
    table = [reading(*name, minute(n), n % 7) for name in names for n in range(40) if name[0] == "LAX" or n > 2]
    # A reading without a time counts among its name's points, but is shared with none.
    table += [(a, c, minute(0), minute(0).date(), None, UTC, None, 5, None, None, None) for a, c in names[:2]]
    path = os.path.join(work_dir, "points")
    twins.series_points(spark.createDataFrame(table * 2, schemas.READINGS)).write.parquet(path)
    points = spark.read.parquet(path)
    got = twins.twin_series(points)
    assert sorted(map(tuple, got.collect())) == [
        ("LAX", "a", "LAX", "b", 40, 40 / 42), ("LAX", "a", "SEA", "a", 37, 37 / 41), ("LAX", "b", "SEA", "a", 37, 37 / 41)]
    scans = lambda df: sum(line.lstrip(" :+-").startswith("Relation [name") for line in
                           df._jdf.queryExecution().optimizedPlan().toString().splitlines())
    assert scans(got) == 1


def test_only_days_that_differ_are_compared(spark):
    rng = random.Random(3)
    table = [reading(a, "c", dt.datetime(2025, m, d, rng.randrange(24)), rng.randrange(5))
             for a in ("LAX", "SEA") for m in (1, 2) for d in (3, 4) for _ in range(3)]
    table += [(*table[0][:3], None, *table[0][4:])]
    old = spark.createDataFrame(table, schemas.READINGS)
    changed = [*table[1:], table[5], reading("BOS", "new", dt.datetime(2025, 1, 1), 1)]
    new = spark.createDataFrame(changed, schemas.READINGS)
    days = reconcile.differing_days(reconcile.digest_tree(old), reconcile.digest_tree(new)).select("airport", "date").collect()
    assert {tuple(d) for d in days} == {("BOS", dt.date(2025, 1, 1)), (table[0][0], table[0][3]), (table[5][0], table[5][3])}
    assert_same_rows(rows(maintenance.diff_replicas(spark, old, new).collect()), rows(reconcile.diff_tables(old, new).collect()))
    assert maintenance.diff_replicas(spark, old, old).count() == 0
    without_date = spark.createDataFrame(table[:-1], schemas.READINGS)
    assert [r["n"] for r in maintenance.diff_replicas(spark, old, without_date).collect()] == [1]


def test_payloads_land_with_their_last_row(spark):
    t = dt.datetime(2025, 1, 1, 12)
    after = lambda m: t + dt.timedelta(minutes=m)
    payloads = spark.createDataFrame([(1, "PHL", "metrics", t, ""), (1, "PHL", "page", t, ""), (2, "PHL", "page", t, ""),
                                      (3, "LAX", "", t, ""), (3, "LAX", "", t, ""), (4, "LAX", "", t, "")], schemas.PAYLOADS)
    landings = spark.createDataFrame([(1, "metrics", after(1)), (1, "page", after(60)), (1, "page", after(900)), (2, "page", after(5)),
                                      (3, "", after(61)), (4, "", after(30)), (9, "", after(1))], schemas.TABLES["landings"])
    got = {tuple(r) for r in landing.landing_delay(landings, payloads).collect()}
    assert got == {("PHL", t.date(), 1, 60.0, 60.0, 0.0), ("LAX", t.date(), 2, 45.5, 61.0, 0.5)}


@pytest.mark.parametrize("split", [1, 2, 3, 4])
def test_a_poll_over_two_files_gets_its_names_in_order(spark, work_dir, split):
    path = os.path.join(work_dir, "readings.parquet")
    at = [dt.datetime(2025, 5, 1, h) for h in (1, 2)]
    table = [reading("DEN", "other", at[0], 0)] + [reading("DEN", "Security Checkpoint", t, w) for t in at for w in (10, 20, 30)]
    for part in (table[:split], table[split:]):
        n = len([f for f in os.listdir(work_dir) if f.startswith("part")])
        stage = os.path.join(work_dir, f"part{n}")
        spark.createDataFrame(part, schemas.READINGS).coalesce(1).write.parquet(stage)
        os.makedirs(path, exist_ok=True)
        file = next(f for f in os.listdir(stage) if f.endswith(".parquet"))
        os.link(os.path.join(stage, file), os.path.join(path, f"part-{n}.parquet"))
    got = maintenance.relabel_by_position(spark, work_dir).where("checkpoint != 'other'").select("checkpoint", "wait_time")
    assert sorted(map(tuple, got.collect())) == sorted([("West Security", 10), ("East Security", 20), ("Bridge Security", 30)] * 2)


def test_two_windows_under_one_key_are_an_error(spark):
    from waitline.operators.schedule import hours_batch

    window = ("LAX", UTC, "North", 1, None, "standard")
    frame = lambda *times: spark.createDataFrame([(*window, *t) for t in times], (
        "airport string, timezone string, checkpoint string, window_seq int, day_of_week string, lane string, open string, close string"))
    assert hours_batch(frame(("04:00", "10:00"), ("04:00", "10:00"))).count() == 1
    with pytest.raises(Exception, match="two windows"):
        hours_batch(frame(("04:00", "10:00"), ("12:00", "20:00"))).collect()
    assert hours_batch(frame()).count() == 0


def test_drafted_hours_follow_the_waits(spark):
    from waitline.operators import hours_draft

    rng = random.Random(4)
    start = dt.datetime(2025, 6, 1, 7)  # a Sunday, midnight in Phoenix
    table = []
    for n in range(7 * 48):
        slot, at = n % 48, start + dt.timedelta(minutes=30 * n)
        split = 5 if slot < 3 or 10 <= slot < 20 or slot >= 30 else rng.choice([0, None])
        if n // 48 < 2:  # Sunday and Monday; other days have no rows
            table += [(*reading("PHX", "north", at, split)[:9], 7 if slot != 9 else 0, 0)]
            table += [reading("PHX", "Rare", at, w) for w in ((0, 0, 0, 9) if slot == 4 else (0, 0, 9))]
    table += [reading("PHX", None, start, 5)]
    got = hours_draft.draft_hours_batch(spark.createDataFrame(table, schemas.READINGS), entry_ts="2025-07-01 00:00:00").collect()
    assert len({(r["checkpoint"], r["window_seq"]) for r in got}) == len(got)
    hm = lambda t: t and (t.day, t.strftime("%H:%M"))
    windows = {(r["checkpoint"], r["day_of_week"], hm(r["open_time_gen"]), hm(r["close_time_gen"]),
                hm(r["open_time_prechk"]), hm(r["close_time_prechk"]), r["open_time_clear"]) for r in got}
    whole = ((1, "00:00"), (2, "00:00"))
    want = {(c, d, *(whole + (None, None) if lane == "gen" else (None, None) + whole), None)
            for c, lane in (("NORTH", "gen"), ("NORTH", "pre"), ("RARE", "gen")) for d in ("Tue", "Wed", "Thu", "Fri", "Sat")}
    for d in ("Sun", "Mon"):
        want |= {("NORTH", d, (1, "05:00"), (1, "10:00"), None, None, None), ("NORTH", d, (1, "15:00"), (2, "01:30"), None, None, None),
                 ("NORTH", d, None, None, (1, "05:00"), (2, "04:30"), None), ("RARE", d, (1, "02:30"), (2, "02:00"), None, None, None)}
    assert windows == want
