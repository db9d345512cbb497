"""Properties: quiet hours equal a brute-force search, gating keeps every
row, results do not depend on partitioning, and repairs are idempotent."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from waitline import schemas
from waitline.operators import diagnostics, repair, schedule
from waitline.plans import maintenance

T = dt.datetime
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _readings(spark, rows):
    """(checkpoint, UTC datetime, wait_time) at JFK, New York."""
    out = [("JFK", c, t, t.date(), t.replace(second=0), "America/New_York", None, w, None, None,
            None) for c, t, w in rows]
    return spark.createDataFrame(out, schemas.READINGS)


def _brute_quiet(values_by_day):
    """Longest circular quiet run per day by trying every start and length."""
    means = [v for day in values_by_day for v in day.values()]
    if not means:
        return {}
    p = float(np.percentile(means, 25))
    out = {}
    for d, day in enumerate(values_by_day):
        if not day:
            continue
        quiet = {h for h, v in day.items() if v <= p}
        best = None
        for start in range(24):
            length = 0
            while length < 24 and (start + length) % 24 in quiet:
                length += 1
            if length and (best is None or length > best[1]):
                best = (start, length)
        out[d] = (None, None) if best is None else (best[0], (best[0] + best[1]) % 24)
    return out


@SETTINGS
@given(st.lists(st.dictionaries(st.integers(0, 23), st.integers(0, 9), max_size=24),
                min_size=1, max_size=3))
def test_quiet_hours_equal_brute_force(spark, values_by_day):
    # Day d is 2025-01-06 + d (Monday onwards); New York is UTC-5 in January.
    rows = [("T4", T(2025, 1, 6 + d, h) + dt.timedelta(hours=5), v)
            for d, day in enumerate(values_by_day) for h, v in day.items()]
    expected = _brute_quiet(values_by_day)
    if not rows:
        return
    got = {("Mon", "Tue", "Wed").index(r["dow"]): (r["quiet_start"], r["quiet_end"])
           for r in diagnostics.quiet_hours(_readings(spark, rows)).collect()}
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["T4", "t4 ", "T1", None]),
                          st.integers(0, 7 * 24 * 60 - 1), st.one_of(st.none(), st.integers(0, 60))),
                min_size=1, max_size=30))
def test_gating_keeps_every_row_and_value(spark, polls):
    rows = [(c, T(2025, 1, 6) + dt.timedelta(minutes=m), w) for c, m, w in polls]
    r = _readings(spark, rows)
    hours = spark.createDataFrame(
        [("JFK", "America/New_York", "T4", 1, None, T(2025, 1, 1, 22, 0), T(2025, 1, 2, 6, 0),
          None, None, None, None, T(2025, 1, 1), True)], schemas.HOURS)
    g = schedule.gate_by_hours(r, hours)
    assert sorted(map(repr, g.select(*schemas.READING_COLUMNS).collect())) == \
        sorted(map(repr, r.collect()))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["T4", "T1", None]), st.integers(0, 5),
                          st.one_of(st.none(), st.integers(0, 30))), min_size=1, max_size=40),
       st.integers(1, 9))
def test_dedupe_does_not_depend_on_partitioning(spark, polls, parts):
    rows = [(c, T(2025, 1, 6, 12, m), w) for c, m, w in polls]
    r = _readings(spark, rows)
    one, _ = repair.dedupe_readings(r.coalesce(1))
    many, _ = repair.dedupe_readings(r.repartition(parts))
    assert sorted(map(repr, one.collect())) == sorted(map(repr, many.collect()))


def test_backfill_twice_adds_nothing_the_second_time(spark, work_dir):
    src = _readings(spark, [("T4", T(2025, 12, 2, 10, m), m) for m in range(10)]
                    + [("T4", T(2025, 12, 2, 10, 3), 99)])
    replica = os.path.join(work_dir, "replica.parquet")
    _readings(spark, [("T4", T(2025, 12, 2, 10, 0), 0)]).write.parquet(replica)
    first = maintenance.backfill_missing(spark, src, replica).count()
    second = maintenance.backfill_missing(spark, src, replica).count()
    assert (first, second) == (10, 0)
    assert spark.read.parquet(replica).count() == 11
