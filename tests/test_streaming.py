"""Streaming jobs: results equal the batch computation, across micro-batches,
late files and a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import random

from waitline import schemas
from waitline.operators import gaps, reconcile
from waitline.streaming import jobs

T = dt.datetime


def _write(spark, rows, path):
    full = [(a, "Main", t, t.date(), t.replace(second=0), "America/New_York", None, 5, None,
             None, None) for a, t in rows]
    spark.createDataFrame(full, schemas.READINGS).coalesce(1).write.parquet(path)


def test_stall_alerts_survive_restart_and_late_files(spark, work_dir):
    src = os.path.join(work_dir, "readings")
    out, cp = os.path.join(work_dir, "alerts"), os.path.join(work_dir, "checkpoint")
    first = [("JFK", T(2025, 3, 1, 10, 0)), ("JFK", T(2025, 3, 1, 10, 5)),
             ("JFK", T(2025, 3, 1, 10, 40)), ("EWR", T(2025, 3, 1, 10, 0))]
    second = [("JFK", T(2025, 3, 1, 11, 5)), ("EWR", T(2025, 3, 1, 10, 20)),
              ("EWR", T(2025, 3, 1, 10, 41))]
    _write(spark, first, os.path.join(src, "part=1"))
    jobs.stream_stall_alerts(spark, src, out, cp)
    _write(spark, second, os.path.join(src, "part=2"))
    jobs.stream_stall_alerts(spark, src, out, cp)
    got = jobs.stream_stall_alerts(spark, src, out, cp)    # restart with nothing new
    alerts = sorted(tuple(r) for r in got.collect())
    assert alerts == [("EWR", T(2025, 3, 1, 10, 20), T(2025, 3, 1, 10, 41)),
                      ("JFK", T(2025, 3, 1, 10, 5), T(2025, 3, 1, 10, 40)),
                      ("JFK", T(2025, 3, 1, 10, 40), T(2025, 3, 1, 11, 5))]
    # the same pairs as the batch gap finder at the same threshold
    batch = gaps.detect_gaps(spark.read.schema(schemas.READINGS).parquet(src), minutes=20)
    assert sorted((r[0], r[1], r[2]) for r in batch.collect()) == alerts


def test_replica_catch_up_adds_each_missing_key_once(spark, work_dir):
    src, replica = os.path.join(work_dir, "src"), os.path.join(work_dir, "replica")
    cp = os.path.join(work_dir, "checkpoint")
    rows = [("JFK", T(2025, 3, 1, 10, 0)), ("JFK", T(2025, 3, 1, 10, 5)),
            ("JFK", T(2025, 3, 1, 10, 5)), ("EWR", T(2025, 3, 1, 9, 0))]
    _write(spark, rows, os.path.join(src, "part=1"))
    _write(spark, [("JFK", T(2025, 3, 1, 10, 0))], replica)
    for _ in range(2):
        out = jobs.stream_sync_replica(spark, src, replica, cp)
    got = sorted((r["airport"], r["datetime"]) for r in out.collect())
    assert got == [("EWR", T(2025, 3, 1, 9, 0)), ("JFK", T(2025, 3, 1, 10, 0)),
                   ("JFK", T(2025, 3, 1, 10, 5))]


def test_replica_catch_up_finds_keys_and_rows_with_odd_dates(spark, work_dir):
    src, replica, cp = (os.path.join(work_dir, name) for name in ("src", "replica", "checkpoint"))
    t, far = T(2025, 3, 1, 10, 0), dt.date(2024, 1, 1)
    row = lambda a, at, day, wait=5: (a, "Main", at, day, at, "America/New_York", None, wait, None, None, None)
    write = lambda rows, path: spark.createDataFrame(rows, schemas.READINGS).coalesce(1).write.parquet(path)
    write([row("JFK", t, far), row("EWR", None, None)], replica)
    # The same keys with other dates and values, and new rows with a wrong date or none.
    write([row("JFK", t, t.date(), 7), row("EWR", None, t.date()), row("LGA", t, far), row("LGA", None, None)],
          os.path.join(src, "part=1"))
    assert jobs.stream_sync_replica(spark, src, replica, cp).count() == 4
    write([row("LGA", t, far), row("LGA", None, None), row("SEA", t, far)], os.path.join(src, "part=2"))
    got = jobs.stream_sync_replica(spark, src, replica, cp)
    assert sorted(r["airport"] for r in got.collect()) == ["EWR", "JFK", "LGA", "LGA", "SEA"]


def test_replica_catch_up_compares_whole_rows_without_a_join(spark):
    t = T(2025, 3, 1, 10, 0)
    table = lambda *rows: spark.createDataFrame(
        [(a, "Main", t, t.date(), t, "America/New_York", None, wait, None, None, None) for a, wait in rows], schemas.READINGS)
    keys = table(("JFK", 5)).select(*reconcile.KEY).withColumn("at", jobs._micros())
    found = jobs.sync_batch(table(("JFK", 7), ("EWR", 5), ("LGA", 5), ("LGA", 5)), keys, table(("JFK", 5), ("EWR", 5)))
    assert [r["airport"] for r in found.collect()] == ["LGA"]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_first_replica_catch_up_reads_keys_only_and_later_ones_whole_rows(spark, work_dir, monkeypatch):
    src, replica, cp = (os.path.join(work_dir, name) for name in ("src", "replica", "checkpoint"))
    t = T(2025, 3, 1, 10, 0)
    row = lambda a, name, at, wait: (a, name, at, t.date(), t, "America/New_York", None, wait, None, None, None)
    write = lambda rows, path: spark.createDataFrame(rows, schemas.READINGS).coalesce(1).write.parquet(path)
    compared, sync_batch = [], jobs.sync_batch
    monkeypatch.setattr(jobs, "sync_batch", lambda batch, keys, target=None: compared.append(target is not None) or sync_batch(batch, keys, target))
    write([row("JFK", "Main", t, 5), row("JFK", None, t, 5)], replica)
    write([row("JFK", "Main", t, 7), row("JFK", None, t, 7), row("EWR", None, None, 1), row("EWR", None, None, 1), row("EWR", None, None, 2)],
          os.path.join(src, "part=1"))
    assert jobs.stream_sync_replica(spark, src, replica, cp).count() == 4
    write([row("EWR", None, None, 2), row("EWR", None, None, 3), row("JFK", None, t, 8)], os.path.join(src, "part=2"))
    got = jobs.stream_sync_replica(spark, src, replica, cp)
    assert sorted((r["airport"], r["wait_time"]) for r in got.collect()) == [("EWR", 1), ("EWR", 2), ("EWR", 3), ("JFK", 5), ("JFK", 5)]
    assert compared == [False, True]


def test_stream_ingest_resumes_and_never_appends_a_reading_twice(spark, work_dir):
    import json

    from waitline import schemas as sc

    # Made-up DTW payloads; the second file repeats payload 1 and adds payload 3.
    def body(v):
        return json.dumps([{"Name": "North", "WaitTime": v}])
    t1, t2 = T(2025, 3, 1, 15, 0), T(2025, 3, 1, 15, 5)
    landing = os.path.join(work_dir, "landing")
    out, cp = os.path.join(work_dir, "out"), os.path.join(work_dir, "checkpoint")
    keys = spark.createDataFrame([], sc.FEED_KEYS)
    hours = spark.createDataFrame([], sc.HOURS)
    spark.createDataFrame([(1, "DTW", "", t1, body(4)), (2, "DTW", "", t1, "")],
                          sc.PAYLOADS).coalesce(1).write.parquet(os.path.join(landing, "part=1"))
    jobs.stream_ingest_payloads(spark, landing, keys, hours, out, cp)
    spark.createDataFrame([(1, "DTW", "", t1, body(4)), (3, "DTW", "", t2, body(6))],
                          sc.PAYLOADS).coalesce(1).write.parquet(os.path.join(landing, "part=2"))
    jobs.stream_ingest_payloads(spark, landing, keys, hours, out, cp)
    readings = jobs.stream_ingest_payloads(spark, landing, keys, hours, out, cp)
    got = sorted((r["datetime"], r["wait_time"]) for r in readings.collect())
    assert got == [(t1, 4), (t2, 6)]
    quarantined = spark.read.parquet(os.path.join(out, "quarantine.parquet"))
    assert [r["payload_id"] for r in quarantined.collect()] == [2]


def test_a_batch_of_payloads_is_stored_before_it_is_read(spark, work_dir, monkeypatch):
    landing = os.path.join(work_dir, "landing")
    rows = [(n, "DTW", "", T(2025, 3, 1, 15, n), "[]") for n in range(5)]
    spark.createDataFrame(rows, schemas.PAYLOADS).coalesce(1).write.parquet(landing)
    got = []
    monkeypatch.setattr(jobs, "TASK_ROWS", 2)
    monkeypatch.setattr(jobs, "ingest", lambda spark, payloads, *_: got.append((payloads.count(), len(payloads.inputFiles()))))
    monkeypatch.setattr(jobs, "read_attempt_log", lambda spark, _: spark.range(1))
    keys, hours = spark.createDataFrame([], schemas.FEED_KEYS), spark.createDataFrame([], schemas.HOURS)
    jobs.stream_ingest_payloads(spark, landing, keys, hours, os.path.join(work_dir, "out"), os.path.join(work_dir, "checkpoint"))
    assert got == [(5, 3)]  # files of at most two rows


def test_payloads_in_several_rows_are_told_apart_from_the_others_once(spark, work_dir):
    t = T(2025, 3, 1, 15, 0)
    # Made-up payloads: 1 and 4 are whole, 2 and 3 wait for their other row.
    rows = [(1, "PHL", "metrics"), (1, "PHL", "page"), (2, "PHL", "page"), (2, "PHL", "page"), (3, "PHL", "metrics"),
            (4, "PHL", "page"), (4, "PHL", "metrics"), (4, "PHL", "metrics"), (5, "DTW", ""), (5, "DTW", ""), (6, "DTW", None)]
    path = os.path.join(work_dir, "landed")
    spark.createDataFrame([(*r, t, "[]", t) for r in rows], schemas.LANDED).write.parquet(path)
    ready, held = jobs.hold_incomplete(spark.read.schema(schemas.LANDED).parquet(path))
    ids = lambda df: sorted(r["payload_id"] for r in df.collect())
    assert ids(ready) == [1, 1, 4, 4, 4, 5, 5, 6] and ids(held) == [2, 3]
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan(ready) and not {*held.inputFiles()} & {*spark.read.parquet(path).inputFiles()}


def test_late_rows_withdraw_an_alert(spark, work_dir):
    src = os.path.join(work_dir, "readings")
    out, cp = os.path.join(work_dir, "alerts"), os.path.join(work_dir, "checkpoint")
    _write(spark, [("JFK", T(2025, 3, 1, 10, 0)), ("JFK", T(2025, 3, 1, 10, 30)), ("JFK", T(2025, 3, 1, 11, 0))],
           os.path.join(src, "part=1"))
    assert jobs.stream_stall_alerts(spark, src, out, cp).count() == 2
    _write(spark, [("JFK", T(2025, 3, 1, 10, 15))], os.path.join(src, "part=2"))
    got = jobs.stream_stall_alerts(spark, src, out, cp)
    assert [tuple(r) for r in got.collect()] == [("JFK", T(2025, 3, 1, 10, 30), T(2025, 3, 1, 11, 0))]
    # Beyond the lateness alerts are final: a day later the first hour is settled.
    _write(spark, [("JFK", T(2025, 3, 3, 10, 0))], os.path.join(src, "part=3"))
    jobs.stream_stall_alerts(spark, src, out, cp)
    _write(spark, [("JFK", T(2025, 3, 1, 10, 45))], os.path.join(src, "part=4"))
    assert jobs.stream_stall_alerts(spark, src, out, cp).count() == 2


def test_alerts_of_disordered_files_equal_those_of_sorted_times(spark, work_dir):
    rng = random.Random(3)
    at = lambda a, m: (a, T(2025, 3, 1) + dt.timedelta(minutes=m, seconds=rng.randrange(60)))
    rows = [at(a, rng.randrange(1300)) for a in ("JFK", "EWR") for _ in range(90)] * 2 + [("LGA", T(2025, 3, 1)), ("LGA", None)]
    rows += [("SEA", T(2025, 3, 1, 10, m)) for m in (0, 20, 40)]  # exactly as long as allowed
    rng.shuffle(rows)
    src, out, cp = (os.path.join(work_dir, name) for name in ("readings", "alerts", "checkpoint"))
    for n in range(3):
        spark.createDataFrame([(a, t) for a, t in rows[n::3]], "airport string, datetime timestamp_ntz").coalesce(
            1).write.parquet(os.path.join(src, f"part={n}"))
        got = jobs.stream_stall_alerts(spark, src, out, cp)
        so_far = sorted({r for i in range(n + 1) for r in rows[i::3] if r[1]})
        assert sorted(tuple(r) for r in got.collect()) == [
            (a, t, u) for (a, t), (b, u) in zip(so_far, so_far[1:]) if a == b and u - t > dt.timedelta(minutes=20)]


def test_a_payload_in_two_rows_waits_for_both_and_is_logged_once(spark, work_dir):
    t1, t2, t3 = T(2025, 3, 1, 15, 0), T(2025, 3, 1, 15, 5), T(2025, 3, 1, 15, 10)
    keys = spark.createDataFrame([("PHL", "1", 1, "Terminal F", "standard")], schemas.FEED_KEYS)
    hours = spark.createDataFrame([], schemas.HOURS)
    # Made-up deliveries: metrics first, the page later, then both again with a broken payload.
    metrics = (1, "PHL", "metrics", t1, '{"content": {"rows": [["1", "7"]]}}')
    page = (1, "PHL", "page", t1, '<a class="term"><h2>Terminal A-West 1</h2><p id="aw1Gen">4 min</p></a>')
    broken = (2, "DTW", "", t3, "[] and more")
    landing = os.path.join(work_dir, "landing")
    out, cp = os.path.join(work_dir, "out"), os.path.join(work_dir, "checkpoint")
    counts = []
    for n, (at, rows) in enumerate([(t1, [metrics]), (t2, [page]), (t3, [metrics, page, broken, broken])]):
        spark.createDataFrame([(*r, at) for r in rows], schemas.LANDED).coalesce(1).write.parquet(
            os.path.join(landing, f"part={n}"))
        counts.append(jobs.stream_ingest_payloads(spark, landing, keys, hours, out, cp).count())
    assert counts == [0, 2, 2]
    log = spark.read.parquet(os.path.join(out, "ingest_log.parquet"))
    assert sorted(tuple(r) for r in log.collect()) == [
        (t1, "PHL", 1, 0, 0), (t2, "PHL", 1, 1, 0), (t3, "DTW", 1, 0, 1), (t3, "PHL", 1, 0, 0)]
    assert spark.read.parquet(os.path.join(out, "quarantine.parquet")).count() == 1
    # All deliveries in one batch give the same.
    again = os.path.join(work_dir, "again")
    jobs.stream_ingest_payloads(spark, landing, keys, hours, again, os.path.join(work_dir, "checkpoint2"))
    assert sorted(jobs.read_attempt_log(spark, again).collect()) == sorted(log.collect())


def test_a_payload_that_stays_incomplete_is_quarantined_once(spark, work_dir):
    t = [T(2025, 3, 1, 15, m) for m in (0, 10, 20, 40)]
    keys, hours = spark.createDataFrame([], schemas.FEED_KEYS), spark.createDataFrame([], schemas.HOURS)
    landing, out, cp = (os.path.join(work_dir, name) for name in ("landing", "out", "checkpoint"))
    # Made-up deliveries: half a payload, which comes once more after it has expired.
    half, other = (1, "PHL", "page", t[0], "<p>"), (2, "DTW", "", t[0], "[]")
    quarantined = []
    for n, (at, row) in enumerate(zip(t, (half, other, other, half))):
        spark.createDataFrame([(*row, at)], schemas.LANDED).write.parquet(os.path.join(landing, f"part={n}"))
        jobs.stream_ingest_payloads(spark, landing, keys, hours, out, cp, expire_minutes=15)
        rows = spark.read.parquet(os.path.join(out, "quarantine.parquet")).where("reason = 'incomplete'")
        quarantined.append([(r["payload_id"], r["request_key"]) for r in rows.collect()])
    assert quarantined == [[], [], [(1, "page")], [(1, "page")]]
