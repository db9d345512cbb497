"""Feed normalisers on hand-written payloads with the rows each should give.
Every payload here is made up for the test, in the shape each feed sends."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from waitline import schemas
from waitline.feeds import core, normalize

T = dt.datetime(2025, 3, 3, 15, 0, 30)     # 10:00 in New York, 09:00 in Chicago

FEED_KEYS = [("PHL", "11", 11, "Terminal A-East", "standard"),
             ("PHL", "12", 12, "Terminal A-East", "pre_check"),
             ("BOS", "jr-1", None, "Checkpoint A", None)]


def _run(spark, payloads):
    df = spark.createDataFrame([(i, a, k, T, b) for i, a, k, b in payloads], schemas.PAYLOADS)
    keys = spark.createDataFrame(FEED_KEYS, schemas.FEED_KEYS)
    o = normalize.outcomes(df, keys)
    readings = {(r["payload_id"], r["checkpoint"]): (r["wait_time"], r["wait_time_priority"],
                                                     r["wait_time_pre_check"], r["wait_time_clear"])
                for r in core.readings_of(o).collect()}
    rejected = {r["payload_id"] for r in core.rejected_of(o).collect()}
    return readings, rejected


def _rows(cells):
    return "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in cells)


def test_lax_long_table(spark):
    page = ("<html><body><table class='wait-time-table'><thead><tr><th>Checkpoint</th><th>Type</th>"
            "<th>Wait</th></tr></thead><tbody>"
            + _rows([["Terminal  1", "General Boarding", "No Wait"],
                     ["Terminal 1", "TSA PreCheck", "12 min"],
                     ["Tom Bradley", "General Boarding", "Closed"]])
            + "</tbody></table></body></html>")
    bad = page.replace("TSA PreCheck", "Crew")
    got, rejected = _run(spark, [(1, "LAX", "", page), (2, "LAX", "", bad), (3, "LAX", "", "")])
    assert got == {(1, "Terminal 1"): (0, None, 12, None), (1, "Tom Bradley"): (None, None, None, None)}
    assert rejected == {2, 3}


def test_sfo_wide_table(spark):
    page = ("<table class='flysfo-checkpoints-table'><tbody>"
            + _rows([["Terminal 1 ", "5 mins", "2 mins"], ["International G", "", "N/A"]])
            + "</tbody></table>")
    empty_name = page.replace("International G", " ")
    got, rejected = _run(spark, [(1, "SFO", "", page), (2, "SFO", "", empty_name)])
    assert got == {(1, "Terminal 1"): (5, None, 2, None),
                   (1, "International G"): (None, None, None, None)}
    assert rejected == {2}


def test_ewr_tables_by_header_without_footer(spark):
    head = "<tr><th>Terminal</th><th>Gates</th><th>General</th><th>TSA Pre✓</th></tr>"
    page = ("<table>" + head + _rows([["Terminal A", "All Gates", "No Wait", "< 10"],
                                     ["Terminal C", "C70-C99", "14 min", "-"]]) + "</table>"
            "<table>" + _rows([["Updated 10:00", "", "", ""]]) + "</table>")
    jfk = ("<table><tr><th>Terminal</th><th>General</th><th>TSA Pre✓</th></tr>"
           + _rows([["Terminal 4", "22", "N/A"], ["footer", "", ""]]) + "</table>")
    got, rejected = _run(spark, [(1, "EWR", "", page), (2, "JFK", "", jfk),
                                 (3, "LGA", "", "<table>" + head + "</table>")])
    assert got == {(1, "Terminal A"): (0, None, 10, None),
                   (1, "Terminal C C70-C99"): (14, None, None, None),
                   (2, "Terminal 4"): (22, None, None, None)}
    assert rejected == {3}


def test_msp_lists_by_position(spark):
    def page(names, messages, times):
        div = "".join(f"<div class='security-wait-time__checkpoint-name'>{n}</div>" for n in names)
        div += "".join(f"<div class='security-wait-time__message'>{m}</div>" for m in messages)
        div += "".join(f"<div class='security-wait-time__time'>{t}</div>" for t in times)
        return f"<html><body>{div}</body></html>"
    ok = page(["T1 Checkpoint 5", "T2 Checkpoint 1", "T1 Checkpoint 6", "T1 Checkpoint 7"],
              ["All Passengers", "all passengers", "PreCheck OPEN Only", "Closed"],
              ["8 min", "3 min", "4 min", "0 min"])
    short = page(["A", "B"], ["All Passengers"], ["1 min", "2 min"])
    got, rejected = _run(spark, [(1, "MSP", "", ok), (2, "MSP", "", short),
                                 (3, "MSP", "", page([], [], []))])
    assert got == {(1, "T1 Checkpoint 5"): (8, None, 8, None),
                   (1, "T2 Checkpoint 1"): (3, None, None, None),
                   (1, "T1 Checkpoint 6"): (None, None, 4, None),
                   (1, "T1 Checkpoint 7"): (None, None, None, None)}
    assert rejected == {2, 3}


def test_atl_cards_by_position(spark):
    def page(values, h3s):
        return ("<h1>Security</h1><h1>Domestic Terminal</h1><h1>International Terminal</h1>"
                "<h2>Main Checkpoint</h2><h2>North  Checkpoint</h2><h2>Main Checkpoint</h2>"
                + "".join(f"<button><span>{v}</span></button>" for v in values)
                + "".join(f"<h3>{h}</h3>" for h in h3s))
    ok = page(["12", "N/A", "7 min"], ["Intro", "General", "PreCheck Only", "General"])
    got, rejected = _run(spark, [(1, "ATL", "", ok), (2, "ATL", "", page(["1", "2"], ["a", "b", "c"]))])
    assert got == {(1, "Domestic Terminal Main Checkpoint"): (12, None, None, None),
                   (1, "Domestic Terminal North Checkpoint"): (None, None, None, None),
                   (1, "International Terminal Main Checkpoint"): (7, None, None, None)}
    assert rejected == {2}


def test_phl_metrics_and_page_rows_make_one_poll(spark):
    metrics = json.dumps({"content": {"rows": [[11, 6], [12, 2], [99, 40]]}})
    page = ("<a class='term'><h2>Terminal A-West 1</h2><span id='aw1Gen'>4 min</span></a>"
            "<a class='term'><h2>Terminal B</h2><span id='bGen'>9</span></a>")
    missing_zone = json.dumps({"content": {"rows": [[11, 6]]}})
    got, rejected = _run(spark, [(1, "PHL", "metrics", metrics), (1, "PHL", "page", page),
                                 (2, "PHL", "metrics", missing_zone), (2, "PHL", "page", page)])
    assert got == {(1, "Terminal A-East"): (6, None, 2, None),
                   (1, "Terminal A-West 1"): (None, None, 4, None)}
    assert rejected == {2}


@pytest.mark.parametrize("body,rows", [
    (json.dumps({"data": {"wait_times": [
        {"name": "Checkpoint 1", "isDisplayable": True, "isOpen": True, "waitSeconds": 150,
         "attributes": {"general": True, "preCheck": False}},
        {"name": "Checkpoint 1", "isDisplayable": True, "isOpen": False, "waitSeconds": 90,
         "attributes": {"general": False, "preCheck": True}},
        {"name": "Hidden", "isDisplayable": False, "isOpen": True, "waitSeconds": 60,
         "attributes": {}}]}}), {"Checkpoint 1": (2, None, None, None)}),
    (json.dumps({"data": {"wait_times": [
        {"name": "Checkpoint 1", "isDisplayable": True, "isOpen": True, "waitSeconds": 150,
         "attributes": {"general": False, "preCheck": False}}]}}), None),
])
def test_clt_rejects_a_payload_with_an_item_of_no_lane(spark, body, rows):
    got, rejected = _run(spark, [(1, "CLT", "", body)])
    if rows is None:
        assert got == {} and rejected == {1}
    else:
        assert {k[1]: v for k, v in got.items()} == rows and rejected == set()


def test_every_payload_is_read_or_quarantined_and_stamped(spark):
    body = json.dumps([{"Name": "North", "WaitTime": 4.5}])
    got, rejected = _run(spark, [(1, "DTW", "", body), (1, "DTW", "", body), (2, "XYZ", "", body),
                                 (3, "DTW", "", "[]"), (4, "DTW", "", "<html>")])
    assert got == {(1, "North"): (4, None, 4, None)}
    assert rejected == {2, 3, 4}
    df = spark.createDataFrame([(1, "DTW", "", T, body)], schemas.PAYLOADS)
    s = core.stamp_payload_times(df).first()
    assert (s["timezone"], s["date"], s["time"]) == ("America/Detroit", dt.date(2025, 3, 3),
                                                     dt.datetime(2025, 3, 3, 15, 0))


def test_ingest_replay_appends_nothing(spark, work_dir):
    import os

    from waitline.plans import ingest

    body = json.dumps([{"Name": "North", "WaitTime": 4}, {"Name": "South", "WaitTime": 7}])
    payloads = spark.createDataFrame([(1, "DTW", "", T, body), (2, "DTW", "", T, "")],
                                     schemas.PAYLOADS)
    keys = spark.createDataFrame(FEED_KEYS, schemas.FEED_KEYS)
    hours = spark.createDataFrame([], schemas.HOURS)
    readings = os.path.join(work_dir, "readings.parquet")
    quarantine = os.path.join(work_dir, "quarantine.parquet")
    first = ingest.ingest(spark, payloads, keys, hours, readings, quarantine).count()
    second = ingest.ingest(spark, payloads, keys, hours, readings, quarantine).count()
    assert (first, second) == (2, 0)
    assert spark.read.parquet(readings).count() == 2


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_every_stored_payload_is_read_or_quarantined_never_both(spark, data_root, table_set):
    import os

    from waitline.sources import tables

    root = os.path.join(data_root, table_set)
    payloads = tables.read_table(spark, root, "payloads")
    o = normalize.outcomes(payloads, tables.read_table(spark, root, "feed_keys"))
    read = {r[0] for r in core.readings_of(o).select("payload_id").distinct().collect()}
    rejected = {r[0] for r in core.rejected_of(o).select("payload_id").distinct().collect()}
    every = {r[0] for r in payloads.select("payload_id").distinct().collect()}
    assert read.isdisjoint(rejected)
    assert read | rejected == every
    keys = core.rejected_of(o).groupBy("payload_id", "request_key").count().where("count > 1")
    assert keys.count() == 0


def test_a_payload_with_many_copies_counts_once(spark):
    body = json.dumps([{"Name": "North", "WaitTime": 4}])
    other = json.dumps([{"Name": "South", "WaitTime": 9}])
    rows = [(1, "DTW", "", body)] * 3000 + [(2, "DTW", "", other)]
    got, rejected = _run(spark, rows)
    assert got == {(1, "North"): (4, None, 4, None), (2, "South"): (9, None, 9, None)}
    assert rejected == set()


def test_a_stored_reading_blocks_its_key_whatever_its_date(spark, work_dir):
    import os

    from waitline.plans import ingest

    payloads = spark.createDataFrame([(1, "DTW", "", T, json.dumps([{"Name": "North", "WaitTime": 4}]))], schemas.PAYLOADS)
    keys, hours = spark.createDataFrame(FEED_KEYS, schemas.FEED_KEYS), spark.createDataFrame([], schemas.HOURS)
    readings = os.path.join(work_dir, "readings.parquet")
    stored = ("DTW", "North", T, dt.date(2019, 1, 1), T, "America/Detroit", None, 9, None, None, None)
    spark.createDataFrame([stored], schemas.READINGS).write.parquet(readings)
    new = ingest.ingest(spark, payloads, keys, hours, readings, os.path.join(work_dir, "quarantine.parquet"))
    assert new.count() == 0 and spark.read.parquet(readings).count() == 1


def test_null_parts_of_a_payload_are_passed_over(spark):
    slc = {"rightnow": "7", "precheck": 0, "precheck_checkpoints": {"T1": None, "T2": {"North": "Open"}}}
    den = [None, {"title": "East", "lanes": [{"title": "Standard", "wait_time": "3-8", "closed": False, "hide_lane": False}]}]
    got = _run(spark, [(1, "SLC", "", json.dumps(slc)), (2, "DEN", "", json.dumps(den))])
    assert got == ({(1, "North"): (7, None, None, None), (2, "East"): (8, None, None, None)}, set())


def test_one_large_row_group_is_read_by_several_tasks(spark, tmp_path, monkeypatch):
    """A row group goes to one task, however many splits its file has."""
    monkeypatch.setattr(core, "TASK_ROWS", 500)
    t = dt.datetime(2025, 3, 1, 10, 0)
    path = str(tmp_path / "payloads.parquet")
    spark.range(4000).select(F.col("id").alias("payload_id"), F.lit("DTW").alias("airport"), F.lit("").alias("request_key"),
                             F.lit(t).alias("fetched_at"), F.sha2(F.col("id").cast("string"), 512).alias("body")).coalesce(
        1).write.parquet(path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        stored = spark.read.parquet(path)
        assert stored.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        tasks = core.spread(stored).groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert tasks[0] <= 600 and tasks[1] == 4000
