"""Inputs that once stopped a job, lost rows or gave a wrong day."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from waitline import schemas
from waitline.feeds import core, normalize
from waitline.functions.rows import with_row_index
from waitline.operators.reshape import mask_closed
from waitline.plans import maintenance
from waitline.sources import tables


@pytest.fixture()
def readings(spark):
    rows = [("DEN", "A", dt.datetime(2025, 3, d, 12), dt.date(2025, 3, d), w) for d, w in ((1, 5), (2, None), (3, 7))]
    rows.append(("DEN", None, dt.datetime(2025, 3, 3, 13), dt.date(2025, 3, 3), 9))
    df = spark.createDataFrame(rows, "airport string, checkpoint string, datetime timestamp_ntz, date date, wait_time int")
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schemas.READINGS.fields])


def test_an_empty_newer_date_folder_changes_nothing(spark, readings, work_dir):
    path = os.path.join(work_dir, "readings.parquet")
    readings.write.partitionBy("date").parquet(path)
    os.makedirs(os.path.join(path, "date=2025-04-30"))
    assert tables.max_date(spark, work_dir) == dt.date(2025, 3, 3)
    assert maintenance.sync_incremental(spark, readings, path).count() == 0


def test_a_repair_can_replace_the_table_it_reads(spark, readings, work_dir):
    path = os.path.join(work_dir, "readings.parquet")
    readings.write.parquet(path)
    maintenance.purge_rows(spark, work_dir, target=path)
    assert spark.read.parquet(path).where("checkpoint = 'A'").count() == 3


@pytest.mark.parametrize("airport, body", [
    ("BOS", "[]"), ("MIA", '{"success": true, "current": [{"queueName": "General", "status": "Open"}]}'),
    ("EWR", "\n<table><tr><th>Terminal</th><th>Gates</th><th>General</th></tr><tr><td>A</td></tr></table>"),
    ("ATL", "<h1>MAIN</h1><h2>A</h2><h2>B</h2>")])
def test_an_odd_payload_does_not_stop_the_others(spark, airport, body):
    # Made-up payloads: the odd one, and one that is plainly broken.
    at = dt.datetime(2025, 3, 1, 12)
    payloads = spark.createDataFrame([(1, airport, "", at, body), (2, "DTW", "", at, "no json")],
                                     "payload_id long, airport string, request_key string, fetched_at timestamp_ntz, body string")
    keys = spark.createDataFrame([], schemas.TABLES["feed_keys"])
    out = normalize.outcomes(payloads, keys)
    assert 2 in {r["payload_id"] for r in core.rejected_of(out).collect()}


def test_rows_are_numbered_in_file_order(spark, work_dir):
    path = os.path.join(work_dir, "t")
    for name, low, high in (("a", 0, 10), ("b", 10, 5010)):  # the larger file is scanned first
        spark.range(low, high).coalesce(1).write.parquet(os.path.join(path, f"part={name}"))
    got = with_row_index(spark.read.parquet(path))
    assert got.where("id != row_index").count() == 0


def test_a_missing_flag_counts_as_false(spark):
    df = spark.createDataFrame([(1, None), (2, True), (3, False)], "wait_time int, flag boolean")
    seen = lambda closed_when: [r[0] for r in mask_closed(df, "flag", ["wait_time"], closed_when).collect()]
    assert seen(False) == [None, 2, None] and seen(True) == [1, None, 3]
