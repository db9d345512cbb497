"""Streaming jobs bound to a table folder, each run to completion
(``availableNow``) in a fresh work folder and then restarted once from its
checkpoint, which must add nothing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from waitline.session import configure, new_work_dir
from waitline.sources import tables
from waitline.streaming import jobs


def stream_stall_alerts(spark: SparkSession, root: str, minutes: int = 20) -> DataFrame:
    configure(spark)
    work = new_work_dir(spark, "stalls")
    cp = os.path.join(work, "checkpoint")
    for _ in range(2):
        out = jobs.stream_stall_alerts(spark, tables.table_path(root, "readings"), work, cp, minutes)
    return out


def stream_ingest_payloads(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    work = new_work_dir(spark, "stream-ingest")
    cp = os.path.join(work, "checkpoint")
    keys, hours = tables.read_table(spark, root, "feed_keys"), tables.hours(spark, root)
    for _ in range(2):
        out = jobs.stream_ingest_payloads(spark, tables.table_path(root, "payloads"), keys, hours,
                                          work, cp)
    return out
