"""Ingest jobs: captured payloads to readings, with quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitline import schemas
from waitline.feeds import core, normalize
from waitline.feeds.html_cells import extract_html_cells as cells_op
from waitline.operators import reconcile
from waitline.operators.schedule import gate_at_ingest
from waitline.session import configure, new_work_dir
from waitline.sources import sinks, tables


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return tables.read_table(spark, root, "payloads")


def _keys(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "feed_keys")


def feed_job(feed: str):
    """A job that normalises one feed's payloads from a table folder."""
    def job(spark: SparkSession, root: str) -> DataFrame:
        return normalize.feed_readings(_payloads(spark, root), feed, _keys(spark, root))
    job.__name__ = f"feed_{feed}"
    job.__doc__ = f"Readings normalised from the {feed.upper()} feed payloads."
    return job


feed_clt = feed_job("clt")
feed_iah = feed_job("iah")
feed_mco = feed_job("mco")
feed_mia = feed_job("mia")
feed_phx = feed_job("phx")
feed_bos_las = feed_job("bos_las")
feed_dca = feed_job("dca")
feed_den = feed_job("den")
feed_dfw = feed_job("dfw")
feed_dtw = feed_job("dtw")
feed_pdx = feed_job("pdx")
feed_phl = feed_job("phl")
feed_sea = feed_job("sea")
feed_slc = feed_job("slc")
feed_ewr_jfk_lga = feed_job("ewr_jfk_lga")
feed_atl = feed_job("atl")
feed_lax = feed_job("lax")
feed_sfo = feed_job("sfo")
feed_msp = feed_job("msp")


def quarantine_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payload rows the feeds reject, with the reason."""
    return core.rejected_of(normalize.outcomes(_payloads(spark, root), _keys(spark, root)))


def stamp_payload_times(spark: SparkSession, root: str) -> DataFrame:
    return core.stamp_payload_times(_payloads(spark, root))


def extract_html_cells(spark: SparkSession, root: str) -> DataFrame:
    return cells_op(_payloads(spark, root))


def quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected payload rows that the quarantine table lacks."""
    if tables.path_exists(rejected.sparkSession, path):
        known = rejected.sparkSession.read.parquet(path).select("payload_id", "request_key")
        rejected = rejected.join(known, ["payload_id", "request_key"], "left_anti").select(*rejected.columns)
    sinks.append_table(rejected, path)


def ingest(spark: SparkSession, payloads: DataFrame, feed_keys: DataFrame, hours: DataFrame,
           readings_path: str, quarantine_path: str, work: str | None = None) -> DataFrame:
    """Normalise, gate stale overnight values, quarantine rejects and append
    new readings.  Outcomes are staged once (so both outputs come from one
    parse); only keys absent from the readings table are appended, so a
    replayed batch adds nothing.  Returns the appended rows."""
    work = work or new_work_dir(spark, "ingest")
    staged_path = os.path.join(work, "outcomes.parquet")
    normalize.outcomes(payloads, feed_keys).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    quarantine(core.rejected_of(staged), quarantine_path)
    # Of several payloads with one poll time the first counts, as it would had they come in two batches.
    first = Window.partitionBy(*reconcile.KEY).orderBy("payload_id")
    read = core.readings_of(staged).withColumn("_rn", F.row_number().over(first)).where("_rn = 1")
    fresh = gate_at_ingest(sinks.conform(read, schemas.READINGS), hours)
    existing = spark.read.schema(schemas.READINGS).parquet(readings_path) \
        if tables.path_exists(spark, readings_path) else None
    new_rows = fresh if existing is None else _missing_in_range(fresh, existing)
    batch_path = os.path.join(work, "appended.parquet")
    sinks.replace_table(new_rows, batch_path)
    appended = spark.read.schema(schemas.READINGS).parquet(batch_path)
    sinks.append_readings(appended, readings_path)
    return appended


def _missing_in_range(fresh: DataFrame, existing: DataFrame) -> DataFrame:
    """Fresh rows whose key the readings table lacks, comparing only with
    existing rows in the batch's own time range.

    A batch covers minutes to hours of polls, so the table is filtered to
    that range of ``datetime`` before the anti-join, which then shuffles no
    other rows.  Only the key columns are read, but all of them.  The stored
    ``date`` plays no part: where it is wrong, its row still holds the key.
    """
    b = fresh.agg(F.min("datetime").alias("lo"), F.max("datetime").alias("hi")).first()
    if b["lo"] is None:
        return fresh
    return reconcile.missing_keys(fresh, existing, b["lo"], b["hi"])


def ingest_payloads(spark: SparkSession, root: str, target_dir: str | None = None) -> DataFrame:
    """Batch ingest of every captured payload in ``root`` into a readings
    table under ``target_dir`` (a new folder by default)."""
    configure(spark)
    target = target_dir or new_work_dir(spark, "readings")
    return ingest(spark, _payloads(spark, root), _keys(spark, root), tables.hours(spark, root),
                  os.path.join(target, "readings.parquet"),
                  os.path.join(target, "quarantine.parquet"))


