"""Streaming jobs: stall alerts, replica catch-up and payload ingest."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline import schemas
from waitline.feeds import normalize
from waitline.feeds.core import TASK_ROWS
from waitline.operators import reconcile
from waitline.operators.landing import completed
from waitline.plans.ingest import ingest, quarantine
from waitline.session import configure, new_work_dir, ship_package
from waitline.sources import sinks, tables
from waitline.streaming import stalls

ALERT_SCHEMA = "airport string, last_seen timestamp_ntz, resumed_at timestamp_ntz, settled boolean"


def _run(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool = True,
         interval: str = "5 minutes"):
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def _batches(spark: SparkSession, folder: str) -> list[int]:
    """The complete ``batch=N`` versions in ``folder``."""
    return tables.versions(spark, folder, "batch")


def _latest_version(spark: SparkSession, folder: str, before: int, schema) -> DataFrame | None:
    """The newest complete ``batch=N`` version with N < ``before``, if any.

    Batches run in order, so the previous few batch ids are probed first
    (one existence call each); only when none of them wrote a version is
    the folder listed, so a long-running stream does not list all its
    past versions on every batch.
    """
    near = (n for n in range(before - 1, max(before - 9, -1), -1)
            if tables.path_exists(spark, os.path.join(folder, f"batch={n}", "_SUCCESS")))
    n = next(near, None)
    if n is None:
        n = max((b for b in _batches(spark, folder) if b < before), default=None)
    return None if n is None else spark.read.schema(schema).parquet(os.path.join(folder, f"batch={n}"))


# --- stall alerts ------------------------------------------------------------

def stream_stall_alerts(spark: SparkSession, readings_path: str, alerts_dir: str,
                        checkpoint_dir: str, minutes: int = 20,
                        available_now: bool = True, late_minutes: int = 1440) -> DataFrame:
    """Alert when an airport is silent for more than ``minutes``.

    Rows up to ``late_minutes`` behind their airport's newest give the same
    alerts as if they had come in time.  What is known of each airport is in the
    stream's own state, in ``checkpoint_dir``.  Each batch's alerts go to
    ``alerts_dir/alerts/batch=N``, overwritten on a replay of batch N, so the
    alert table never holds a duplicate.  Returns the alert table after the
    stream has drained.
    """
    configure(spark)
    root = os.path.join(alerts_dir, "alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(root, f"batch={batch_id}"))

    ship_package(spark)
    readings = tables.stream_table(spark, readings_path, schemas.READINGS)
    _run(stalls.silences(readings, minutes, late_minutes), handle, checkpoint_dir, available_now)
    return read_alerts(spark, alerts_dir)


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """The final alerts, and of those that may change each airport's newest."""
    root = os.path.join(alerts_dir, "alerts")
    if not _batches(spark, root):
        return spark.createDataFrame([], ALERT_SCHEMA).select("airport", "last_seen", "resumed_at")
    told = spark.read.schema(f"{ALERT_SCHEMA}, batch long").parquet(root)
    newest = told.groupBy("airport").agg(F.max("batch").alias("newest"))
    return told.join(newest, "airport").where(
        (F.col("last_seen") < F.col("resumed_at")) & (F.col("settled") | (F.col("batch") == F.col("newest")))).select(
        "airport", "last_seen", "resumed_at")


# --- replica catch-up ------------------------------------------------------------

def _micros() -> Column:
    return F.unix_micros(F.col("datetime").cast("timestamp"))


def _within(df: DataFrame, column: str, lowest, highest) -> DataFrame:
    """Rows whose ``column`` is in the range or NULL."""
    none = F.col(column).isNull()
    return df.where(none if lowest is None else none | F.col(column).between(F.lit(lowest), F.lit(highest)))


def sync_batch(batch: DataFrame, original_keys: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Rows of one batch to append: distinct rows whose key was not in the
    original replica and which the target does not already hold.

    Without ``target``, it holds the original replica and nothing else.  Then no
    row whose key is new can be in it, so the keys alone decide.

    With it, both lookups read only the batch's own range.  ``original_keys`` have their
    time in microseconds as ``at``, because Spark skips no part of a Parquet
    file by a time without zone.  Rows that the target holds are equal in every
    column, so their stored ``date`` bounds the search, even where it is wrong.
    """
    rows, keys = batch.select(*schemas.READING_COLUMNS), original_keys
    if target is not None:
        b = batch.agg(F.min(_micros()), F.max(_micros()), F.min("date"), F.max("date")).first()
        keys = _within(keys, "at", b[0], b[1])
    # The keys are narrow and distinct, so none of their partitions is large.  The rows
    # pass by unsorted, however many have one key.
    keys = keys.select(*reconcile.KEY).hint("shuffle_hash")
    rows = rows.join(keys, reconcile.null_safe_on(rows, keys), "left_anti").withColumn("_held", F.lit(False))
    if target is not None:
        rows = rows.unionByName(_within(target, "date", b[2], b[3]).select(*schemas.READING_COLUMNS, F.lit(True).alias("_held")))
    return (rows.repartition(*schemas.READING_COLUMNS).groupBy(*schemas.READING_COLUMNS)
            .agg(F.max("_held").alias("_held")).where("NOT _held").drop("_held"))


def stream_sync_replica(spark: SparkSession, source_path: str, replica_path: str,
                        checkpoint_dir: str, available_now: bool = True) -> DataFrame:
    """Catch a replica up from a source stream, late rows included, never
    inserting a key the original replica had and never a row twice.

    The original replica's keys are frozen once, beside the checkpoint, so
    a restart compares with the same set.  They are range-partitioned and
    sorted by time, so each file and row group covers one stretch of it, and a
    batch reads only those that it needs.  A first batch that follows at once is
    compared with these keys only, all others also with the replica's rows.
    Returns the replica afterwards.
    """
    configure(spark)
    keys_path = os.path.join(checkpoint_dir + "_original_keys", "keys.parquet")
    as_frozen = False
    if not tables.path_exists(spark, os.path.join(keys_path, "_SUCCESS")):
        (spark.read.schema(schemas.READINGS).parquet(replica_path).select(*reconcile.KEY)
         .withColumn("at", _micros()).repartitionByRange("at").distinct().sortWithinPartitions("at")
         .write.mode("overwrite").parquet(keys_path))
        as_frozen = available_now  # else the first rows may come much later

    def handle(batch: DataFrame, batch_id: int) -> None:
        nonlocal as_frozen
        original = spark.read.parquet(keys_path)
        target = None if as_frozen else spark.read.schema(schemas.READINGS).parquet(replica_path)
        as_frozen = False
        rows = sync_batch(batch, original, target)
        stage = os.path.join(checkpoint_dir + "_stage", f"batch={batch_id}")
        rows.write.mode("overwrite").parquet(stage)
        sinks.append_readings(spark.read.schema(schemas.READINGS).parquet(stage), replica_path)

    _run(tables.stream_table(spark, source_path, schemas.READINGS), handle, checkpoint_dir,
         available_now)
    return spark.read.schema(schemas.READINGS).parquet(replica_path)


# --- payload ingest --------------------------------------------------------------

ARRIVAL_SCHEMA = "landed_at timestamp_ntz, airport string, payload_id long, request_key string"


def split_expired(held: DataFrame, now, expire_minutes: int):
    """``(held, expired)``: payloads whose last row landed over ``expire_minutes``
    before ``now`` wait no longer; expired ones come as quarantined rows."""
    old = F.timestamp_add("MINUTE", F.lit(-expire_minutes), F.lit(now))
    late = held.groupBy(F.col("payload_id").alias("_pid"), F.col("airport").alias("_pa")).agg(
        F.max("landed_at").alias("_last")).where(F.col("_last") < old)
    on = (F.col("payload_id") == F.col("_pid")) & (F.col("airport") == F.col("_pa"))
    expired = held.join(late, on, "left_semi").withColumn("reason", F.lit("incomplete"))
    return held.join(late, on, "left_anti"), expired


def hold_incomplete(landed: DataFrame):
    """``(ready, held)``: payloads that come in several rows are held until each
    of their request keys has landed.

    Their rows are few, but are needed several times.  So they are stored by
    themselves, and ``landed`` is read once for them and once for all others.
    """
    ready = ~F.col("airport").isin(*normalize.REQUEST_KEYS)
    several = store_batch(landed.where(~ready))
    if several.isEmpty():
        return landed.where(ready), several
    parts = several.groupBy(F.col("payload_id").alias("_pid"), F.col("airport").alias("_pa")).agg(
        F.collect_set("request_key").alias("_got"))
    needed = F.create_map(*[x for a, keys in normalize.REQUEST_KEYS.items()
                            for x in (F.lit(a), F.array(*map(F.lit, keys)))])
    whole = parts.where(F.size(F.array_except(needed[F.col("_pa")], "_got")) == 0)
    on = (F.col("payload_id") == F.col("_pid")) & (F.col("airport") == F.col("_pa"))
    return (landed.where(ready).unionByName(store_batch(several.join(whole, on, "left_semi"))),
            several.join(whole, on, "left_anti").dropDuplicates(["payload_id", "request_key"]))


def attempt_log(arrivals: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Payloads seen, accepted and quarantined per landing time and airport.

    A payload counts as accepted or quarantined once, at the first landing by
    which all its rows were there; in other landings it's only seen.  The log
    follows from what landed when, not from how landings fell into batches.
    """
    decided = completed(arrivals)
    verdicts = outcomes.groupBy("payload_id", "airport").agg(F.max(F.col("reason").isNotNull()).alias("_bad"))
    counts = decided.join(verdicts, ["payload_id", "airport"]).groupBy("landed_at", "airport").agg(
        F.count_if(~F.col("_bad")).alias("accepted"), F.count_if("_bad").alias("quarantined"))
    seen = arrivals.select("landed_at", "airport", "payload_id").distinct().groupBy("landed_at", "airport").agg(
        F.count(F.lit(1)).alias("seen"))
    return seen.join(counts, ["landed_at", "airport"], "left").select(
        F.col("landed_at").alias("batch_time"), "airport", "seen",
        F.coalesce("accepted", F.lit(0)).alias("accepted"), F.coalesce("quarantined", F.lit(0)).alias("quarantined"))


def store_batch(batch: DataFrame) -> DataFrame:
    """Store a stream's batch of payloads and return the stored table.

    Each use of a batch reads its source again with all columns, whichever are
    needed.  Of the stored table, steps that need no bodies read none.  Its files
    have no more rows than one task should parse.
    """
    path = os.path.join(new_work_dir(batch.sparkSession, "landed"), "payloads.parquet")
    batch.write.option("maxRecordsPerFile", TASK_ROWS).parquet(path)
    return batch.sparkSession.read.schema(batch.schema).parquet(path)


def stream_ingest_payloads(spark: SparkSession, landing_path: str, feed_keys: DataFrame,
                           hours: DataFrame, out_dir: str, checkpoint_dir: str,
                           available_now: bool = True, interval: str = "5 minutes",
                           max_files: int | None = None, expire_minutes: int | None = None) -> DataFrame:
    """Normalise payloads as they land: quarantine rejects once, gate stale
    values and append only keys the readings table lacks.  Returns the readings
    table.

    A payload in several rows is held until all have landed.  With
    ``expire_minutes``, one that is still incomplete that long after its last row
    goes to the quarantine, once; time is that of the latest landing, so a
    restart changes nothing.  Should its other rows come later, they are held
    like any new payload.  ``landed_at``
    comes from that column of the landing files, or else is the time a file was
    written.  When the stream has drained, the attempt log is written to
    ``out_dir/ingest_log.parquet``; :func:`read_attempt_log` gives it at any time.
    """
    configure(spark)
    readings_path = os.path.join(out_dir, "readings.parquet")
    quarantine_path = os.path.join(out_dir, "quarantine.parquet")
    waiting_root = os.path.join(out_dir, "waiting")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = store_batch(batch)
        batch.select("landed_at", "airport", "payload_id", "request_key").distinct().write.mode(
            "overwrite").parquet(os.path.join(out_dir, "arrivals", f"batch={batch_id}"))
        waiting = _latest_version(spark, waiting_root, batch_id, schemas.LANDED)
        ready, held = hold_incomplete(batch if waiting is None else batch.unionByName(waiting))
        if expire_minutes is not None:
            held, expired = split_expired(held, tables.max_value(batch, "landed_at"), expire_minutes)
            quarantine(expired.select(*schemas.QUARANTINE.fieldNames()), quarantine_path)
        held.write.mode("overwrite").parquet(os.path.join(waiting_root, f"batch={batch_id}"))
        ingest(spark, ready.drop("landed_at"), feed_keys, hours, readings_path, quarantine_path,
               os.path.join(out_dir, "work", f"batch={batch_id}"))

    landed = tables.stream_table(spark, landing_path, schemas.LANDED, max_files)
    written = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    landed = landed.withColumn("landed_at", F.coalesce("landed_at", written)).select(*schemas.LANDED.fieldNames())
    _run(landed, handle, checkpoint_dir, available_now, interval)
    if available_now:
        sinks.replace_table(read_attempt_log(spark, out_dir), os.path.join(out_dir, "ingest_log.parquet"))
    if not tables.path_exists(spark, readings_path):
        return spark.createDataFrame([], schemas.READINGS)
    return spark.read.schema(schemas.READINGS).parquet(readings_path)


def read_attempt_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The attempt log of everything that an ingest into ``out_dir`` has handled."""
    batches = _batches(spark, os.path.join(out_dir, "arrivals"))
    if not batches:
        nothing = spark.createDataFrame([], ARRIVAL_SCHEMA)
        return attempt_log(nothing, nothing.withColumn("reason", F.lit("")))
    arrivals = spark.read.schema(ARRIVAL_SCHEMA).parquet(os.path.join(out_dir, "arrivals"))
    outcomes = spark.read.parquet(os.path.join(out_dir, "work", "batch=*", "outcomes.parquet"))
    return attempt_log(arrivals, outcomes)
