"""Jobs that write: history repair, replica upkeep, schedule and reference
table maintenance.  Rewrites go to a new version of the table; the old one
is left in place.  Counts are computed (and returned or logged) before the
write."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline import schemas
from waitline.functions.rows import with_row_index
from waitline.operators import history, poll_labels, reconcile, repair
from waitline.operators import schedule as sched
from waitline.session import configure, new_work_dir
from waitline.sources import airports, sinks, tables

log = logging.getLogger(__name__)


def _target(spark: SparkSession, purpose: str, name: str, target: str | None) -> str:
    return target or os.path.join(new_work_dir(spark, purpose), f"{name}.parquet")


def _write_readings(spark, df: DataFrame, target: str) -> DataFrame:
    """Write a new version of the readings.  It is complete in the work folder
    before ``target`` changes, so ``df`` may read ``target``, and a run that
    fails while computing leaves the old table whole."""
    df = sinks.conform(df, schemas.READINGS)
    if tables.path_exists(spark, target):
        whole = os.path.join(new_work_dir(spark, "version"), "readings.parquet")
        sinks.replace_table(df, whole)
        df = spark.read.schema(schemas.READINGS).parquet(whole)
    sinks.replace_table(df, target)
    return spark.read.schema(schemas.READINGS).parquet(target)


def _write_counts(counts: DataFrame, target: str, name: str) -> None:
    """Write a repair's counts as ``<name>.parquet`` beside the table it writes."""
    sinks.replace_table(counts, os.path.join(os.path.dirname(target), f"{name}.parquet"))


def dedupe_readings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One row per (airport, checkpoint, datetime), lowest standard wait
    kept; reports rows removed and groups affected, then writes the new
    version of the readings table."""
    configure(spark)
    kept, report = repair.dedupe_readings(tables.readings(spark, root))
    log.info("dedupe: %s", report.first().asDict())
    return _write_readings(spark, kept, _target(spark, "dedupe", "readings", target))


def clean_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the whole history as one clean table, and beside it a table
    ``changes.parquet`` of the rows dropped and cells changed per rule.  The
    readings stay as they are."""
    configure(spark)
    clean, report = history.clean_history(tables.readings(spark, root))
    path = _target(spark, "clean", "clean_readings", target)
    _write_counts(report, path, "changes")
    return _write_readings(spark, clean, path)


# The collapsed DEN label, and the real checkpoints in the feed's order.
DEN_COLLAPSED = ("DEN", "Security Checkpoint", ["West Security", "East Security",
                                                "Bridge Security"])


def relabel_by_position(spark: SparkSession, root: str, airport: str = DEN_COLLAPSED[0],
                        name: str = DEN_COLLAPSED[1], labels=DEN_COLLAPSED[2],
                        target: str | None = None) -> DataFrame:
    """Split a collapsed checkpoint back into its real checkpoints by the
    position of its rows within each poll, in stored (arrival) order."""
    configure(spark)
    r = tables.readings(spark, root)
    hit = F.coalesce((F.col("airport") == airport) & (F.col("checkpoint") == name), F.lit(False))
    target_rows = with_row_index(r.where(hit), "_arrival")
    relabelled, report = repair.relabel_by_position(target_rows, airport, name, labels,
                                                    ["_arrival"])
    log.info("relabel: %s", report.first().asDict())
    out = r.where(~hit).unionByName(relabelled.drop("_arrival"))
    return _write_readings(spark, out, _target(spark, "relabel", "readings", target))


def label_incomplete_polls(spark: SparkSession, root: str, airport: str = DEN_COLLAPSED[0],
                           name: str = DEN_COLLAPSED[1], labels=DEN_COLLAPSED[2],
                           certainty: float = 0.95, target: str | None = None) -> DataFrame:
    """Split a collapsed checkpoint as :func:`relabel_by_position` does, and also
    name the rows of polls with missing rows, by the series that they continue.
    Doubtful polls keep the collapsed name."""
    configure(spark)
    r = tables.readings(spark, root)
    hit = F.coalesce((F.col("airport") == airport) & (F.col("checkpoint") == name), F.lit(False))
    staged = os.path.join(new_work_dir(spark, "polls"), "polls.parquet")
    sinks.replace_table(poll_labels.numbered_polls(with_row_index(r.where(hit), "_arrival"), "_arrival"), staged)
    labelled, report = poll_labels.label_incomplete_polls(spark.read.parquet(staged), labels, certainty)
    log.info("labels: %s", report.first().asDict())
    out = r.where(~hit).unionByName(labelled.select(*r.columns))
    return _write_readings(spark, out, _target(spark, "labels", "readings", target))


DEFAULT_REMAP_RULES = [
    ("IAH", "IAH Terminal A", "IAH", "IAH Terminal A South", None, None),
    ("DEN", "East Security ", "DEN", "East Security", None, None),
]


def remap_keys(spark: SparkSession, root: str, rules=DEFAULT_REMAP_RULES,
               target: str | None = None) -> DataFrame:
    """Rename or move checkpoints by rule; counts matched rows per rule and
    rejects overlapping rules before the readings table is rewritten."""
    configure(spark)
    rules_df = spark.createDataFrame(list(rules), repair.RULE_SCHEMA)
    out, counts = repair.remap_keys(tables.readings(spark, root), rules_df)
    log.info("remap counts: %s", [r.asDict() for r in counts.collect()])
    return _write_readings(spark, out, _target(spark, "remap", "readings", target))


def purge_rows(spark: SparkSession, root: str, rules=None, target: str | None = None) -> DataFrame:
    """Delete junk rows by rule; counts rows matched per rule first."""
    configure(spark)
    out, counts = repair.purge_rows(tables.readings(spark, root),
                                    rules or repair.default_purge_rules())
    log.info("purge counts: %s", [r.asDict() for r in counts.collect()])
    return _write_readings(spark, out, _target(spark, "purge", "readings", target))


def patch_cells(spark: SparkSession, root: str, patches: DataFrame | None = None,
                target: str | None = None) -> DataFrame:
    """Set or NULL named cells on keyed rows (by default, every standard
    value above 120 minutes).  Rows matched per patch are counted first, into
    a table ``patch_counts.parquet`` beside the new version."""
    configure(spark)
    r = tables.readings(spark, root)
    # The patches are staged as a small table first, so the checks, the
    # broadcast size check and the counts read it instead of re-deriving it
    # from a scan of the whole readings table.
    staged = os.path.join(new_work_dir(spark, "patch"), "patches.parquet")
    sinks.replace_table(repair.spike_patches(r) if patches is None else patches, staged)
    out, counts = repair.patch_cells(r, spark.read.parquet(staged))
    path = _target(spark, "patch", "readings", target)
    _write_counts(counts, path, "patch_counts")
    return _write_readings(spark, out, path)


def upgrade_hours(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return sched.upgrade_hours(tables.hours(spark, root))


def append_hours_batch(spark: SparkSession, hours_path: str, windows: DataFrame,
                       anchor="2025-01-01", entry_ts=None, mirror_precheck: bool = False) -> DataFrame:
    """Append one new batch built from local windows to the hours table at
    ``hours_path`` and return the table after the append."""
    configure(spark)
    batch = sched.hours_batch(windows, anchor, entry_ts, mirror_precheck)
    sinks.append_table(sinks.conform(batch, schemas.HOURS), hours_path)
    return spark.read.schema(schemas.HOURS).parquet(hours_path)


def snapshot_replace(spark: SparkSession, root: str, table: str = "checkpoint_hours",
                     target: str | None = None) -> DataFrame:
    """Replace the replica at ``target`` with a full copy of ``table`` in one
    overwrite, whatever it held before; returns the target's rows."""
    configure(spark)
    src = tables.read_table(spark, root, table)
    path = _target(spark, "snapshot", table, target)
    sinks.replace_table(src, path)
    return spark.read.schema(src.schema).parquet(path)


def load_airport_codes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Type the airport list and write it as Parquet, replacing any copy."""
    configure(spark)
    out = airports.normalize_airport_codes(tables.read_table(spark, root, "airport_codes"))
    path = _target(spark, "airports", "airports", target)
    sinks.replace_table(out, path)
    return spark.read.schema(schemas.AIRPORT_CODES).parquet(path)


def sync_incremental(spark: SparkSession, source: DataFrame, replica_path: str) -> DataFrame:
    """Append source rows strictly newer than the replica's latest time.

    The watermark is read once and bound as a literal, so the returned rows
    do not change after the append.
    """
    configure(spark)
    replica = spark.read.schema(schemas.READINGS).parquet(replica_path)
    mark = reconcile.watermark(replica)
    rows = reconcile.rows_after(source, mark).select(*schemas.READING_COLUMNS)
    sinks.append_readings(rows, replica_path)
    return rows


def backfill_missing(spark: SparkSession, source: DataFrame, replica_path: str,
                     start="2025-12-01 00:00:00", end="2025-12-31 23:59:59") -> DataFrame:
    """Copy source rows in [start, end] whose key the replica lacks.

    The rows are staged first (so the result is fixed before the replica
    changes), counted per airport, then appended.  A rerun adds nothing.
    """
    configure(spark)
    replica = spark.read.schema(schemas.READINGS).parquet(replica_path)
    rows = reconcile.missing_keys(source, replica, start, end).select(*schemas.READING_COLUMNS)
    stage = os.path.join(new_work_dir(spark, "backfill"), "rows.parquet")
    sinks.replace_table(rows, stage)
    staged = spark.read.schema(schemas.READINGS).parquet(stage)
    log.info("backfill per airport: %s",
             [r.asDict() for r in reconcile.counts_by_airport(staged).collect()])
    sinks.append_readings(staged, replica_path)
    return staged


def diff_tables(spark: SparkSession, old: DataFrame, new: DataFrame) -> DataFrame:
    """Row-level multiset difference both ways, after reporting schema
    differences."""
    configure(spark)
    for line in reconcile.schema_differences(old, new):
        log.warning("schema difference: %s", line)
    return reconcile.diff_tables(old, new)


def diff_replicas(spark: SparkSession, old: DataFrame, new: DataFrame) -> DataFrame:
    """What :func:`diff_tables` gives, for large replicas that hardly differ.

    Each replica is reduced to a tree of digests over airport, month and date.
    Only rows of days whose digests differ are compared, so rows that both have
    aren't shuffled.  Both tables need the same columns.
    """
    configure(spark)
    work = new_work_dir(spark, "digests")
    trees = []
    for name, table in (("old", old), ("new", new)):
        path = os.path.join(work, f"{name}.parquet")
        sinks.replace_table(reconcile.digest_tree(table.select(*new.columns)), path)
        trees.append(spark.read.parquet(path))
    days = os.path.join(work, "days.parquet")
    sinks.replace_table(reconcile.differing_days(*trees), days)
    days = spark.read.parquet(days)
    log.info("days that differ: %d", days.count())
    return reconcile.diff_tables(reconcile.rows_of_days(old, days), reconcile.rows_of_days(new, days))
