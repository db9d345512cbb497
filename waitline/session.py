"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every operator assumes.

    Timestamps are naive: ``datetime`` and ``time`` hold UTC, schedule columns
    hold local wall clock.  A UTC session zone keeps casts between zoned and
    naive timestamps exact.  AQE coalesces the small post-aggregation shuffles
    and splits skewed join partitions.

    Readings and payloads compress to a few bytes a row, so a scan task gets few
    megabytes: at the usual 128 it would have to sort or group 16 million readings,
    or to read a million pages.  Python gets pages in small batches for the same reason.
    Shuffled rows are as small, so a task after a shuffle gets few megabytes too.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    # Feed JSON objects with a repeated key keep the last value instead of
    # failing the whole job.
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by whoever runs the job, because a
    machine-local folder is not visible to executors.  In local mode (tests,
    a laptop) a fresh folder is created when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="waitline-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint root as a path the writers accept."""
    root = checkpoint_root(spark).rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return os.path.join(work_root(spark), "work", f"{purpose}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``waitline`` importable by Python workers, once per application.

    Pandas UDFs defined here are pickled by reference, so executors need the
    package; this zips it and adds it with ``addPyFile`` (as ``--py-files``
    would), unless that was done already.  The zip is written into the
    shared work folder when that is a local path (local mode, a shared
    mount); with a remote work folder the package must be submitted with
    ``--py-files``.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local_root:
        # A shared non-local file system: the package is expected on the
        # executors already, shipped with ``--py-files`` at submit time.
        _SHIPPED.add(app)
        return
    out_dir = os.path.join(local_root, "code", uuid.uuid4().hex[:12])
    os.makedirs(out_dir, exist_ok=True)
    zip_path = os.path.join(out_dir, "waitline.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)
