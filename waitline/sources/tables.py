"""Typed scans.

Tables live in one folder as ``<name>.parquet`` (a file or a folder of
files, possibly partitioned by ``date``).  Every scan applies the declared
schema, so Parquet never has its schema inferred and filters and column
lists reach the scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waitline import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def scan_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               dates: tuple[_dt.date | str | None, _dt.date | str | None] | None = None,
               columns: Iterable[str] | None = None, date_col: str = "date") -> DataFrame:
    """Read a Parquet table with its declared schema, an optional inclusive
    date range on ``date_col`` and an optional column list."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if dates is not None:
        lo, hi = dates
        if lo is not None:
            df = df.where(F.col(date_col) >= F.lit(lo).cast("date"))
        if hi is not None:
            df = df.where(F.col(date_col) <= F.lit(hi).cast("date"))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_table(spark: SparkSession, root: str, name: str, **kw) -> DataFrame:
    """Scan table ``name`` from folder ``root`` with its declared schema."""
    return scan_table(spark, table_path(root, name), schemas.TABLES.get(name), **kw)


def readings(spark: SparkSession, root: str, **kw) -> DataFrame:
    return read_table(spark, root, "readings", **kw)


def hours(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "checkpoint_hours")


def max_value(df: DataFrame, column: str):
    """One-row maximum, collected so it can be used as a literal bound and
    give the scan a pushed-down filter (partition pruning on ``date``)."""
    return df.agg(F.max(column).alias("m")).first()["m"]


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def versions(spark: SparkSession, folder: str, key: str) -> list[int]:
    """The numbers of the complete ``key=N`` tables in ``folder``."""
    p, fs = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return [int(n.split("=", 1)[1]) for n in names
            if n.startswith(f"{key}=") and path_exists(spark, os.path.join(folder, n, "_SUCCESS"))]


def latest_partition(spark: SparkSession, path: str, column: str = "date") -> _dt.date | None:
    """The newest ``column=YYYY-MM-DD`` folder directly under ``path``, from
    one directory listing (no data read); None when the table is not
    partitioned that way."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p) or fs.getFileStatus(p).isFile():
        return None
    best = None
    prefix = f"{column}="
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            try:
                d = _dt.date.fromisoformat(name[len(prefix):])
            except ValueError:
                continue
            best = d if best is None or d > best else best
    return best


def max_date(spark: SparkSession, root: str, name: str = "readings") -> _dt.date | None:
    """The latest ``date`` that has rows in table ``name``.  Where the table is
    partitioned by date, no column is read for it."""
    return max_value(read_table(spark, root, name).select("date"), "date")


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file-source stream over a Parquet table: a folder of files, or a
    single file (streamed as its folder filtered to that file name)."""
    p, fs = _fs_path(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)
