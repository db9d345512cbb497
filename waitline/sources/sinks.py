"""Writers.  Plain Parquet has no atomic UPDATE, so every rewrite goes to a
new location or replaces a table in one ``overwrite``; appends conform rows
to the declared schema first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waitline import schemas
from waitline.sources.tables import latest_partition


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name; absent ones become NULL.  Lane
    values are rounded half to even before the integer cast, so 2.5 is 2."""
    cols = []
    present = set(df.columns)
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            if f.name in schemas.LANES and not isinstance(df.schema[f.name].dataType,
                                                            (T.IntegerType, T.LongType,
                                                             T.ShortType, T.ByteType)):
                c = F.bround(c.try_cast("double"), 0)
            cols.append(c.try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def append_readings(df: DataFrame, path: str, partition_by_date: bool | None = None) -> None:
    """Append readings by column name (absent columns NULL, lanes as int).

    By default the table's own layout is kept: a table already partitioned
    by ``date`` is appended to by ``date``, any other table as plain files.
    """
    if partition_by_date is None:
        partition_by_date = latest_partition(df.sparkSession, path) is not None
    w = conform(df, schemas.READINGS).write.mode("append")
    if partition_by_date:
        w = w.partitionBy("date")
    w.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a table in one overwrite.  ``df`` must not read ``path``."""
    df.write.mode("overwrite").parquet(path)


def publish_summary(summary: DataFrame, uri: str) -> None:
    """Replace the published profile at ``uri`` (any Hadoop filesystem)."""
    replace_table(conform(summary, schemas.SUMMARY), uri)
