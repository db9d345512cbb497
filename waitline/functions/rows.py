"""Row positions without collecting or a global sort."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def with_row_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Append a position of each row: for a stored table in file order (files by
    name, then rows as written), else in partition order.  Positions start at 0
    and leave gaps where rows were filtered out before.

    ``monotonically_increasing_id`` holds the partition number in its upper
    bits and the position inside the partition in the lower 33 bits.  Only a
    one-row-per-file or partition table of lengths is ordered, so no data is moved to
    one task; the offsets table is bounded by the number of partitions and
    broadcast.
    """
    try:
        tagged = df.select("*", F.col("_metadata.row_index").alias("_mid"), F.col("_metadata.file_path").alias("_part"))
    except AnalysisException:  # not read from files
        tagged = df.withColumn("_mid", F.monotonically_increasing_id())
        tagged = tagged.withColumn("_part", F.shiftright("_mid", 33))
    counts = tagged.groupBy("_part").agg((F.max(F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))) + 1).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(
        name, (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).cast("long")
    ).drop("_mid", "_part", "_offset")
