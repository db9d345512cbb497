"""World airport reference list (loaded, never joined)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline import schemas

# The list's marker for an unknown value.
UNKNOWN = "\\N"
# Text columns where the marker becomes the empty string.
EMPTY_WHEN_UNKNOWN = ("IATA_Code", "ICAO_Code", "DST", "TZ_db_Timezone")


def read_airport_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless 14-column CSV as text, then type it: the UTC
    offset becomes a double (NULL when unknown) and whole numbers ints."""
    raw = spark.read.schema(", ".join(f"`{f.name}` string" for f in schemas.AIRPORT_CODES.fields)) \
        .option("header", "false").csv(path)
    return raw.select(*[
        (F.col(f.name) if f.dataType.simpleString() == "string"
         else F.nullif(F.col(f.name), F.lit(UNKNOWN)).try_cast(f.dataType)).alias(f.name)
        for f in schemas.AIRPORT_CODES.fields])


def normalize_airport_codes(df: DataFrame) -> DataFrame:
    """The marker becomes '' in the code, DST and zone-name columns; the
    offset stays a double.  No row is dropped or deduplicated."""
    cols = []
    for f in schemas.AIRPORT_CODES.fields:
        c = F.col(f.name)
        if f.name in EMPTY_WHEN_UNKNOWN:
            c = F.when(c == UNKNOWN, F.lit("")).otherwise(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)
