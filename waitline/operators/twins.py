"""Wait series that are stored under two names.

A name is the set of its points, pairs of time and standard wait.  Two names are
twins if they share most of the points that either has.  Comparing all pairs of
names would read every series once for each other name, so names meet only where
their sketches agree: points fall into 512 bins by hash, each bin keeps its least
hash, and the bins make up 128 keys of four.  Names with four fifths of their points
in common agree on a key with a chance of 0.41 each, and so on no key at all once
in 10**29 cases.  Pairs that meet are then counted exactly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.operators.joins import small_side
from waitline.session import new_work_dir
from waitline.sources import sinks

BINS, PER_KEY = 512, 4


def series_points(readings: DataFrame) -> DataFrame:
    """The distinct points of each name: ``name`` (airport and checkpoint as
    stored), ``time`` and ``wait_time``."""
    return (readings.where("checkpoint IS NOT NULL AND wait_time IS NOT NULL")
            .select(F.struct("airport", "checkpoint").alias("name"), "time", "wait_time").distinct())


def likely_pairs(points: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of names (a < b) that agree on a key of their sketches and have about as
    many points: those of the smaller are at least ``percent`` percent of the larger's.
    ``points`` is the number that both have together."""
    place = F.pmod(F.xxhash64("time", "wait_time"), F.lit(BINS)).cast("int")
    bins = points.groupBy("name", place.alias("bin")).agg(
        F.min(F.xxhash64(F.lit(1), "time", "wait_time")).alias("least"), F.count(F.lit(1)).alias("n"))
    bins = bins.withColumn("n", F.sum("n").over(Window.partitionBy("name")))
    keys = bins.groupBy("name", "n", F.floor(F.col("bin") / PER_KEY).alias("place")).agg(
        F.xxhash64(F.array_sort(F.collect_list(F.struct("bin", "least")))).alias("key"))
    a, b = (keys.select("place", "key", F.col("name").alias(x), F.col("n").alias(f"n_{x}")) for x in "ab")
    return (a.join(b, ["place", "key"])
            .where((F.col("a") < F.col("b")) & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
            .select("a", "b", (F.col("n_a") + F.col("n_b")).alias("points")).distinct())


def twin_series(points: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of names that share at least ``percent`` percent of the points that
    either has, with the number of shared points and their share.

    ``points`` is read once to find likely pairs, which are stored under a number
    each, and once to count what they share.  So it should be a stored table of
    :func:`series_points`.
    """
    spark = points.sparkSession
    path = os.path.join(new_work_dir(spark, "twins"), "pairs.parquet")
    sinks.replace_table(likely_pairs(points, percent).withColumn("pair", F.monotonically_increasing_id()), path)
    pairs = spark.read.parquet(path)
    # Of a pair's points, those that both names have come twice.  One without a time equals no other.
    names = small_side(pairs.select("pair", F.explode(F.array("a", "b")).alias("name")))
    each = points.where("time IS NOT NULL").join(names, "name").select("pair", "time", "wait_time")
    shared = (each.repartition("pair", "time", "wait_time").groupBy("pair", "time", "wait_time").count()
              .where("count = 2").groupBy("pair").agg(F.count(F.lit(1)).alias("shared")))
    union = F.col("points") - F.col("shared")
    return shared.join(pairs, "pair").where(100 * F.col("shared") >= percent * union).select(
        F.col("a.airport").alias("airport_a"), F.col("a.checkpoint").alias("checkpoint_a"),
        F.col("b.airport").alias("airport_b"), F.col("b.checkpoint").alias("checkpoint_b"),
        "shared", (F.col("shared") / union).alias("similarity"))
