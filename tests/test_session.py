"""Session settings, on pages made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from waitline.session import configure


def test_scan_tasks_and_python_batches_stay_small(spark, work_dir):
    configure(spark)
    page = F.concat(F.lit("<p>"), F.repeat(F.lit("made up "), 1000))
    pages = spark.range(4000, numPartitions=40).select("id", page.alias("body"))
    pages.write.parquet(f"{work_dir}/pages")
    stored = spark.read.parquet(f"{work_dir}/pages")
    assert stored.rdd.getNumPartitions() >= 20  # at most two files each

    @F.pandas_udf("long")
    def of_pages(bodies):
        return bodies.str.len() * 0 + len(bodies)
    assert stored.coalesce(1).agg(F.max(of_pages("body"))).first()[0] <= 1100


def test_tasks_after_a_shuffle_get_few_megabytes(spark):
    configure(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        rows = spark.range(0, 8_000_000, 1, 8).selectExpr("xxhash64(id) AS k", "xxhash64(id, 1) AS v")
        grouped = rows.groupBy("k").agg(F.max("v").alias("v"))
        tasks = grouped.groupBy(F.spark_partition_id()).agg(F.count("k").alias("rows"), F.max("v")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert max(r["rows"] for r in tasks) <= 600_000
