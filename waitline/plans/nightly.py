"""Nightly build of the profile and the lookups served from it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from waitline import schemas
from waitline.operators import serving, summary
from waitline.session import configure, new_work_dir
from waitline.sources import sinks, tables


def build_summary(spark: SparkSession, root: str, days: int = 365,
                  publish_to: str | None = None) -> DataFrame:
    """Build the gated weekday x 15-minute profile from ``root`` and publish it
    at ``publish_to`` (a new folder by default); returns the published table.
    It is complete in the work folder before a published copy is replaced."""
    configure(spark)
    out = summary.build_summary(tables.readings(spark, root), tables.hours(spark, root), days,
                                anchor=tables.max_date(spark, root))
    built = os.path.join(new_work_dir(spark, "summary"), "summary.parquet")
    sinks.publish_summary(out, built)
    profile = spark.read.schema(schemas.SUMMARY).parquet(built)
    if publish_to is None:
        return profile
    sinks.publish_summary(profile, publish_to)
    return spark.read.schema(schemas.SUMMARY).parquet(publish_to)


def _profile(spark: SparkSession, root: str, published: str | None) -> DataFrame:
    """The profile published at ``published``, or one built from ``root`` now."""
    configure(spark)
    if published is None:
        return build_summary(spark, root)
    return spark.read.schema(schemas.SUMMARY).parquet(published)


def checkpoint_catalog(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    return serving.checkpoint_catalog(_profile(spark, root, published))


def peak_bucket(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    return serving.peak_bucket(_profile(spark, root, published))


def lookup_window(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    return serving.lookup_window(_profile(spark, root, published),
                                 tables.read_table(spark, root, "requests"))


def lane_status(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    return serving.lane_status(_profile(spark, root, published),
                               tables.read_table(spark, root, "requests"))


def rank_buckets(spark: SparkSession, root: str, **kw) -> DataFrame:
    configure(spark)
    return serving.rank_buckets(tables.readings(spark, root), **kw)


def slot_profile(spark: SparkSession, root: str, **kw) -> DataFrame:
    configure(spark)
    return serving.slot_profile(tables.readings(spark, root), **kw)
