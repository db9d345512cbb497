"""From raw documents to a tokenised training mix.

Each stage takes the session, the documents that the stage before kept, and the
folder of tables.  :func:`run` applies them in turn, with each result written
to the shared folder, so that a lost executor never sends the work back to an
earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.llm import byte_bpe, line_runs, mixing, near_duplicates, outliers
from waitline.llm.support import WORD, fresh, stored
from waitline.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents too short, too repetitive or unlike others of their language and source go."""
    return outliers.without_outliers(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Later copies of line runs of 50 words and more go, and so do documents of
    which nothing else is left."""
    removed = fresh(docs, "removed")
    out = line_runs.without_repeated_runs(docs, min_words=50, removed_col=removed)
    out = out.where((F.col(removed) == 0) | F.col("text").rlike(WORD))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return out.drop(removed)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles stays."""
    return near_duplicates.without_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources get half as many words again, by weight; every document stays at
    least once and none comes more than twice."""
    return mixing.mix(docs, total=1.5, least=1.0, most=2.0)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their byte-level BPE tokens.  The vocabulary's folder is
    named by the environment variable TOKENIZER_DIR."""
    bpe = byte_bpe.ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return docs.withColumn(fresh(docs, "token_ids"), bpe.encode(F.col("text")))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("source mix", mix_sources),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
