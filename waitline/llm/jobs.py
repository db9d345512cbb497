"""The text operators bound to a folder of Parquet tables.

Each job takes the session and the folder, reads whole tables, and returns its
full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.llm import (byte_bpe, collocations, compression_quality, decontamination, licenses, line_runs, mixing,
                          near_duplicates as near, neighbours, outliers, packing, personal_data as personal)
from waitline.llm.support import fresh, word_count
from waitline.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one, to spot near-equal records."""
    return neighbours.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5).select(
        "query_id", "rank", "vec_id", "score")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the later copies of line runs of 50 words and more."""
    docs = table(spark, root, "documents")
    removed = fresh(docs, "removed_lines")
    return line_runs.without_repeated_runs(docs, min_words=50, removed_col=removed).select(
        "doc_id", F.col(removed).alias("removed_lines"), "text")


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each text is good, learnt from four fifths of the labels; the
    held-out fifth serves to measure the accuracy."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = compression_quality.fit(docs, table(spark, root, "labels"), ~held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def license_findings(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document states, and the licence sentences in it."""
    found = table(spark, root, "documents").select("doc_id", licenses.sentences(F.col("text")).alias("sentences"))
    return found.withColumn("found", licenses.licences(F.col("sentences"))).select(
        "doc_id", "found.licences", "sentences", "found.unexplained")


def quality_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document, and whether they fit its language and source."""
    return outliers.judged(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data, so that it can be masked."""
    spans = table(spark, root, "documents").select("doc_id", personal.personal_data(F.col("text")).alias("spans"))
    base = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    first = F.filter("spans", lambda x: x["kind"].isin(*base))
    return spans.select("doc_id", *[count(kind) for kind in base],
                        F.sha2(personal.listed(first).cast("binary"), 256).alias("base_sha256"),
                        personal.listed(F.col("spans")).alias("spans"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    found = near.near_duplicates(table(spark, root, "documents"), width=4, percent=80)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources to set weights takes from each document."""
    docs = table(spark, root, "documents")
    mixed = fresh(docs, "mixed")
    size, shards = word_count(F.col("text")), F.col(mixed)["shards"]
    return mixing.with_copies(docs, mixing.mix_plan(docs), mixed).select(
        "doc_id", size.alias("size"), F.col(mixed)["size"].alias("source_size"), F.col(mixed)["target"].alias("target"),
        (size * F.size(shards)).alias("taken"), "source", shards.alias("shards"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal size, equal texts together."""
    packed = packing.pack(table(spark, root, "documents"), shards=40)
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every text's byte-level BPE tokens, counted and hashed, and the hash of
    the bytes that they decode to, to prove that nothing is lost.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; the environment variable
    TOKENIZER_DIR names it by default.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    bpe = byte_bpe.ByteBpe(spark, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    docs = table(spark, root, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in benchmark items too, so that models
    aren't tested on what they were trained on."""
    found = decontamination.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["first"])
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items.cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def firm_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 firmest phrases of two to four words in each language."""
    return collocations.collocations(table(spark, root, "documents"))
