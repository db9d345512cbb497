"""The text jobs and the pipeline's stages on a folder of small tables made up here."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from waitline.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CLASHING = ("mixed", "removed_lines", "found", "shard", "size", "hits", "spans")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with odd rows and with columns named like the jobs' own."""
    rng = random.Random(11)
    text = lambda n: " ".join(f"w{rng.randrange(4000)}" + rng.choice(["", "", ",", "\n"]) for _ in range(n))
    rows = [(i, text(rng.randrange(60, 200)), rng.choice(["en", "de"]), rng.choice(["a", "b", None])) for i in range(300)]
    rows += [(400 + i, rows[i][1], "en", "a") for i in range(20)]
    # Addresses and numbers made up for the test; the card number is a published sample.
    rows += [(500, "x@y.example, 10.1.2.3, 4111 1111 1111 1111, +1 (743) 555-3824, 300.1.1.1", "en", "b"),
             (501, None, None, "a"), (502, "", "en", None), (503, "one two three " * 40, "de", "b")]
    root = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text"))
    docs.select("*", *[F.lit("x").alias(c) for c in CLASHING]).write.parquet(os.path.join(root, "documents.parquet"))
    spark.createDataFrame([(i, rows[i][1]) for i in range(3)], "item_id long, text string").write.parquet(
        os.path.join(root, "benchmark.parquet"))
    spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int").write.parquet(os.path.join(root, "labels.parquet"))
    return root, {r[0]: r[1:] for r in rows}


def test_every_job_takes_columns_with_clashing_names(spark, folder):
    root, rows = folder
    for job in (jobs.repeated_lines, jobs.text_quality, jobs.license_findings, jobs.quality_outliers, jobs.personal_data,
                jobs.near_duplicates, jobs.source_mix, jobs.document_shards, jobs.token_digests, jobs.contaminated_documents):
        assert {r["doc_id"] for r in job(spark, root).select("doc_id").collect()} == set(rows), job.__name__


def test_counts_of_text_statistics(spark, folder):
    root, rows = folder
    for r in jobs.quality_outliers(spark, root).collect():
        text = rows[r["doc_id"]][0] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {at + i for at, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for i in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert tuple(r[1:6]) == want
        assert r["base_failed"] == (len(words) < 50 or 100 * len(inside) > 50 * len(words)) and not (r["base_failed"] and r["kept"])


def test_spans_of_personal_data(spark, folder):
    root, rows = folder
    got = {r["doc_id"]: r for r in jobs.personal_data(spark, root).collect()}
    text = rows[500][0]
    at = lambda kind, part: f"{kind}:{text.index(part)}:{text.index(part) + len(part)}"
    spans = ",".join([at("email", "x@y.example"), at("ip", "10.1.2.3"), at("card", "4111 1111 1111 1111"),
                      at("phone", "+1 (743) 555-3824")])
    assert got[500]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
    assert (got[500]["n_email"], got[500]["n_ip"], got[500]["n_card"], got[500]["n_phone"]) == (1, 1, 1, 1)
    assert got[501]["base_sha256"] == got[502]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_mix_and_shards_meet_their_bounds(spark, folder):
    root, rows = folder
    mix = jobs.source_mix(spark, root).collect()
    for source in ("a", "b", None):
        own = [r for r in mix if r["source"] == source]
        size = sum(r["size"] for r in own)
        assert size == own[0]["source_size"] and own[0]["target"] <= 2 * size + 1e-6
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=60)
    assert all(r["size"] == len(WORD.findall(rows[r["doc_id"]][0] or "")) and r["taken"] <= 2 * r["size"] for r in mix)
    packed = jobs.document_shards(spark, root).collect()
    assert all(r["size"] == len((rows[r["doc_id"]][0] or "").encode()) + 16 for r in packed)
    assert {r["shard"] for r in packed} == set(range(40)) and len({(r["shard"], r["slot"]) for r in packed}) == len(packed)


def test_passages_of_the_benchmark_are_counted(spark, folder):
    root, rows = folder
    got = {r["doc_id"]: r for r in jobs.contaminated_documents(spark, root).collect()}
    for i in (0, 1, 2):
        assert got[i]["n_hit"] == got[i]["n_words"] > 0 and got[i]["items_sha256"] == hashlib.sha256(str(i).encode()).hexdigest()
        assert got[400 + i]["contaminated"]
    assert not got[3]["contaminated"] and got[3]["items_sha256"] == hashlib.sha256(b"").hexdigest()


def test_pipeline_stages_do_their_part(spark, folder):
    root, rows = folder
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.stored(stage(spark, docs, root))
        kept[name] = [r["doc_id"] for r in out.select("doc_id").collect()]
        assert out.columns[:len(docs.columns)] == docs.columns
        docs = out
    ids = set(range(300)) | set(range(400, 420))
    quality, lines, near, mix, tokens = kept.values()
    assert set(quality) <= ids and len(quality) > 300
    # A later copy has nothing left once its repeated lines are gone.
    assert set(lines) <= set(quality) and not set(lines) & {i + 400 for i in range(20) if i in quality}
    assert set(near) <= set(lines) and set(mix) == set(near) and max(Counter(mix).values()) <= 2 and sorted(tokens) == sorted(mix)
    assert docs.where(F.size("token_ids") == 0).count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.read.parquet(os.path.join(root, "documents.parquet")).limit(0), root).count() == 0
