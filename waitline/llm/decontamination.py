"""Benchmark passages in documents, by winnowing.

Texts are compared in windows of ten words.  Each window is known by the least
hash among its five-word grams, so two equal windows always share that
fingerprint, and every shared passage of ten words or more is found.  Documents
and benchmark items are joined on fingerprints, and a hit counts once the whole
windows around it agree.  Hits that overlap or touch form one span.

Windows whose fingerprint no item has are dropped in the task that reads the
document, so nearly nothing of clean documents is shuffled.  A passage that many
items share is named once, with the list of its items.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waitline.llm.hashing import bit_table, may_hold, runs
from waitline.llm.support import stored

#: Words in a window, and in the grams whose least hash is its fingerprint.
WINDOW, GRAM = 10, 5
#: Words are runs of digits, letters and everything beyond ASCII; A-Z count as a-z.
WORD_BYTES = bytes(b if chr(b).isdigit() or b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20
                   for b in range(256))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts, and each text's number of words."""
    split = [(t or "").encode("utf-8", "replace").translate(WORD_BYTES).split() for t in texts]
    words = np.array([*chain.from_iterable(split)], dtype=object)
    return pd.util.hash_array(words, categorize=False), np.array([len(s) for s in split], np.int64)


def fingerprints(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` words the least hash of its grams."""
    gram = min(GRAM, size)
    every = runs(words, np.arange(len(words) - gram + 1), gram)
    least = every[starts]
    for i in range(1, size - gram + 1):
        np.minimum(least, every[starts + i], out=least)
    return least


def windows(words: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Where runs of ``size`` words start that lie within one text."""
    text = np.repeat(np.arange(len(counts)), counts)
    last = len(words) - size + 1
    return np.flatnonzero(text[:last] == text[size - 1:]) if last > 0 else np.empty(0, np.int64)


def item_windows(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Rows ``item``, ``size``, ``mark`` (the fingerprint) and ``window`` (a hash
    of all its words).  An item of fewer than ten words is one window."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            words, counts = word_hashes(rows["text"].tolist())
            owner, begin = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
            for size in np.unique(np.minimum(counts[counts > 0], WINDOW)).tolist():
                starts = windows(words, counts, size) if size == WINDOW else begin[counts == size]
                yield pd.DataFrame({"item": rows["item"].to_numpy()[owner[starts]], "size": size,
                                    "mark": fingerprints(words, starts, size).view(np.int64),
                                    "window": runs(words, starts, size).view(np.int64)})

    # Ids travel as strings, since pandas holds whole numbers beside NULL as floats.
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    cuts = rows.mapInPandas(cut, "item string, size int, mark long, window long").distinct()
    return cuts.withColumn("item", F.col("item").cast(benchmark.schema[item_col].dataType))


def marked_windows(documents: DataFrame, marks: np.ndarray, sizes: list[int]) -> DataFrame:
    """Each row's ``n_words`` and ``found``: its windows of the given sizes whose
    fingerprint may be among ``marks`` (a table of bits)."""
    shared = documents.sparkSession.sparkContext.broadcast(marks)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            words, counts = word_hashes(rows["text"].tolist())
            ends, found = np.cumsum(counts), []
            for size in sizes:
                starts = windows(words, counts, size)
                if len(starts):
                    own = fingerprints(words, starts, size)
                    some = may_hold(shared.value, own)
                    starts, own = starts[some], own[some]
                    found.append((starts, np.full(len(starts), size), own, runs(words, starts, size)))
            out = rows[["doc_id", "text_hash"]].assign(n_words=counts)
            at, size, mark, window = (np.concatenate(x) for x in zip(*found)) if found else [np.empty(0, np.uint64)] * 4
            text = np.searchsorted(ends, at, side="right")
            order = np.argsort(text, kind="stable")
            cuts = np.searchsorted(text[order], np.arange(1, len(rows)))
            first = at.astype(np.int64) - (ends - counts)[text] if len(at) else at
            for name, values in (("first", first), ("size", size), ("mark", mark), ("window", window)):
                out[name] = np.split(values[order].astype(np.int64), cuts)
            yield out

    rows = documents.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    schema = rows.drop("text").schema.add("n_words", "long")
    for name in ("first", "size", "mark", "window"):
        schema = schema.add(name, T.ArrayType(T.LongType()))
    return rows.mapInPandas(search, schema).withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def contamination(documents: DataFrame, benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``text_hash``, ``n_words``, ``spans``
    and ``items``.

    ``spans`` are the runs of words (``first`` and ``end``, from 0, end exclusive)
    that lie in windows of ten words which an item has too, or in a copy of a
    whole shorter item.  ``items`` are the ids of those items, sorted.

    NULL texts and texts without words have no words and no spans, and such
    items are found nowhere.  Items without an id mark words but aren't named.
    Rows that repeat an item count once; repeated documents each get their row.
    """
    items = stored(item_windows(benchmark, item_col, text_col))
    sizes = [r[0] for r in items.select("size").distinct().collect()]  # ten at most
    rows = stored(marked_windows(documents, bit_table(items.select("mark").distinct()), sizes))

    # Windows with the same items share one list of them.
    held = stored(items.groupBy("size", "mark", "window").agg(F.array_sort(F.collect_set("item")).alias("items"))
                  .withColumn("list", F.xxhash64("items")))
    lists = held.select("list", "items").distinct()
    hits = (rows.select("doc_id", "text_hash", F.inline(F.arrays_zip("first", "size", "mark", "window")))
            .join(held.drop("items"), ["size", "mark", "window"])
            .groupBy("doc_id", "text_hash")
            .agg(F.array_sort(F.collect_set(F.struct("first", (F.col("first") + F.col("size")).alias("end")))).alias("hits"),
                 F.array_sort(F.collect_set("list")).alias("lists")))
    # In the order of their first word, a hit joins the span that it overlaps or touches.
    spans = F.aggregate("hits", F.array().cast("array<struct<first:bigint,end:bigint>>"), lambda done, x: F.when(
        (F.size(done) > 0) & (x["first"] <= F.element_at(done, -1)["end"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["first"].alias("first"), F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(x))))
    hits = stored(hits.select("doc_id", "text_hash", spans.alias("spans"), "lists"))
    # Documents with the same lists share their union.
    named = (hits.select("lists").distinct().select("lists", F.explode("lists").alias("list")).join(lists, "list")
             .groupBy("lists").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    hits = hits.join(named, "lists").select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "spans", "items")
    nothing = lambda name: F.coalesce(name, F.array().cast(hits.schema[name].dataType)).alias(name)
    return (rows.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
            .select("doc_id", "text_hash", "n_words", nothing("spans"), nothing("items")))
