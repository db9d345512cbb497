"""Remove runs of lines that other documents, or earlier lines, already have.

Every line of every text starts a suffix: itself and the lines after it.  Prefix
doubling sorts the suffixes of the whole corpus by their first 1, 2, 4, ... lines:
a suffix's rank for twice as many lines follows from its own rank and that of
the suffix where its first half ends.  Suffixes that share their first lines with
no other drop out, so the rounds soon work on repeated text only.

Suffixes with a common prefix are neighbours in that order and form an interval.
A repeated run counts from ``min_words`` words.  So for each line only the
shortest block of that many words that starts there, and the one that ends
there, need to be looked up: such blocks cover every longer run completely.  The
first place of an interval keeps its lines; all later ones lose them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waitline.llm.support import fresh, stored


def blocks(texts: list[str | None], min_words: int) -> pd.DataFrame:
    """For each text the ``ids`` of its lines, and its shortest blocks of at
    least ``min_words`` words: the places of their ``first`` and ``last`` ids,
    and the numbers of those lines in the text, ``head`` and ``tail``.

    Lines are compared without outer and repeated white space; lines without
    words are passed over.
    """
    lines, size, number, text_of = [], [], [], []
    for t, text in enumerate(texts):
        for i, line in enumerate((text or "").split("\n")):
            if words := line.split():
                lines.append(" ".join(words))
                size.append(len(words))
                number.append(i)
                text_of.append(t)
    of, number, here = np.array(text_of, np.int64), np.array(number, np.int32), np.arange(len(lines))
    ids = pd.util.hash_array(np.array(lines, dtype=object), categorize=False).view(np.int64)
    total = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
    ends = np.searchsorted(total, total[:-1] + min_words) - 1  # of blocks that start here
    starts = np.searchsorted(total, total[1:] - min_words, side="right") - 1  # of blocks that end here
    first, last = np.concatenate([here, starts]), np.concatenate([ends, here])
    inside = (first >= 0) & (last < len(lines))
    first, last = first[inside], last[inside]
    inside = of[first] == of[last]
    first, last = np.unique(np.column_stack([first[inside], last[inside]]), axis=0).T
    begin = np.searchsorted(of, np.arange(len(texts)))  # of each text's lines
    by_text = lambda values, owner: np.split(values, np.searchsorted(owner, np.arange(1, len(texts))))
    place = lambda at: (at - begin[of[at]]).astype(np.int32)
    return pd.DataFrame({"ids": by_text(ids, of), **{name: by_text(values, of[first]) for name, values in (
        ("first", place(first)), ("last", place(last)), ("head", number[first]), ("tail", number[last]))}})


def ranked(suffixes: DataFrame) -> DataFrame:
    """``doc``, ``at`` and ``rank`` in the order of (a, b), for the suffixes that
    share both with another one."""
    place = F.struct("doc", "at")
    shared = (suffixes.groupBy("a", "b").agg(F.min(place).alias("low"), F.max(place).alias("high"))
              .where("low < high").select("a", "b"))
    # These ids rise from row to row and from partition to partition, as the sorted keys do.
    order = stored(shared.repartitionByRange("a", "b").sortWithinPartitions("a", "b")
                   .withColumn("rank", F.monotonically_increasing_id()))
    return stored(suffixes.join(order, ["a", "b"]).select("doc", "at", "rank"))


def intervals(texts: DataFrame) -> DataFrame:
    """The blocks that may have copies: ``doc_id``, ``text_hash``, ``head``,
    ``tail``, and ``x``, ``y`` and ``length``, which only equal blocks share.

    A block is two parts of 1, 2, 4, ... lines that may overlap; ``x`` and ``y``
    are their ranks.
    """
    found = texts.select("doc_id", "text_hash", "doc", F.inline(F.arrays_zip("first", "last", "head", "tail")))
    found = found.withColumn("length", F.col("last") - F.col("first") + 1)
    longest = found.agg(F.max("length")).first()[0] or 0
    lines = texts.select("doc", F.posexplode("ids").alias("at", "a")).withColumn("b", F.lit(0))
    ranks, width, out = ranked(lines).distinct(), 1, []  # a repeated row has its lines twice
    while True:
        first = ranks.toDF("doc", "first", "x")
        last = ranks.select("doc", (F.col("at") + width - 1).alias("last"), F.col("rank").alias("y"))
        named = found.where(F.col("length").between(width, 2 * width - 1)).join(first, ["doc", "first"])
        named = named.join(last, ["doc", "last"]) if width > 1 else named.withColumn("y", F.col("x"))
        out.append(stored(named.select("doc_id", "text_hash", "head", "tail", "x", "y", "length")))
        if 2 * width > longest or ranks.isEmpty():
            break
        after = ranks.select("doc", (F.col("at") - width).alias("at"), F.col("rank").alias("b"))
        ranks, width = ranked(ranks.withColumnRenamed("rank", "a").join(after, ["doc", "at"])), 2 * width
    for more in out[1:]:
        out[0] = out[0].union(more)
    return out[0]


def repeated_runs(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """The line numbers (from 0) of repeated runs: ``doc_id``, ``text_hash`` and
    ``runs``, an array of ``first`` and ``last`` that don't overlap, for each
    document that has any.

    Documents come in the order of doc_id, NULL first, then of their text's hash;
    rows equal in both count as one document.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.concat([rows[["doc_id", "text_hash", "doc"]], blocks(rows["text"].tolist(), min_words)], axis=1)

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.xxhash64("doc_id", "text").alias("doc"), "text")
    schema = rows.drop("text").schema.add("ids", T.ArrayType(T.LongType()))
    for name in ("first", "last", "head", "tail"):
        schema = schema.add(name, T.ArrayType(T.IntegerType()))
    found = intervals(stored(rows.mapInPandas(find, schema)))
    place, name = F.struct("doc_id", "text_hash", "head"), ["x", "y", "length"]
    # Written first, so that the join may split a run that very many documents have.
    kept = stored(found.groupBy(*name).agg(F.min(place).alias("kept"), F.max(place).alias("other"))
                  .where("kept < other").drop("other"))
    later = found.join(kept, name).where(place > F.col("kept"))
    runs = F.array_sort(F.collect_set(F.struct(F.col("head").alias("first"), F.col("tail").alias("last"))))
    # Sorted by first line, a run that starts within or right after the one before joins it.
    joined = F.aggregate(runs, F.array().cast("array<struct<first:int,last:int>>"), lambda done, x: F.when(
        (F.size(done) > 0) & (x["first"] <= F.element_at(done, -1)["last"] + 1),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["first"].alias("first"),
            F.greatest(F.element_at(done, -1)["last"], x["last"]).alias("last")))))
        .otherwise(F.concat(done, F.array(x))))
    return later.groupBy("doc_id", "text_hash").agg(joined.alias("runs"))


def without_repeated_runs(documents: DataFrame, min_words: int = 50, removed_col: str | None = None) -> DataFrame:
    """``documents`` without the later copies of repeated runs of lines.

    All rows and columns stay; a text can end up empty, and NULL stays NULL.
    ``removed_col`` adds the number of lines removed.
    """
    runs = repeated_runs(documents, min_words).select(F.struct("doc_id", "text_hash", "runs").alias("found"))
    found = fresh(documents, "found")
    joined = documents.join(runs.withColumnRenamed("found", found), documents["doc_id"].eqNullSafe(F.col(found)["doc_id"])
                            & (F.xxhash64(documents["text"]) == F.col(found)["text_hash"]), "left")
    lines = F.split("text", "\n", -1)
    left = F.filter(lines, lambda line, i: ~F.exists(F.col(found)["runs"], lambda r: i.between(r["first"], r["last"])))
    text = F.when(F.col(found).isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    removed = F.aggregate(F.col(found)["runs"], F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return joined.select(*[text.alias(c) if c == "text" else documents[c] for c in documents.columns],
                         *([F.coalesce(removed, F.lit(0)).alias(removed_col)] if removed_col else []))
