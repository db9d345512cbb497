"""Documents whose text statistics stand apart from others of their kind.

Each text becomes a vector of a few statistics.  For each language and source,
the half of the vectors with the smallest covariance determinant gives a
centre and a spread that outliers can't pull at.  A text whose Mahalanobis
distance from that centre is improbable is rejected.  Everything is DataFrame
code, on one row of numbers for each document once the texts are read.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline.llm.support import SPACE, let, stored

#: The vector: a name, its value from the counts, and the least spread it is
#: granted, so that a statistic that hardly varies doesn't reject trifles.
VECTOR = {
    "word_length": (lambda s: F.ln(F.greatest(s["word_chars"], F.lit(1)) / F.greatest(s["n_words"], F.lit(1))), 0.08),
    "symbols": (lambda s: F.sqrt(s["n_symbols"] / F.greatest(s["n_words"], F.lit(1))), 0.08),
    "dup_lines": (lambda s: F.sqrt(s["n_dup_lines"] / F.greatest(s["n_words"], F.lit(1))), 0.08),
    "repeats": (lambda s: s["n_repeat_words"] / F.greatest(s["n_words"], F.lit(1)), 0.10),
}
#: Median and 0.9999 quantile of the chi-square distribution with 4 degrees of freedom.
MEDIAN, CUTOFF = 3.357, 23.51


def statistics(text: Column) -> Column:
    """Counts of a whole text, as a struct; NULL counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line) and ``n_repeat_words`` (words in three-word windows that the text has
    twice or more).
    """
    text = F.coalesce(text, F.lit(""))

    def repeated(hashes: Column) -> Column:
        # Equal windows stand side by side once sorted.
        places = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(places, lambda p: F.filter(p, lambda x, j: x["h"].eqNullSafe(F.get(p, j - 1)["h"])
                                               | x["h"].eqNullSafe(F.get(p, j + 1)["h"])))
        words = F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.size(F.array_distinct(words))).otherwise(0)

    def of_words(words: Column) -> Column:
        windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
                              lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        let(windows, repeated).cast("long").alias("n_repeat_words"))

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = let(F.array_remove(F.split(text, SPACE, -1), ""), of_words)
    return F.struct(counted.alias("w"), F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))


def estimates(vectors: DataFrame, steps: int = 4) -> DataFrame:
    """Centre and spread for each ``cell`` of the vectors ``x``: ``mean``,
    ``root`` (the Cholesky factor of the covariance, row by row) and ``scale``.

    Starts from medians and absolute deviations.  Each step refits to the half
    of the vectors that is nearest to the estimate before, which can only
    lower the determinant.  What is computed for each cell is written before it
    is joined: then Spark knows its size, and broadcasts it or splits a large cell.
    """
    d = len(VECTOR)
    middle = stored(vectors.groupBy("cell").agg(
        *[F.percentile_approx(F.col("x")[i], 0.5, 2000).alias(f"m{i}") for i in range(d)]))
    spread = vectors.join(middle, "cell").groupBy("cell", *[f"m{i}" for i in range(d)]).agg(
        *[F.percentile_approx(F.abs(F.col("x")[i] - F.col(f"m{i}")), 0.5, 2000).alias(f"s{i}") for i in range(d)])
    floors = [floor ** 2 for _, floor in VECTOR.values()]
    fitted = spread.select("cell", F.array(*[f"m{i}" for i in range(d)]).alias("mean"), factor(
        {(i, j): (F.col(f"s{i}") * 1.4826) ** 2 + floors[i] if i == j else F.lit(0.0)
         for i, j in combinations_with_replacement(range(d), 2)}).alias("root"))
    fitted = stored(fitted)
    for step in range(steps + 1):
        near = vectors.join(fitted, "cell").select("cell", "x", distance(F.col("x"), F.col("mean"), F.col("root")).alias("d2"))
        half = stored(near.groupBy("cell").agg(F.percentile_approx("d2", 0.5, 2000).alias("half")))
        if step == steps:  # what the nearer half lacks in spread, the median distance shows
            return fitted.join(half, "cell").withColumn(
                "scale", F.least(F.lit(1.0), MEDIAN / F.greatest("half", F.lit(1e-9)))).drop("half")
        pairs = list(combinations_with_replacement(range(d), 2))
        sums = near.join(half, "cell").where("d2 <= half").groupBy("cell").agg(
            *[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(d)],
            *[F.covar_pop(F.col("x")[i], F.col("x")[j]).alias(f"c{i}{j}") for i, j in pairs])
        fitted = stored(sums.select("cell", F.array(*[f"m{i}" for i in range(d)]).alias("mean"), factor(
            {(i, j): F.col(f"c{i}{j}") + (floors[i] if i == j else 0) for i, j in pairs}).alias("root")))


def factor(cov: dict[tuple[int, int], Column]) -> Column:
    """The Cholesky factor of a covariance matrix, its lower rows in one array."""
    place = lambda i, j: i * (i + 1) // 2 + j

    def entry(i: int, j: int) -> Callable[[Column], Column]:
        def grown(r: Column) -> Column:
            rest = cov[j, i]
            for k in range(j):
                rest = rest - r[place(i, k)] * r[place(j, k)]
            value = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / r[place(j, j)]
            return F.concat(r, F.array(value))
        return grown

    # Grows one entry at a time, as later entries need the ones before.
    out = F.array().cast("array<double>")
    for i in range(len(VECTOR)):
        for j in range(i + 1):
            out = let(out, entry(i, j))
    return out


def distance(x: Column, mean: Column, root: Column) -> Column:
    """The squared Mahalanobis distance, by forward substitution."""

    def entry(i: int) -> Callable[[Column], Column]:
        def grown(done: Column) -> Column:
            rest = x[i] - mean[i]
            for k in range(i):
                rest = rest - root[i * (i + 1) // 2 + k] * done[k]
            return F.concat(done, F.array(rest / root[i * (i + 1) // 2 + i]))
        return grown

    z = F.array().cast("array<double>")
    for i in range(len(VECTOR)):
        z = let(z, entry(i))
    return F.aggregate(z, F.lit(0.0), lambda total, v: total + v * v)


def judged(documents: DataFrame, min_words: int = 50, max_repeats: int = 50, least_cell: int = 100) -> DataFrame:
    """Per row: ``doc_id``, ``text_hash``, the counts, ``distance``,
    ``base_failed`` and ``kept``.

    A text fails at once with fewer than ``min_words`` words, so NULL and empty
    texts do, or with over ``max_repeats`` percent of its words in repeated
    windows.  The others are measured against their language and source.  Where
    those have fewer than ``least_cell`` such texts, small sources of the
    language count together, and then small languages.  NULL is a language or
    source of its own.
    """
    s = F.col("s")
    counts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("lang").alias("of_lang"),
                              F.col("source").alias("of_source"), statistics(F.col("text")).alias("s"))
    counts = counts.select("doc_id", "text_hash", "of_lang", "of_source", s["w"]["n_words"].alias("n_words"),
                           s["w"]["word_chars"].alias("word_chars"), s["n_symbols"].alias("n_symbols"),
                           s["n_dup_lines"].alias("n_dup_lines"), s["w"]["n_repeat_words"].alias("n_repeat_words"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeats * F.col("n_words"))
    rows = stored(counts.withColumn("base_failed", failed))
    named = {n: F.col(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    cells = rows.where(~F.col("base_failed")).groupBy("of_lang", "of_source").count()
    large = F.col("count") >= least_cell
    # The few languages and sources, each with the cell that it belongs to.
    small = cells.where(~large).groupBy("of_lang").agg(F.sum("count").alias("of_small")).select(
        F.col("of_lang").alias("small_lang"), "of_small")
    cells = stored(cells.join(small, F.col("of_lang").eqNullSafe(F.col("small_lang")), "left").select(
        F.col("of_lang").alias("c_lang"), F.col("of_source").alias("c_source"),
        F.when(large, F.to_json(F.struct("of_lang", "of_source")))
        .when(F.col("of_small") >= least_cell, F.to_json(F.struct("of_lang"))).otherwise("{}").alias("cell")))
    rows = rows.join(cells, F.col("of_lang").eqNullSafe(F.col("c_lang")) & F.col("of_source").eqNullSafe(F.col("c_source")),
                     "left").withColumn("x", F.array(*[value(named) for value, _ in VECTOR.values()]))
    fitted = stored(estimates(stored(rows.where(~F.col("base_failed")).select("cell", "x"))))
    near = F.when(~F.col("base_failed"), distance(F.col("x"), F.col("mean"), F.col("root")) * F.col("scale"))
    return (rows.join(fitted, "cell", "left").withColumn("distance", near)
            .select("doc_id", "text_hash", *named, "distance", "base_failed",
                    (~F.col("base_failed") & (F.col("distance") <= CUTOFF)).alias("kept")))


def without_outliers(documents: DataFrame, **how) -> DataFrame:
    """``documents`` without the rejected ones; all columns stay."""
    gone = judged(documents, **how).where(~F.col("kept")).select(
        F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).distinct()
    return documents.join(gone, documents["doc_id"].eqNullSafe(gone["gone_id"])
                          & (F.xxhash64(documents["text"]) == gone["gone_hash"]), "left_anti")
