"""Mix sources to target weights.

Every source's documents fall into blocks by a hash, which stands for a random
order.  A source gives the mix whole passes over its blocks and then a part of
one more pass, so that the words taken meet its target.  Its blocks are shared
out over the output shards by a splitting tree: each node draws, without
replacement, how many blocks of each source its left half gets, so every shard
is a random sample of the mix, and together they use each block exactly.

Only a row for each source (and shard) passes through the driver.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waitline.llm.support import fresh, stored, word_count


#: Words that are shuffled together.
SLICE = 20_000_000


def targets(sizes: list[int], weights: list[float], total: float, least: float, most: float) -> list[float]:
    """Shares of ``total`` in proportion to the weights, each between ``least``
    and ``most`` times its source's size; what a bound takes or leaves is
    shared again by weight."""
    size, weight = np.array(sizes, float), np.array(weights, float)
    low, high = least * size, most * size
    given = lambda level: np.clip(level * weight, low, high)
    if not len(size) or total >= high.sum():
        return high.tolist()
    # ``given(level).sum()`` is linear between the levels at which a bound is met.
    steps = np.unique(np.concatenate([[0.0], low / weight, high / weight]))
    at = int(np.searchsorted([given(s).sum() for s in steps], total))
    if at == 0:
        return low.tolist()
    before, after = steps[at - 1], steps[at]
    a, b = given(before).sum(), given(after).sum()
    return given(before + (after - before) * (total - a) / (b - a)).tolist()


def split(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (row) for each shard (column), which add up to the
    quotas; shards differ by one block at most."""
    if shards == 1:
        return quotas[:, None]
    left = shards // 2
    total = int(quotas.sum())
    # The left half holds as many blocks as its shards do when dealt one by one.
    n = (total // shards) * left + min(total % shards, left)
    part = np.zeros_like(quotas)
    rest, room = total, n
    for i, quota in enumerate(quotas.tolist()):  # one source after the other: a multivariate draw
        rest -= quota
        part[i] = rng.hypergeometric(quota, rest, room) if room and quota else 0
        room -= int(part[i])
    return np.hstack([split(part, left, rng), split(quotas - part, shards - left, rng)])


PLAN = T.StructType([
    T.StructField("m_source", T.StringType()), T.StructField("m_size", T.LongType()),
    T.StructField("m_target", T.DoubleType()), T.StructField("m_passes", T.IntegerType()),
    T.StructField("m_rest", T.DoubleType()), T.StructField("m_blocks", T.LongType()),
    T.StructField("m_usual", T.LongType())])


def ticket(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def mix_plan(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5,
             least: float = 0.0, most: float = 2.0, shards: int = 64, seed: int = 17) -> DataFrame:
    """One row for each source: its size in words, its target, and which blocks
    the mix takes how often.

    Sources in code point order, NULL last, take the ``weights`` in turn.  The
    mix has ``total`` times all words; each source gives between ``least`` and
    ``most`` times its own.
    """
    spark = documents.sparkSession
    docs = stored(documents.select(F.col("source").alias("s"), word_count(F.col("text")).alias("size"),
                                   ticket(seed).alias("ticket")))
    usual = F.percentile_approx(F.when(F.col("size") > 0, F.col("size")), 0.5)
    known = sorted(docs.groupBy("s").agg(F.sum("size"), F.count("*"), usual).collect(),
                   key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [int(r[1]) for r in known]
    aims = targets(sizes, [w for w, _ in zip(cycle(weights), known)], total * sum(sizes), least, most)
    rows = []
    for (source, size, n, middle), aim in zip(known, aims):
        passes = int(aim / size + 1e-9) if size else round(least)  # without words, only the bound counts
        # The square root keeps both the blocks of a source and the rows of a
        # block few, at any size.
        rows.append((source, int(size), float(aim), passes, max(0.0, aim - passes * size),
                     max(1, round(n ** 0.5)), middle))
    plan = spark.createDataFrame(rows, PLAN)

    # The blocks among which the last, partial pass ends, and what it takes of them.
    placed = docs.join(F.broadcast(plan), F.col("s").eqNullSafe(F.col("m_source"))).withColumn(
        "block", F.pmod("ticket", "m_blocks")).where(F.col("m_rest") > 0)
    ends = (placed.groupBy("m_source", "m_rest", "block")
            .agg(F.sum("size").alias("size"), F.max("size").alias("longest"),
                 F.sum(F.when(F.col("size") <= F.col("m_usual"), F.col("size")).otherwise(0)).alias("plain"))
            .groupBy("m_source").applyInPandas(
                stretch, "e_source string, m_first long, m_edge long, until long, rest double"))
    last = (placed.join(F.broadcast(ends), F.col("m_source").eqNullSafe(F.col("e_source"))
                        & F.col("block").between(F.col("m_first"), F.col("until")))
            .where((F.col("size") > 0) | (F.col("block") <= F.col("m_edge")))
            .groupBy("m_source").applyInPandas(
                fill, "m_source string, m_first long, m_edge long, m_last array<array<long>>"))
    ends = {r["m_source"]: (r["m_first"], r["m_edge"], r["m_last"]) for r in last.collect()}

    taken = [row[3] * row[5] + (ends[row[0]][1] + 1 if row[0] in ends else 0) for row in rows]
    rng = np.random.default_rng(seed)
    out = []
    for row, dealt in zip(rows, split(np.array(taken, dtype=np.int64), shards, rng)):
        order = rng.permutation(shards)  # else the part of a block that ends a source always meets the last shard
        out.append((*row, *ends.get(row[0], (0, 0, [])), order.tolist(), dealt[order].cumsum().tolist()))
    return spark.createDataFrame(out, T.StructType([
        *PLAN.fields, T.StructField("m_first", T.LongType()), T.StructField("m_edge", T.LongType()),
        T.StructField("m_last", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("m_shards", T.ArrayType(T.IntegerType())), T.StructField("m_bounds", T.ArrayType(T.LongType()))]))


def stretch(blocks: pd.DataFrame) -> pd.DataFrame:
    """The blocks from which to fill up a source's last pass: the one in which it
    ends, and as many of the next ones (at the end, of those before) as it takes
    until documents of usual length have the words of the longest one.  Then they
    make up for any long document, whether it fits or not."""
    blocks = blocks.sort_values("block")
    size, plain, longest, number = (blocks[c].to_numpy() for c in ("size", "plain", "longest", "block"))
    rest, ends = float(blocks["m_rest"].iloc[0]), size.cumsum()
    edge = first = until = min(int(np.searchsorted(ends, rest, side="right")), len(ends) - 1)
    have, need = plain[edge], longest[edge]
    while have < need and (first > 0 or until < len(ends) - 1):
        if until < len(ends) - 1:
            until = new = until + 1
        else:
            first = new = first - 1
        have, need = have + plain[new], max(need, longest[new])
    return pd.DataFrame({"e_source": blocks["m_source"].iloc[:1].to_numpy(), "m_first": [number[first]], "m_edge": [number[edge]],
                         "until": [number[until]], "rest": [rest - float(ends[first] - size[first])]})


def fill(docs: pd.DataFrame) -> pd.DataFrame:
    """Which rows of a source's last blocks to take, so that their words come
    nearest to what is left of its target: the largest that fit, in turn, and
    one more if that overshoots by less than would be missing.  ``m_last`` has
    a list for each block from ``m_first`` on."""
    rest, first = float(docs["rest"].iloc[0]), int(docs["m_first"].iloc[0])
    docs = docs.sort_values(["size", "ticket"], ascending=[False, True])
    taken, left = [[] for _ in range(int(docs["until"].iloc[0]) - first + 1)], None
    for size, own, block in zip(docs["size"], docs["ticket"], docs["block"]):
        if size <= rest:
            taken[block - first].append(own)
            rest -= size
        else:
            left = size, own, block
    if left and left[0] < 2 * rest:
        taken[left[2] - first].append(left[1])
    return pd.DataFrame({"m_source": docs["m_source"].iloc[:1].to_numpy(), "m_first": [first],
                         "m_edge": docs["m_edge"].iloc[:1].to_numpy(), "m_last": [taken]})


def with_copies(documents: DataFrame, plan: DataFrame, name: str, seed: int = 17) -> DataFrame:
    """``documents`` with a column ``name``: the source's ``size`` and ``target``,
    and ``shards``, the shard of each copy that the mix takes.  No text moves:
    each row is decided by its hash and its source's row of the plan."""
    plan = plan.select(F.struct(*plan.columns).alias(name))
    p = F.col(name)
    joined = documents.join(F.broadcast(plan), F.col("source").eqNullSafe(p["m_source"]))
    own = ticket(seed)
    block = F.pmod(own, p["m_blocks"])
    more = (block < p["m_first"]) | F.array_contains(F.get(p["m_last"], (block - p["m_first"]).cast("int")), own)
    copies = p["m_passes"] + F.when(more, 1).otherwise(0)
    # What the last pass takes from blocks after its end stands for the rest of its last block.
    place = lambda i: i * p["m_blocks"] + F.when(i < p["m_passes"], block).otherwise(F.least(block, p["m_edge"]))
    shard = lambda i: F.get(p["m_shards"], F.size(F.filter(p["m_bounds"], lambda end: end <= place(i))))
    shards = F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), shard)).otherwise(
        F.array().cast("array<int>"))
    return joined.withColumn(name, F.struct(p["m_size"].alias("size"), p["m_target"].alias("target"),
                                            shards.alias("shards")))


def mix(documents: DataFrame, shard_col: str | None = None, seed: int = 17, **how) -> DataFrame:
    """The mixed documents, a row for each copy, in random order within a shard.

    A document that the mix takes twice is there twice; one that it doesn't
    take is not.  All columns stay, and ``shard_col`` adds the output shard.
    Texts that are NULL or empty have no words and follow their block.  Empty
    tables give empty ones.  For ``how`` see :func:`mix_plan`.
    """
    name = fresh(documents, "mixed")
    plan = mix_plan(documents, seed=seed, **how)
    copies = with_copies(documents, plan, name, seed)
    shard = fresh(copies, shard_col or "shard")
    order = fresh(copies, "turn")
    rows = (copies.select(*documents.columns, F.posexplode(F.col(name)["shards"]).alias(order, shard))
            .withColumn(order, F.xxhash64(F.lit(seed), order, "doc_id", "text")))
    # Large shards are shuffled in slices, so that a task's part has a fixed size.
    words, shards = plan.agg(F.coalesce(F.sum("m_target"), F.lit(0.0)), F.coalesce(F.max(F.size("m_shards")), F.lit(1))).first()
    slices = int(words / shards / SLICE) + 1
    rows = rows.repartition(shard, F.pmod(order, F.lit(slices))).sortWithinPartitions(shard, order)
    return rows.select(*documents.columns, *([F.col(shard).alias(shard_col)] if shard_col else []))
