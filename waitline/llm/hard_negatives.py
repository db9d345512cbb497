"""Hard negatives for contrastive training, found in packed R-trees.

For an anchor, its nearest rows of the same label are positives.  A hard negative
of such a pair has another label and is nearly as close to the anchor, but not
closer than the positive.

Candidates are dealt into blocks, and each block is packed into an R-tree by
sort-tile-recursive: sorted by label, cut into slabs, each slab sorted by the next
coordinate and cut again.  A node's box holds the least and the greatest value of
each coordinate, which gives an interval for the inner product with any anchor.
The search opens the most promising box first.  It leaves out boxes that can't
reach the wanted scores, and stops once no box can match the last of the best.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitline.llm.support import stored

#: Anchors and candidates that meet in one task, rows in a leaf, and boxes in a node.
ANCHOR_BLOCK, ROW_BLOCK, LEAF, FANOUT = 1024, 32768, 128, 16
#: Floats hold whole numbers exactly up to here; larger products use whole numbers of any size.
EXACT = 2.0**53


def tiles(points: np.ndarray, rows: np.ndarray, axes: list[int]) -> Iterator[np.ndarray]:
    """``rows`` in tiles of at most LEAF: cut into slabs by the first axis, then
    each slab by the next ones."""
    leaves = math.ceil(len(rows) / LEAF)
    if leaves <= 1:
        yield rows
        return
    slabs = max(2, math.ceil(leaves ** (1 / len(axes)))) if len(axes) > 1 else leaves
    rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
    size = math.ceil(leaves / slabs) * LEAF
    for at in range(0, len(rows), size):
        yield from tiles(points, rows[at:at + size], axes[1:] or axes)


class Tree:
    """An R-tree over ``rows`` (``id``, ``label`` and the vector ``v``)."""

    def __init__(self, rows: pd.DataFrame):
        vectors = np.stack(rows["v"].to_numpy())
        largest = float(np.abs(vectors).max(initial=0))
        self.exact = largest**2 * vectors.shape[1] < EXACT
        vectors = vectors.astype(np.float64 if self.exact else object)
        labels = rows["label"].to_numpy()
        points = np.column_stack([labels, vectors])
        spread = np.argsort([-float(np.std(c.astype(np.float64))) for c in vectors.T], kind="stable")
        leaves = list(tiles(points, np.arange(len(rows)), [0, *(spread + 1).tolist()]))
        order = np.concatenate(leaves)
        self.ids, self.labels, self.vectors = rows["id"].to_numpy()[order], labels[order], vectors[order]
        self.ends = np.cumsum([0, *map(len, leaves)])
        low = np.array([points[x].min(axis=0) for x in leaves])
        high = np.array([points[x].max(axis=0) for x in leaves])
        self.levels = [(low, high)]  # from the leaves to the root's children
        while len(low) > FANOUT:
            at = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            self.levels.append((low, high))

    def search(self, own: int, label: int, anchor: np.ndarray, same: bool, windows: list[tuple[float, float]],
               k: int) -> list[list[tuple[int, int]]]:
        """For each window of scores (both ends included) the ``k`` best rows in
        it, as (score, id), among rows of the same label or of all others.

        ``own`` is the anchor's id, which is no candidate.  Ties go to the
        smaller id.
        """
        anchor = anchor.astype(self.vectors.dtype)
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        best: list[list[tuple[int, int]]] = [[] for _ in windows]
        floors = [low for low, _ in windows]  # what a row must reach now
        top = max((high for _, high in windows), default=-math.inf)
        queue = [(-math.inf, len(self.levels), 0)]
        while queue:
            bound, level, at = heapq.heappop(queue)
            if -bound < min(floors, default=math.inf):
                break
            if level:  # the boxes inside
                low, high = (x[at * FANOUT:(at + 1) * FANOUT] for x in self.levels[level - 1])
                most = high[:, 1:] @ up + low[:, 1:] @ down
                least = low[:, 1:] @ up + high[:, 1:] @ down
                fits = (low[:, 0] <= label) & (label <= high[:, 0]) if same else (low[:, 0] != label) | (high[:, 0] != label)
                for i in np.flatnonzero(fits & (most >= min(floors)) & (least <= top)).tolist():
                    heapq.heappush(queue, (-most[i], level - 1, at * FANOUT + i))
                continue
            rows = slice(self.ends[at], self.ends[at + 1])
            ids, scores = self.ids[rows], self.vectors[rows] @ anchor
            other = ((self.labels[rows] == label) == same) & (ids != own)
            for i, (_, high) in enumerate(windows):
                some = np.flatnonzero(other & (scores >= floors[i]) & (scores <= high))
                if len(some):
                    found = [(int(s), x) for s, x in zip(scores[some].tolist(), ids[some].tolist())]
                    best[i] = heapq.nsmallest(k, best[i] + found, key=lambda x: (-x[0], x[1]))
                    if len(best[i]) == k:
                        floors[i] = max(floors[i], best[i][-1][0])
        return best


def dealt(anchors: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with block numbers ``r`` and ``c``, so that each anchor meets
    each row in exactly one pair of blocks."""
    down, across = (max(1, math.ceil(df.count() / size)) for df, size in ((anchors, ANCHOR_BLOCK), (rows, ROW_BLOCK)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    return (anchors.withColumn("r", deal(down)).withColumn("c", every(across)),
            rows.withColumn("c", deal(across)).withColumn("r", every(down)))


def best_rows(anchors: DataFrame, rows: DataFrame, k: int, same: bool) -> DataFrame:
    """``anchor``, ``positive_id``, ``positive_score``, ``rank``, ``id`` and
    ``score``: for each of an anchor's ``windows`` the ``k`` best rows in it."""

    def search(asking: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(given):
            tree = Tree(given)
            for a in asking.itertuples():
                windows = [(w["low"], w["high"]) for w in a.windows]
                for w, found in zip(a.windows, tree.search(a.id, a.label, a.v, same, windows, k)):
                    out += [(a.anchor, w["positive_id"], w["positive_score"], x, s) for s, x in found]
        return pd.DataFrame(out, columns=["anchor", "positive_id", "positive_score", "id", "score"])

    asks, given = dealt(anchors, rows)
    found = asks.groupBy("d", "r", "c").cogroup(given.groupBy("d", "r", "c")).applyInPandas(
        search, "anchor long, positive_id long, positive_score long, id long, score long")
    first = Window.partitionBy("anchor", "positive_id", "positive_score").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For each anchor and positive the ``negatives`` hardest rows of other
    labels: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Components count as floor(scale * x), and scores are inner products of these
    whole numbers with the anchor's; ties go to the smaller id.  An anchor's
    positives are the ``positives`` best other rows of its label.  A negative
    scores at least ``low`` and at most ``high`` percent of the positive.  Fewer
    rows than asked for are all returned; a pair without negatives has no row.

    Rows without an id, label or vector take no part, nor do those with a NULL
    or non-finite component.  Only vectors of one length are compared.  Rows
    equal in id, label and vector count once; an id with several vectors keeps
    each.
    """
    v = F.col(vector_col).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    whole = F.transform(v, lambda x: F.floor(x * scale))
    rows = (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & ~bad & (F.size(v) > 0))
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("v"),
                    F.size(v).alias("d"), is_anchor.alias("asks"))
            .dropDuplicates(["id", "label", "v"]))
    anchors = rows.where("asks").drop("asks").withColumn("anchor", F.xxhash64("id", "label", "v"))
    rows = rows.drop("asks")
    limit = F.lit(math.inf)
    everything = F.array(F.struct(F.lit(None).cast("long").alias("positive_id"), F.lit(None).cast("long").alias("positive_score"),
                                  (-limit).alias("low"), limit.alias("high")))
    near = best_rows(anchors.withColumn("windows", everything), rows, positives, same=True)
    share = lambda percent, up: F.expr(f"{'ceil' if up else 'floor'}(cast(score as decimal(19)) * {percent} / 100)").cast("double")
    pairs = near.where("score >= 0").groupBy("anchor").agg(F.collect_list(F.struct(
        F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        share(low, True).alias("low"), share(high, False).alias("high"))).alias("windows"))
    found = best_rows(stored(anchors.join(pairs, "anchor")), rows, negatives, same=False)
    return found.join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
