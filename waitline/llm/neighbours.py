"""Nearest neighbours by cosine, as a block matrix join.

Queries and candidates are dealt into blocks, and each pair of blocks is one
tile.  A tile multiplies vectors rounded to 8-bit integers.  The rounding
error of each vector is known, so each product has an upper and a lower bound.
Only pairs whose upper bound can still reach a query's best are computed again
in double precision, and each query keeps its best in a heap.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries and candidates in a tile, and candidates multiplied at once.
QUERY_BLOCK, VECTOR_BLOCK, STRIP = 2048, 8192, 1024


def rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, their scales and the norms of the errors."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    small = np.rint(unit / scale).astype(np.int8)
    return small, scale[:, 0], np.linalg.norm(unit - small * scale, axis=1)


def tile(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest among the tile's vectors, itself left out."""
    out: list[tuple[int, int, float]] = []
    if len(queries) and len(vectors):
        q, v = (np.stack(x["v"].to_numpy()).astype(np.float64) for x in (queries, vectors))
        q_ids, v_ids = queries["id"].to_numpy(), vectors["id"].to_numpy()
        # Scaled by a power of two first, which is exact and keeps squares finite.
        q, v = (np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True))[1]) for x in (q, v))
        q_norm, v_norm = np.linalg.norm(q, axis=1), np.linalg.norm(v, axis=1)
        q8, q_scale, q_err = rounded(q / q_norm[:, None])
        # Products of 8-bit integers are whole numbers, which floats hold
        # exactly up to 2**24 (2**53): BLAS then gives the integer product.
        kind = np.float32 if q.shape[1] <= 2**24 // 127**2 else np.float64
        q8 = q8.astype(kind)
        heaps: list[list[tuple[float, int]]] = [[] for _ in q_ids]
        for at in range(0, len(v), STRIP):
            ids, rows, norms = (x[at:at + STRIP] for x in (v_ids, v, v_norm))
            v8, v_scale, v_err = rounded(rows / norms[:, None])
            near = (q8 @ v8.astype(kind).T) * q_scale[:, None] * v_scale
            # |error| <= |query error| * |rounded vector| + |vector error|
            slack = q_err[:, None] * (1 + v_err) + v_err + 1e-6
            for i, heap in enumerate(heaps):
                other = ids != q_ids[i]
                least = heap[0][0] if len(heap) == k else -math.inf
                if (n := int(other.sum())) >= k:
                    low = np.where(other, near[i] - slack[i], -np.inf)
                    least = max(least, np.partition(low, len(low) - k)[len(low) - k])
                found = np.flatnonzero(other & (near[i] + slack[i] >= least)) if n else []
                if len(found):
                    exact = (rows[found] * q[i]).sum(axis=1) / (norms[found] * q_norm[i])
                    best = np.lexsort((ids[found], -exact))[:k]
                    for score, other_id in zip(exact[best].tolist(), ids[found][best].tolist()):
                        (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -other_id))
        out = [(q_id, -neg, score) for q_id, heap in zip(q_ids.tolist(), heaps) for score, neg in heap]
    return pd.DataFrame(out, columns=["query_id", "id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest cosine for each query row: ``query_id``,
    ``rank`` (from 1), ``vec_id``, ``score``.  Ties go to the smaller id.

    Every row but the query's own is a candidate; fewer than ``k`` candidates
    are all returned.  Vectors that are NULL, empty or all zero, or that hold
    a NULL or non-finite component, take no part, nor do rows without an id.
    Only vectors of one length are compared.  Rows that repeat an id and its
    vector count once; an id with several vectors keeps each.
    """
    v = F.col(vector_col).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    rows = (vectors.where(F.col(id_col).isNotNull() & ~bad & F.exists(v, lambda x: x != 0))
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"),
                    is_query.alias("asks"), F.size(vector_col).alias("d"))
            .dropDuplicates(["id", "v"]))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    across, down = (max(1, math.ceil(n / size)) for n, size in ((total, VECTOR_BLOCK), (asking, QUERY_BLOCK)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asks = rows.where("asks").select("id", "v", "d", deal(down).alias("r"), every(across).alias("c"))
    given = rows.select("id", "v", "d", deal(across).alias("c"), every(down).alias("r"))
    found = (asks.groupBy("d", "r", "c").cogroup(given.groupBy("d", "r", "c"))
             .applyInPandas(lambda q, x: tile(q, x, k), "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
