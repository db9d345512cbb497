"""Near-duplicate documents by a multi-index join over MinHash signatures.

A document is the set of its word shingles.  Its signature has 60 components
of 16 bits, in 15 chunks of 4.  Two signatures that differ in at most 29
components differ in at most one component of some chunk (15 chunks with two
errors each would make 30).  So each chunk is indexed four times, each time
without one of its components, and two such documents share a key for certain.

Sharing a key only proposes a link; links are confirmed on the full sets.  All
documents of a key are first compared with one of them, and linked ones merge
into groups.  What is left are keys whose documents belong to several groups.
There, signatures are compared block by block, pairs within reach are confirmed
on the spot, and only links leave the task.  So no link between two groups is
left out, no task holds a whole key, and pairs are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waitline.llm.support import stored

CHUNKS, PER_CHUNK = 15, 4
#: Signatures that differ in more components are not compared in full.  Sets
#: with four fifths of their union in common differ in 12 on average, and in
#: over 29 twice in 10 million times.
REACH = 29
#: Documents of a key that a task compares with as many others.
BLOCK = 2000
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles: ``width`` words in a row, with
    A-Z in lower case; a shorter text is one shingle, one without words none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    own = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(width, len(own))
    out = np.zeros(len(own) - width + 1, np.uint64)
    for i in range(width):
        out = mixed(out + own[i:len(own) - width + 1 + i])
    return np.unique(out)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of each of 60 permutations of the hashes, cut to 16 bits."""
    turns = mixed(np.arange(1, CHUNKS * PER_CHUNK + 1, dtype=np.uint64) * MIX) | np.uint64(1)
    least = np.full(len(turns), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 8192):
        np.minimum(least, (hashes[at:at + 8192, None] * turns).min(axis=0), out=least)
    return mixed(least) & np.uint64(0xFFFF)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, a key for each chunk and left-out component."""
    chunks = signatures.reshape(-1, CHUNKS, PER_CHUNK)
    keys = np.empty_like(chunks)
    for gone in range(PER_CHUNK):
        packed = np.zeros(chunks.shape[:2], np.uint64)
        for i in range(PER_CHUNK):
            if i != gone:
                packed = (packed << np.uint64(16)) | chunks[:, :, i]
        place = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(PER_CHUNK) + np.uint64(gone + 1)
        keys[:, :, gone] = mixed(mixed(packed) + place * MIX)
    return keys.reshape(len(signatures), -1).view(np.int64)


def described(documents: DataFrame, width: int) -> DataFrame:
    """Each row's set: its ``node`` (a hash of the whole set), size and keys."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sets = [shingles(t, width) for t in rows["text"]]
            some = [s for s in sets if len(s)]
            signs = np.array([signature(s) for s in some])
            keys = iter(zip(index_keys(signs), signs.astype(np.uint16))) if some else iter(())
            both = [next(keys) if len(s) else (None, None) for s in sets]
            node = np.array([mixed(s ^ MIX).sum() if len(s) else 0 for s in sets], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "text_hash": rows["text_hash"], "node": node.view(np.int64),
                                "n": [len(s) for s in sets], "keys": [k for k, _ in both],
                                "sign": [None if x is None else x.tobytes() for _, x in both]})

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInPandas(describe, rows.select("doc_id", "text_hash").schema.add("node", "long")
                            .add("n", "long").add("keys", T.ArrayType(T.LongType())).add("sign", "binary"))


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        last, of_last = None, None
        for left, right in batches:
            out = []
            for a, b in zip(left, right):
                if a != last:  # pairs come sorted by their first text
                    last, of_last = a, shingles(a, width)
                other = shingles(b, width)
                both = len(np.intersect1d(of_last, other, assume_unique=True))
                out.append(100 * both >= percent * (len(of_last) + len(other) - both))
            yield pd.Series(out, dtype=bool)

    a = texts.select(F.col("node").alias("a"), F.col("text").alias("a_text"))
    b = texts.select(F.col("node").alias("b"), F.col("text").alias("b_text"))
    return stored(pairs.join(b, "b").join(a, "a").where(similar("a_text", "b_text")).select("a", "b"))


def linked_in_keys(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes of one key, but of two groups.

    ``members``: key, node, root (the group), sign and text.
    """

    def links(rows: pd.DataFrame) -> list[tuple[int, int]]:
        signs = np.frombuffer(b"".join(rows["sign"]), np.uint16).reshape(len(rows), -1)
        keys = index_keys(signs.astype(np.uint64))
        here = int(np.flatnonzero(keys[0] == rows["key"].iloc[0])[0])
        node, root, side, text = (rows[c].to_numpy() for c in ("node", "root", "side", "text"))
        left, right = np.flatnonzero(side <= 1), np.flatnonzero(side >= 1)
        sets: dict[int, np.ndarray] = {}
        of = lambda i: sets[i] if i in sets else sets.setdefault(i, shingles(text[i], width))
        found = []
        for i in left:
            others = right[(root[right] != root[i]) & ((side[right] != 1) | (right > i))]
            others = others[np.count_nonzero(signs[others] != signs[i], axis=1) <= REACH]
            # Nodes that share several keys are compared in the first of them.
            others = others[(keys[others] == keys[i]).argmax(axis=1) == here]
            if len(others):
                own, theirs = of(i), [of(j) for j in others]
                sizes = np.array([len(x) for x in theirs])
                every = np.concatenate(theirs)
                at = np.minimum(np.searchsorted(own, every), len(own) - 1)
                both = np.add.reduceat(own[at] == every, np.cumsum(sizes) - sizes, dtype=np.int64)
                similar = 100 * both >= percent * (len(own) + sizes - both)
                found += [(int(node[i]), int(node[j])) for j in others[similar]]
        return found

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            tile = rows[["key", "i", "j"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (tile[1:] != tile[:-1]).any(axis=1)])
            yield pd.DataFrame([x for a, b in zip(starts, starts[1:]) for x in links(rows.iloc[a:b])], columns=["a", "b"])
            rest = rows.iloc[starts[-1]:]  # may go on in the next batch
        if rest is not None and len(rest):
            yield pd.DataFrame(links(rest), columns=["a", "b"])

    # A key's nodes fall into blocks, and each pair of blocks (i <= j) is a tile.
    # side: 0 in the first block, 2 in the second, 1 where both are the same.
    blocks = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("other")
    tiles = (members.join(blocks, "key").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", F.least(own, other).alias("i"), F.greatest(own, other).alias("j"), "node", "root", "sign", "text",
                     F.when(own == other, 1).when(own < other, 0).otherwise(2).alias("side")))
    return (tiles.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
            .mapInPandas(compare, "a long, b long"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the edges (a, b); nodes have one
    root if edges connect them.

    Each round merges every node into its least neighbour and keeps the edges
    between what is left.  Node ids are hashes, so the edges shrink by a
    constant factor a round, however long a chain is.
    """
    roots = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        to = stored(both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("p")))
        roots = to.toDF("node", "root") if roots is None else stored(
            roots.join(to, F.col("root") == F.col("u"), "left")
            .select("node", F.coalesce("p", "root").alias("root")))
        edges = stored(edges.join(to.toDF("a", "pa"), "a").join(to.toDF("b", "pb"), "b")
                       .where("pa != pb").select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
                       .distinct())
        if edges.isEmpty():
            return roots


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row: ``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id``,
    the smallest doc_id that links lead to.

    Two documents are linked if their shingle sets have at least ``percent``
    percent of their union in common.  NULL texts and texts without words are
    linked with nothing.  Rows that repeat an id are told apart by their text.
    Rows without an id join groups, but never name one that has an id.
    """
    rows = stored(described(documents, width))
    nodes = rows.where("n > 0").dropDuplicates(["node"])
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    # Written first, so that the join may split a key that very many documents have.
    hubs = stored(keyed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("far"))
                  .where("hub < far").drop("far"))
    shared = stored(keyed.join(hubs, "key"))
    first = shared.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()

    # One row's text for each node that shares a key.
    holders = (rows.join(shared.select("node").distinct(), "node")
               .groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("of"))
               .select("node", F.col("of.doc_id").alias("of_id"), F.col("of.text_hash").alias("of_hash")))
    texts = stored(documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
                   .join(holders, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")))
                   .select("node", "text").dropDuplicates(["node"]))
    links = confirmed(first, texts, width, percent)
    roots = components(links)

    # Keys that several groups share; of two documents, both have been compared.
    grouped = shared.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    apart = (grouped.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
             .where("low < high and n > 2").select("key"))
    signed = nodes.select("node", "sign").join(texts, "node")
    more = stored(linked_in_keys(grouped.join(apart, "key").join(signed, "node"), width, percent))
    if not more.isEmpty():
        roots = components(links.union(more))

    rows = rows.drop("keys", "sign").join(roots, "node", "left").withColumn(
        "root", F.when(F.col("n") > 0, F.coalesce("root", "node")))
    named = rows.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(named, "root", "left").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def without_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document of each group of near duplicates, the one
    with the smallest id.  All columns stay."""
    names = near_duplicates(documents, width, percent)
    gone = (names.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).distinct())
    return documents.join(gone, documents["doc_id"].eqNullSafe(gone["gone_id"])
                          & (F.xxhash64(documents["text"]) == gone["gone_hash"]), "left_anti")
