"""Pack groups of documents into shards by best-fit decreasing.

Groups of equal texts are never split.  The largest groups enter the fullest
bin that still has room, one after the other, then ever smaller ones.  Groups of
one size are interchangeable, so the packing itself only needs to know how many
there are of each size; which group goes where is settled by Spark.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.llm.support import stored

#: Bins of up to so many runs of groups are broadcast; they take about 40 MB.
BROADCAST_RUNS = 1_000_000


def best_fit(sizes: list[tuple[int, int]], capacity: int) -> list[tuple[int, int, int]]:
    """Where groups go: ``(size, number of groups, bin)``, in order.

    ``sizes`` holds each size with its number of groups, largest first.  A bin
    that a group has entered is the tightest for the next one of that size too,
    while it has room.  A size above the capacity gets a bin of its own.
    """
    room: list[tuple[int, int]] = []  # of each bin with room left, sorted
    bins, out = 0, []
    for size, groups in sizes:
        while groups:
            at = bisect_left(room, (size, -1))
            if at < len(room):
                left, where = room.pop(at)
            else:
                left, where, bins = max(capacity, size), bins, bins + 1
            entering = min(groups, left // size) if size else groups
            out.append((size, entering, where))
            groups -= entering
            if left > entering * size:
                insort(room, (left - entering * size, where))
    return out


def into_shards(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Best fit with the smallest capacity, found by halving, that needs no more
    than ``shards`` bins."""
    if not sizes:
        return []
    low = max(-(-sum(size * n for size, n in sizes) // shards), 1)
    # A new bin is opened only once all others hold more than the capacity less
    # one group, here the average. So this capacity always does.
    high = low + sizes[0][0]
    best = best_fit(sizes, high)
    while low < high:
        middle = (low + high) // 2
        tried = best_fit(sizes, middle)
        if max(where for _, _, where in tried) < shards:
            best, high = tried, middle
        else:
            low = middle + 1
    return best


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows``, written sorted by ``order``, with their number in it as column
    ``name``, from 0.  No task sorts more than its range of the order."""
    ordered = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()))
    # The id is the partition, followed by 33 bits for the row in it.
    part, row = F.shiftright("at", 33), F.col("at").bitwiseAND(2**33 - 1)
    counts = sorted(ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())
    before = list(accumulate((n for _, n in counts), initial=0))
    offsets = rows.sparkSession.createDataFrame([(p, x) for (p, _), x in zip(counts, before)], "part long, before long")
    return ordered.join(F.broadcast(offsets), part == F.col("part")).withColumn(name, F.col("before") + row).drop(
        "at", "part", "before")


def pack(documents: DataFrame, shards: int | None = None, capacity: int | None = None,
         overhead: int = 16, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Each document's ``size`` (bytes of its text plus ``overhead``),
    ``text_crc32``, ``shard`` and ``slot`` in the shard, from 0 without gaps.

    Give ``shards`` for that many shards of nearly equal size, or ``capacity``
    for as few shards of that size as best fit finds.  Equal texts share a
    shard; a group larger than a shard makes that shard larger.  NULL texts
    have no bytes, count as equal to each other and have checksum NULL.
    Repeated rows each get a slot, and an empty table gives an empty result.

    The driver gets one row for each size that groups have.  As these differ,
    they are at most the square root of twice all bytes, 250,000 for 30 GB.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    spark = documents.sparkSession
    text = F.col(text_col)
    docs = stored(documents.select(
        F.col(id_col), (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same")))
    groups = stored(docs.groupBy("same").agg(F.sum("size").alias("group_size")))
    sizes = sorted(((r["group_size"], r["n"]) for r in groups.groupBy("group_size").agg(F.count("*").alias("n")).collect()),
                   reverse=True)
    runs = into_shards(sizes, shards) if shards else best_fit(sizes, capacity)

    # For each size, the shards that take its groups, and up to which group each does.
    takers: dict[int, tuple[list[int], list[int]]] = {}
    end = 0
    for size, n, shard in reversed(runs):
        ends, where = takers.setdefault(size, ([], []))
        end += n
        ends.append(end)
        where.append(shard)
    taken = spark.createDataFrame([(size, *x) for size, x in takers.items()],
                                  "taken_size long, ends array<long>, shards array<int>")
    if len(runs) <= BROADCAST_RUNS:
        taken = F.broadcast(taken)
    shard = F.get("shards", F.size(F.filter("ends", lambda end: end <= F.col("nth"))))
    # Written first, so that Spark can split a text with very many copies in the next join.
    placed = stored(numbered(groups, ["group_size", "same"], "nth").join(taken, F.col("group_size") == F.col("taken_size"))
                    .select("same", shard.alias("shard")))
    slots = numbered(docs.join(placed, "same").drop("same"), ["shard", id_col, "text_crc32", "size"], "nth")
    first = slots.groupBy(F.col("shard").alias("of")).agg(F.min("nth").alias("first"))
    return slots.join(F.broadcast(first), F.col("shard") == F.col("of")).select(
        id_col, "size", "text_crc32", "shard", (F.col("nth") - F.col("first")).alias("slot"))
