"""Phrases whose words keep company, mined length by length as relations (SETM).

The occurrence relation lists where phrases begin, sorted by document, piece and
position, and is kept in files, one for each length.  A phrase of n+1 words occurs
where one of n words begins and another begins one position on, so joining the
relation with itself on adjacent positions is a merge of sorted lists: each row holds
one document's positions in order, and neighbours lie side by side.  The longer
phrases are grouped and counted.  A semi-join with the frequent ones then thins out
the relation before it is extended to the next length.

Tasks count their own phrases first, so frequent words and phrases cost no more
to shuffle than rare ones.  The semi-join tests a table of bits of fixed size.
What passes it by chance is counted like the rest and then dropped, so it only
costs time.  Phrases are counted under hashes of 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitline.llm.hashing import bit_table, may_hold, portions, runs
from waitline.llm.near_duplicates import mixed
from waitline.llm.support import stored

#: A-Z count as a-z, and these characters end a piece.  Words are runs of
#: anything else but spaces and tabs.
PIECE_ENDS = b".,;:!?\n\v\f\r"
LETTERS = bytes(ord(".") if b in PIECE_ENDS else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Stands between pieces; no word has this hash.
GAP = np.uint64(0)
#: A document's words (hashes of 8 bytes), whether a phrase begins at each (a
#: byte), how many words its text has, and the part of the corpus it belongs to.
RELATION = "lang string, words binary, begins binary, n long, part long"
#: Words in a slot, the share of all phrases that one group adds up.
SLOT = 2**20


def split(text: str | None) -> list[bytes]:
    """A text's words, with a "." after each piece."""
    return [*(text or "").encode("utf-8", "replace").translate(LETTERS).replace(b".", b" . ").split(), b"."]


def hashed(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of all texts, their hashes, their languages' hashes, and the
    number of words of each text, gaps included."""
    lists = [split(t) for t in rows["text"]]
    words = np.array([*chain.from_iterable(lists)], dtype=object)
    hashes = pd.util.hash_array(words, categorize=False)
    hashes[words == b"."] = GAP
    sizes = np.array([len(x) for x in lists])
    return words, hashes, np.repeat(lang_hashes(rows), sizes), sizes


def lang_hashes(rows: pd.DataFrame) -> np.ndarray:
    return pd.util.hash_array(rows["lang"].to_numpy(dtype=object), categorize=False)


def frequent_words(texts: DataFrame, least: int) -> DataFrame:
    """``key``, ``lang``, ``phrase`` and ``f`` of the words that occur ``least``
    times in their language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in portions(batches, "text"):
            words, hashes, langs, sizes = hashed(rows)
            at = np.flatnonzero(hashes != GAP)
            key, one, n = np.unique(runs(hashes, at, 1, langs[at]), return_index=True, return_counts=True)
            text = np.searchsorted(np.cumsum(sizes), at[one], side="right")
            yield pd.DataFrame({"key": key.view(np.int64), "lang": rows["lang"].to_numpy()[text],
                                "phrase": [w.decode() for w in words[at[one]]], "f": n})

    counts = texts.mapInPandas(count, "key long, lang string, phrase string, f long")
    return counts.groupBy("key", "lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def related(rows: pd.DataFrame, sizes: np.ndarray, words: np.ndarray, at: np.ndarray, size: int, n: np.ndarray) -> pd.DataFrame:
    """Rows of the relation with phrases of ``size`` words beginning ``at`` those
    places.  Words in none of them go, and leave one gap after each run of others."""
    begins, used = np.zeros(len(words), np.uint8), np.zeros(len(words), bool)
    begins[at] = 1
    for i in range(size):
        used[at + i] = True
    left = used | np.r_[False, used[:-1]]
    ends = np.cumsum(np.r_[0, left])[np.cumsum(np.r_[0, sizes])]
    words, begins = np.where(used, words, GAP)[left], begins[left]
    cut = lambda x: [x[a:b].tobytes() for a, b in zip(ends, ends[1:])]
    return pd.DataFrame({"lang": rows["lang"].to_numpy(), "words": cut(words), "begins": cut(begins), "n": n, "part": rows["part"].to_numpy()})


def occurrences(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The relation for the words in the bit table ``frequent``."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        for rows in portions(batches, "text"):
            rows = rows.assign(part=part)
            _, words, langs, sizes = hashed(rows)
            real = words != GAP
            at = np.flatnonzero(real & may_hold(shared.value, runs(words, np.arange(len(words)), 1, langs)))
            yield related(rows, sizes, words, at, 1, np.add.reduceat(real, np.cumsum(sizes) - sizes, dtype=np.int64))

    return texts.mapInPandas(read, RELATION)


def by_part(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    """Portions of the relation that lie in one part each, with its number."""
    for rows in portions(batches, "begins", SLOT):
        yield from rows.groupby("part")


def place(keys: np.ndarray, part: np.ndarray | int) -> np.ndarray:
    """A hash of each key together with a part."""
    return mixed(keys + mixed(np.zeros(len(keys), np.uint64) + np.asarray(part, np.uint64)))


def joined(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, languages and numbers of words of some rows of the relation, and
    where phrases one word longer begin."""
    words = np.frombuffer(b"".join(rows["words"]), np.uint64)
    begins = np.frombuffer(b"".join(rows["begins"]), bool)
    sizes = np.array([len(x) for x in rows["begins"]])
    return words, np.repeat(lang_hashes(rows), sizes), sizes, np.flatnonzero(begins[:-1] & begins[1:])


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys as the bytes of their differences, first bytes together,
    which the shuffle compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(keys: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(keys, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def counted(relation: DataFrame, size: int, least: int, slots: int) -> DataFrame:
    """``key`` and ``f`` of the phrases of ``size`` words that occur ``least``
    times, from the relation for phrases one word shorter, and the ``place`` of
    each in one of the parts that hold it.

    Keys are hashes, so ranges of them are slots of even size.
    """
    bounds = np.array([i * 2**64 // slots for i in range(slots)], np.uint64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, rows in by_part(batches):
            words, langs, _, at = joined(rows)
            keys, n = np.unique(runs(words, at, size, langs[at]), return_counts=True)
            ends = np.r_[np.searchsorted(keys, bounds), len(keys)]
            some = np.flatnonzero(ends[1:] > ends[:-1])
            parts = [(slot, part, packed(keys[ends[slot]:ends[slot + 1]]), n[ends[slot]:ends[slot + 1]].astype(np.int32).tobytes())
                     for slot in some.tolist()]
            yield pd.DataFrame(parts, columns=["slot", "part", "keys", "n"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        lists = [unpacked(x) for x in parts["keys"]]
        keys, one, at = np.unique(np.concatenate(lists), return_index=True, return_inverse=True)
        f = np.bincount(at, np.frombuffer(b"".join(parts["n"]), np.int32)).astype(np.int64)
        often = f >= least
        keys, f, one = keys[often], f[often], one[often]
        part = parts["part"].to_numpy()[np.searchsorted(np.cumsum([len(x) for x in lists]), one, side="right")]
        return pd.DataFrame({"key": keys.view(np.int64), "f": f, "place": place(keys, part).view(np.int64)})

    counts = relation.mapInPandas(count, "slot int, part long, keys binary, n binary")
    return counts.groupBy("slot").applyInPandas(add, "key long, f long, place long")


def thinned(relation: DataFrame, size: int, frequent: np.ndarray) -> DataFrame:
    """The relation for the phrases of ``size`` words in the bit table
    ``frequent``, from the one for phrases one word shorter."""
    shared = relation.sparkSession.sparkContext.broadcast(frequent)

    def thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in portions(batches, "begins", SLOT):
            words, langs, sizes, at = joined(rows)
            at = at[may_hold(shared.value, runs(words, at, size, langs[at]))]
            yield related(rows, sizes, words, at, size, rows["n"].to_numpy())

    return relation.mapInPandas(thin, RELATION).where(F.octet_length("words") > 0)


def named(relation: DataFrame, size: int, places: np.ndarray) -> DataFrame:
    """``key`` and ``words`` (their own keys) of the phrases in the relation.

    ``places`` is a bit table of the places of :func:`counted`.  A phrase is
    named in that one part, not in every part that holds it; a large part may
    name it more than once.
    """
    shared = relation.sparkSession.sparkContext.broadcast(places)

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, rows in by_part(batches):
            words, langs, _, _ = joined(rows)
            at = np.flatnonzero(np.frombuffer(b"".join(rows["begins"]), bool))
            key, one = np.unique(runs(words, at, size, langs[at]), return_index=True)
            here = may_hold(shared.value, place(key, part))
            key, at = key[here], at[one[here]]
            each = np.column_stack([runs(words, at + i, 1, langs[at]) for i in range(size)]).view(np.int64)
            yield pd.DataFrame({"key": key.view(np.int64), **{f"w{i}": each[:, i] for i in range(size)}})

    schema = "key long, " + ", ".join(f"w{i} long" for i in range(size))
    return relation.mapInPandas(name, schema).select("key", F.array(*[f"w{i}" for i in range(size)]).alias("words"))


def frequent_phrases(relation: DataFrame, words: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``f`` of all phrases of one to
    ``longest`` words that occur ``least`` times in their language.

    ``words`` are the frequent words, and ``relation`` lists where they occur.
    """
    total = relation.agg(F.sum(F.octet_length("begins"))).first()[0] or 0
    found = []
    for size in range(2, longest + 1):
        often = stored(counted(relation, size, least, slots=total // SLOT + 1))
        relation = stored(thinned(relation, size, bit_table(often.select("key"))), compression="zstd")
        names = named(relation, size, bit_table(often.select("place")))
        found.append(stored(often.join(names.distinct(), "key").select("key", "words", "f")))
    longer = found[0]
    for more in found[1:]:
        longer = longer.union(more)
    spot = F.struct("at", "phrase")
    spelt = (longer.select("key", "f", F.posexplode("words").alias("at", "word"))
             .join(words.select(F.col("key").alias("word"), "lang", "phrase"), "word")
             .groupBy("key", "lang", "f").agg(F.array_sort(F.collect_list(spot))["phrase"].alias("parts"))
             .select("lang", F.array_join("parts", " ").alias("phrase"), F.size("parts").alias("size"), "f"))
    return stored(words.select("lang", "phrase", F.lit(1).alias("size"), "f").union(spelt))


def words_of(phrase: Column, first: Column, n: Column) -> Column:
    """``n`` words of a phrase from number ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split(phrase, " "), first, n), " ")


def collocations(documents: DataFrame, longest: int = 4, least: int = 30, inside: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words hold
    together: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Candidates have 2 to ``longest`` words and occur ``least`` times (``a``) in
    the language.  Cut in two, the parts occur ``l`` and ``r`` times.  A phrase
    scores floor(2,000,000 * a / (l + r)) at its weakest cut, the first one if
    several are.  It is left out if a longer candidate that holds it occurs at
    least ``inside`` percent as often.  ``n`` counts all words of the language.
    Ties go to the larger ``a``, then to the phrase first in byte order.

    NULL languages count as "und", NULL texts as empty; repeated rows count each
    time.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(frequent_words(texts, least))
    relation = stored(occurrences(texts, bit_table(words.select("key"))), compression="zstd")
    totals = relation.groupBy("lang").agg(F.sum("n").alias("n"))
    every = frequent_phrases(relation, words, longest, least)

    longer = every.where("size > 1")

    part = every.select("lang", "phrase", "f")
    cuts = (longer.select("lang", "phrase", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumn("left", words_of(F.col("phrase"), F.lit(1), F.col("k")))
            .withColumn("right", words_of(F.col("phrase"), F.col("k") + 1, F.col("size") - F.col("k")))
            .join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"])
            .withColumn("score", F.expr("cast(2000000 as decimal(7)) * cast(a as decimal(19)) div (cast(l as decimal(19)) + r)")))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    holders = (longer.where("size > 2").select("lang", "phrase", "size", "f", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("n"))
               .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("n") + 1)).alias("first"))
               .groupBy("lang", words_of(F.col("phrase"), F.col("first"), F.col("n")).alias("phrase")).agg(F.max("f").alias("held")))
    kept = (weakest.join(holders, ["lang", "phrase"], "left")
            .where(F.col("held").isNull() | (100 * F.col("held") < inside * F.col("a"))))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
