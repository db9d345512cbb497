"""Hashes of word runs, and bit tables that tell which hashes can matter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.llm.near_duplicates import mixed


def portions(batches: Iterator[pd.DataFrame], column: str, most: int = 2**20) -> Iterator[pd.DataFrame]:
    """The batches in parts of about ``most`` characters (or elements) of a
    column, as words take many times the memory of their text."""
    for rows in batches:
        size = np.cumsum([0 if x is None else len(x) for x in rows[column]])
        yield from (part for _, part in rows.groupby(size // most))


def runs(words: np.ndarray, starts: np.ndarray, width: int, seed: np.ndarray | int = 0) -> np.ndarray:
    """A hash (uint64) of the ``width`` words from each start on; runs of another
    width or seed get others."""
    out = mixed(np.full(len(starts), width, np.uint64) + np.asarray(seed, np.uint64))
    for i in range(width):
        out = mixed(out + words[starts + i])
    return out


def bit_table(hashes: DataFrame, power: int = 24) -> np.ndarray:
    """A table of 2**power bits that tells which hashes can be in the only
    column of ``hashes`` (long): see :func:`may_hold`.

    Its size doesn't depend on the rows (2 MB by default), so every task can
    have it.  It only saves work: what passes still has to be joined or counted.
    """
    slot = hashes.toDF("h").select(F.col("h").bitwiseAND(2**power - 1).alias("slot"))
    words = (slot.groupBy(F.shiftright("slot", 6).alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))).toArrow()
    table = np.zeros(2**power // 64, np.int64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes (uint64) may be in the rows of a :func:`bit_table`."""
    slot = hashes & np.uint64(len(table) * 64 - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
