"""Byte-level BPE encoding and decoding as a tree reduction.

A text is halved until its parts are short.  Each part is encoded by itself,
and neighbours are joined by encoding a window around their boundary again.
The window grows until it ends at places where the split pattern breaks
whatever stands around them.  Tokens outside such a window can't change, so
the join gives the tokens of the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How the vocabulary splits a text; each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Places where a match always ends: before white space that follows anything
#: else, and before wide punctuation that follows a letter or digit.
BREAK = re.compile(r"(?<=[^\s\x1c-\x1f])(?=[ \n])|(?<=[^\W_])(?=[，。、；：！？])")

#: Characters encoded, and tokens decoded, without halving.
LEAF = 1024


def encode(text: str, base: Callable[[str], list[int]], leaf: int = LEAF) -> list[int]:
    """The tokens that ``base`` gives for ``text``, from ``base`` on parts only."""

    def join(left: list[int], right: list[int], a: int, mid: int, b: int) -> list[int]:
        reach = 32
        while True:
            lo, hi = max(a, mid - reach), min(b, mid + reach)
            breaks = [lo + m.start() for m in BREAK.finditer(text[lo:hi])]
            start = max((p for p in breaks if p <= mid), default=a if lo == a else None)
            end = min((p for p in breaks if p >= mid), default=b if hi == b else None)
            if start is not None and end is not None:
                break
            reach *= 2
        if start == end:
            return left + right
        kept = len(left) - len(base(text[start:mid]))
        return left[:kept] + base(text[start:end]) + right[len(base(text[mid:end])):]

    def part(a: int, b: int) -> list[int]:
        if b - a <= leaf:
            return base(text[a:b])
        mid = (a + b) // 2
        return join(part(a, mid), part(mid, b), a, mid, b)

    return part(0, len(text))


def decode(ids: list[int], base: Callable[[list[int]], bytes], leaf: int = LEAF) -> bytes:
    """The bytes of ``ids``: those of its halves, one after the other."""
    if len(ids) <= leaf:
        return base(ids)
    mid = len(ids) // 2
    return decode(ids[:mid], base, leaf) + decode(ids[mid:], base, leaf)


def coder(ranks_file: bytes):
    """The tokenizer of a rank file's content (a base64 token and its rank a line)."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def slices(batches: Iterator[pd.Series], rows: int = 256) -> Iterator[pd.Series]:
    """Smaller batches, as tokens take several times the memory of their text."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at:at + rows]


class ByteBpe:
    """Column functions for one vocabulary.

    ``ranks_path`` is a file on the driver; its content (under a megabyte) is
    broadcast, so executors need no copy of the file.

    - ``encode(text)``: the token ids, ``array<int>``.  NULL counts as empty,
      and an empty text has no ids.  Special tokens are ordinary text.
    - ``decode(ids)``: the bytes, ``binary``.  NULL counts as no ids.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        with open(ranks_path, "rb") as f:
            shared = spark.sparkContext.broadcast(f.read())

        @F.pandas_udf(T.ArrayType(T.IntegerType()))
        def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            base = coder(shared.value).encode_ordinary
            for texts in slices(batches):
                yield pd.Series([np.array(encode(t or "", base), np.int32) for t in texts], dtype=object)

        @F.pandas_udf(T.BinaryType())
        def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            base = coder(shared.value).decode_bytes
            for lists in slices(batches):
                yield pd.Series([b"" if ids is None else decode(ids.tolist(), base)
                                 for ids in lists], dtype=object)

        self._encoded, self._decoded = encoded, decoded

    def encode(self, text: Column) -> Column:
        return self._encoded(text)

    def decode(self, ids: Column) -> Column:
        return self._decoded(ids)
