"""Text quality from compressed sizes.

One zstandard dictionary is built from texts labelled good and one from texts
labelled bad.  A text that compresses better with the first resembles the good
ones.  The normalised difference of its two compressed sizes becomes a
probability through a logistic curve, fitted on labelled texts that neither
dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes compressed at once.  Short pieces keep a long text from teaching the
#: compressor its own phrases, which would drown out the dictionaries.
PIECE = 2048


def pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[at:at + PIECE] for at in range(0, len(data), PIECE)]


def dictionary(texts: list[str], size: int):
    """A trained dictionary; too few texts to train on serve as they are."""
    import zstandard

    samples = [p for t in texts for p in pieces(t) if len(p) >= 8]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def differences(texts, good: bytes, bad: bytes) -> np.ndarray:
    """(size with ``bad`` - size with ``good``) / their sum, for each text."""
    import zstandard

    def compressor(content: bytes):
        known = zstandard.ZstdCompressionDict(content)
        known.precompute_compress(level=1)
        return zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False).compress

    with_good, with_bad = compressor(good), compressor(bad)
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        parts = pieces(text)
        a, b = sum(len(with_good(p)) for p in parts), sum(len(with_bad(p)) for p in parts)
        out[i] = (b - a) / (a + b) if parts else 0.0
    return out


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of P(y = 1) by Newton's method."""
    rows, at = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        slope = rows.T @ (y - p) - ridge * at
        move = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(2), slope)
        at = at + np.clip(move, -5, 5)
        if np.abs(move).max() < 1e-9:
            break
    return float(at[0]), float(at[1])


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve; ``good`` None: every text scores ``share``."""

    good: bytes | None
    bad: bytes | None
    slope: float
    offset: float
    share: float

    def score(self, text: Column) -> Column:
        """The probability, 0 to 1, that a text is good.  NULL and empty texts
        have no sizes to compare and score as a difference of 0."""
        if self.good is None:
            return F.lit(self.share)
        model = self

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                x = model.slope * SPREAD * differences(texts, model.good, model.bad) + model.offset
                yield pd.Series(1 / (1 + np.exp(-np.clip(x, -30, 30))))

        return scored(text)


#: Differences are a few hundredths; the curve is fitted on them times this.
SPREAD = 100.0


def fit(documents: DataFrame, labels: DataFrame, may_learn: Column, id_col: str = "doc_id",
        label_col: str = "quality", sample: int = 1500, longest: int = 200_000,
        dictionary_size: int = 64_000) -> QualityModel:
    """Learn from at most ``sample`` texts of each label, 1 (good) and 0 (bad).

    ``may_learn`` is a condition on the label rows.  The sample is the rows
    with the smallest hash of their id, so it is the same on each run, and it
    is all that reaches the driver.  Texts over ``longest`` characters are
    scored, but not learnt from.  Two of three sampled texts go into the
    dictionaries and the third into the curve.  Without labelled texts of both
    kinds, every text scores the good share (0.5 without any label).
    """
    marks = labels.where(may_learn & F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y"), F.xxhash64(id_col, F.lit(7)).alias("turn"))
    counts = dict(marks.groupBy("y").count().collect())
    chosen = [marks.where(F.col("y") == y).orderBy("turn", "id").limit(sample) for y in (0, 1)]
    texts = documents.where(F.length("text").between(1, longest)).select(F.col(id_col).alias("id"), "text")
    rows = (texts.join(F.broadcast(chosen[0].union(chosen[1])), "id")
            .select("y", "turn", "text").collect())
    rows = sorted(rows, key=lambda r: (r["turn"], r["text"]))
    known = {y: [r["text"] for r in rows if r["y"] == y] for y in (0, 1)}
    share = counts.get(1, 0) / max(1, sum(counts.values())) if counts else 0.5
    if min(map(len, known.values())) < 3:
        return QualityModel(None, None, 0.0, 0.0, share)
    learnt = {y: [t for i, t in enumerate(x) if i % 3] for y, x in known.items()}
    tried = {y: x[::3] for y, x in known.items()}
    good, bad = dictionary(learnt[1], dictionary_size), dictionary(learnt[0], dictionary_size)
    x = SPREAD * np.concatenate([differences(tried[y], good, bad) for y in (0, 1)])
    y = np.repeat([0.0, 1.0], [len(tried[0]), len(tried[1])])
    slope, offset = logistic(x, y)
    # The sample has as many of each label as it can; the curve should have
    # them in the proportion of all labels.
    even = len(tried[1]) / len(y)
    offset += float(np.log(share / (1 - share)) - np.log(even / (1 - even)))
    return QualityModel(good, bad, slope, offset, share)
