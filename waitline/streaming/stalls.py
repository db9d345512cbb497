"""Silences of a stream of poll times, kept in Spark's own state.

A stretch is a run of poll times of one airport with no silence in between, and
only its first and last time matter.  Before the shuffle, each task reduces its
rows to one stretch per airport and time cell; cells are as long as the shortest
silence, so times in one cell always belong together.  The state of an airport
holds the stretches of the last day or so, not its poll times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

MINUTE = 60_000_000  # in microseconds

STRETCHES = "airport string, first long, last long"
STATE = "firsts array<long>, lasts array<long>, border long"
SILENCES = "airport string, last_seen long, resumed_at long, settled boolean"


def join_stretches(stretches: list[tuple[int, int]], silence: int) -> list[tuple[int, int]]:
    """The stretches in order, joined where no more than ``silence`` lies between."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(stretches):
        if out and first - out[-1][1] <= silence:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def _by_cell(silence: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.groupby(["airport", rows["at"] // silence])["at"].agg(
                first="min", last="max").reset_index(level="airport")
    return reduced


def _follow(silence: int, late: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, border = [], None
        if state.exists:
            firsts, lasts, border = state.get
            known = list(zip(firsts, lasts))
        for rows in batches:
            if border is not None:
                rows = rows[rows["first"] >= border]
            known = join_stretches(known + list(zip(rows["first"].tolist(), rows["last"].tolist())), silence)
        if not known:
            return
        # On a cell's edge, so that no cell is late in part; it never moves back.
        newest = (known[-1][1] - late) // silence * silence
        border = newest if border is None else max(border, newest)
        pairs = [(last, first) for (_, last), (first, _) in zip(known, known[1:])]
        now = known[-1][1]
        yield pd.DataFrame([(key[0], now, now, False)] + [(key[0], *p, p[1] <= border) for p in pairs],
                           columns=["airport", "last_seen", "resumed_at", "settled"])
        kept = [s for i, s in enumerate(known) if i + 1 == len(known) or known[i + 1][0] > border]
        state.update(([first for first, _ in kept], [last for _, last in kept], border))
    return follow


def silences(readings: DataFrame, minutes: int, late_minutes: int) -> DataFrame:
    """Per micro-batch of a stream of readings and airport in it: the silences of
    more than ``minutes`` that are new or may have changed.

    ``settled`` ones are final and come once.  The others may still be withdrawn
    by rows up to ``late_minutes`` behind their airport's newest; the airport's
    next micro-batch tells them again.  In each of its micro-batches, an airport
    also has one row with its newest time as both ``last_seen`` and
    ``resumed_at``.  Rows without an airport or time are passed over.
    """
    if minutes < 1:
        raise ValueError("minutes must be at least 1")
    silence = minutes * MINUTE
    at = F.unix_micros(F.col("datetime").cast("timestamp"))
    times = readings.where(F.col("airport").isNotNull() & F.col("datetime").isNotNull()).select("airport", at.alias("at"))
    found = times.mapInPandas(_by_cell(silence), STRETCHES).groupBy("airport").applyInPandasWithState(
        _follow(silence, late_minutes * MINUTE), SILENCES, STATE, "append", GroupStateTimeout.NoTimeout)
    clock = lambda name: F.timestamp_micros(name).cast("timestamp_ntz").alias(name)
    return found.select("airport", clock("last_seen"), clock("resumed_at"), "settled")
