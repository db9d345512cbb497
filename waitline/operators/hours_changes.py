"""When opening hours changed, read off each checkpoint's first and last waits.

A day opens at its first minute with a standard wait and closes at its last.  Each
checkpoint's days are divided into periods, so that opening and closing times stay
near their median within a period.  A further period has to save more deviation
than it costs, so single odd days don't start one.  The division is the best of
all, found by dynamic programming from the last day back.

Spark reduces the readings to one row per checkpoint and day first; one task then
holds one checkpoint's days, whose number doesn't depend on how often is polled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.functions.clock import to_local
from waitline.functions.names import schedule_key
from waitline.session import ship_package

PERIODS = ("airport string, checkpoint string, valid_from date, valid_to date, days long, "
           "open_minute double, close_minute double")


def deviations(values: Iterable[int]) -> Iterator[int]:
    """For each start of ``values`` the summed distance from its median."""
    low: list[int] = []  # the lower half, negated so that its largest value comes first
    high: list[int] = []
    below = above = 0
    for x in values:
        moved = -heapq.heappushpop(low, -x)
        heapq.heappush(high, moved)
        below, above = below + x - moved, above + moved
        if len(high) > len(low):
            moved = heapq.heappop(high)
            heapq.heappush(low, -moved)
            below, above = below + moved, above - moved
        yield above - below - low[0] * (len(low) - len(high))


def divided(opens: list[int], closes: list[int], least: int = 28, price: int = 10) -> list[int]:
    """Where periods of at least ``least`` days start, at the lowest cost.

    The cost is the distance of all opening and closing times from their
    period's medians, plus ``price`` times the undivided series' mean distance
    per day for each period after the first.  Equal costs go to fewer periods,
    then to earlier starts.  Fewer days are one period.
    """
    n = len(opens)
    if n < 2 * least:
        return [0]
    costs = lambda i: [a + b for a, b in zip(deviations(opens[i:]), deviations(closes[i:]))]
    whole = costs(0)
    # Times n, all costs are whole numbers, so ties are exact.
    extra = price * whole[-1]
    best: list[tuple[int, int, int] | None] = [None] * n + [(-extra, 0, n)]
    for i in [*range(n - least, least - 1, -1), 0]:
        own = costs(i) if i else whole
        best[i] = min((n * own[j - i - 1] + extra + best[j][0], best[j][1] + 1, j)
                      for j in range(i + least, n + 1) if best[j])
    starts = [0]
    while best[starts[-1]][2] < n:
        starts.append(best[starts[-1]][2])
    return starts


def hours_changes(readings: DataFrame, least: int = 28, price: int = 10) -> DataFrame:
    """One row per airport, upper-cased checkpoint and period: its first and last
    local date, its days, and the median minutes of the day when it opens and
    closes.  Days without a standard wait are skipped, as are NULL names."""
    ship_package(readings.sparkSession)
    local = to_local("time", "timezone")
    days = (readings.where("checkpoint IS NOT NULL AND wait_time IS NOT NULL")
            .select("airport", schedule_key("checkpoint").alias("checkpoint"), F.to_date(local).alias("day"),
                    (F.hour(local) * 60 + F.minute(local)).alias("minute"))
            .groupBy("airport", "checkpoint", "day").agg(F.min("minute").alias("open"), F.max("minute").alias("close")))

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        day, opens, closes = (rows[c].tolist() for c in ("day", "open", "close"))
        starts = divided(opens, closes, least, price)
        return pd.DataFrame([(rows["airport"].iloc[0], rows["checkpoint"].iloc[0], day[a], day[b - 1], b - a,
                              float(np.median(opens[a:b])), float(np.median(closes[a:b])))
                             for a, b in zip(starts, [*starts[1:], len(day)])],
                            columns=["airport", "checkpoint", "valid_from", "valid_to", "days", "open_minute", "close_minute"])

    return days.groupBy("airport", "checkpoint").applyInPandas(periods, PERIODS)
