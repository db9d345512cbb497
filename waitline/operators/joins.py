"""Join helpers: broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every task.  Schedules, rule
# tables, feed lookups and per-day summaries are far below it.
BROADCAST_ROW_LIMIT = 200_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``limit`` rows.

    The check runs a count of ``df`` only (a table small by design);
    above the limit the plain DataFrame is returned and Catalyst/AQE choose a
    shuffle join instead.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
