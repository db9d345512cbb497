"""Names for the rows of incomplete polls after a feed's names collapsed into one.

In a complete poll, a row's position tells its checkpoint.  Where rows are missing,
position only tells the order, so several choices of checkpoints fit.  Each choice
is weighed by how well it continues the series of the complete polls.  A lane's wait
is expected at its usual value for the hour, plus what the nearest complete polls
before and after deviate from theirs; that deviation fades with their distance in
time.  How far waits stray from what is expected, and how often a lane has none, is
measured on the complete polls in the same way.  So a lane that one checkpoint never
reports says as much as a wait that only fits another.

Rows get a name only if one choice is clearly likelier than all others together.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitline import schemas
from waitline.functions.clock import epoch_seconds, to_local
from waitline.operators.joins import small_side

DAY = 86400
#: Polls further away than this, in seconds, don't tell what to expect.
REACH = 6 * 3600
#: A deviation fades by half in this many seconds.
HALF_LIFE = 3600
#: Logarithmic errors above this count as this: absurd values fit no checkpoint.
WORST = 1.0
POLL = ["airport", "datetime"]
SERIES = ["label", "lane"]


def numbered_polls(rows: DataFrame, order_col: str) -> DataFrame:
    """Add each row's position in its poll (``_pos``, from 0) and the number of
    rows of the poll (``_cnt``)."""
    poll = Window.partitionBy(*POLL)
    return rows.withColumns({"_pos": F.row_number().over(poll.orderBy(order_col)) - 1,
                             "_cnt": F.count(F.lit(1)).over(poll)})


def _lane_values(rows: DataFrame, label: Column) -> DataFrame:
    """One row per reading, possible label and lane, with the logarithm ``y`` of
    its wait (NULL without one)."""
    lanes = F.array(*[F.struct(F.lit(i).alias("lane"), F.log1p(F.greatest(F.col(c), F.when(F.col(c).isNotNull(), 0))).alias("y"))
                      for i, c in enumerate(schemas.LANES)])
    return rows.select(*POLL, "_pos", "_cnt", epoch_seconds("datetime").alias("at"),
                       F.hour(to_local("datetime", "timezone")).alias("hour"), label.alias("label"),
                       F.inline(lanes))


def _with_expected(values: DataFrame) -> DataFrame:
    """Add ``expected`` from the usual value and the nearest complete polls.

    Series are cut into days, and complete polls near midnight take part in both
    days, so no task holds a whole series.
    """
    known = F.col("known")
    first, last = (F.floor((F.col("at") + F.when(known, s * REACH).otherwise(0)) / DAY) for s in (-1, 1))
    spread = values.withColumn("day", F.explode(F.sequence(first, last)))
    seen = F.when(known & F.col("y").isNotNull(), F.struct("at", (F.col("y") - F.col("usual")).alias("off")))
    series = Window.partitionBy(*SERIES, "airport", "day")
    # RANGE, not ROWS: other rows of the same moment are no neighbours.  What comes after is what came before in
    # reversed time: a frame that ends with its row is carried on, one that starts with it is read anew for each row.
    before, after = (F.last(seen, ignorenulls=True).over(series.orderBy(at).rangeBetween(Window.unboundedPreceding, -1))
                     for at in (F.col("at"), -F.col("at")))
    out = spread.withColumns({"_b": before, "_a": after}).where(F.col("day") == F.floor(F.col("at") / DAY))
    weight = {s: F.coalesce(F.pow(F.lit(0.5), F.abs(F.col("at") - F.col(f"{s}.at")) / HALF_LIFE), F.lit(0.0)) for s in ("_b", "_a")}
    carried = sum(w * F.coalesce(F.col(f"{s}.off"), F.lit(0.0)) for s, w in weight.items())
    return out.withColumn("expected", F.col("usual") + carried / F.greatest(F.lit(1.0), weight["_b"] + weight["_a"])).drop("_b", "_a")


def _choices(count: int, labels: int) -> Column:
    """Every choice of ``count`` labels in order, with its total cost.  ``costs``
    holds the cost of each position and label."""
    return F.array(*[F.struct(reduce(lambda a, b: a + b, [F.col("costs")[pos * labels + label] for pos, label in enumerate(c)]).alias("cost"),
                              F.array(*map(F.lit, c)).alias("chosen")) for c in combinations(range(labels), count)])


def label_incomplete_polls(polls: DataFrame, labels: Sequence[str], certainty: float = 0.95):
    """Name the rows of :func:`numbered_polls`, all of one collapsed checkpoint.

    ``labels`` are the real checkpoints in the feed's order.  Complete polls are
    named by position.  Polls with fewer rows are named where one choice has a
    probability of at least ``certainty``.  Other polls, and those with more rows
    than labels, keep the collapsed name.  ``polls`` is read several times, so it
    should be a stored table.  Returns the rows and a one-row report.
    """
    size = len(labels)
    known = _lane_values(polls.where(F.col("_cnt") == size), F.col("_pos")).withColumn("known", F.lit(True))
    every = F.explode(F.array(*map(F.lit, range(size))))
    partial = polls.where(F.col("_cnt") < size)
    asked = _lane_values(partial.withColumn("_label", every), F.col("_label")).withColumn("known", F.lit(False))
    usual = known.groupBy(*SERIES, "hour").agg(F.percentile(F.round("y", 2), 0.5).alias("by_hour"))
    always = known.groupBy(*SERIES).agg(F.percentile(F.round("y", 2), 0.5).alias("by_day"),
                                        ((F.count_if(F.col("y").isNull()) + 0.5) / (F.count(F.lit(1)) + 1)).alias("absent"))
    values = known.unionByName(asked).join(small_side(usual), [*SERIES, "hour"], "left").join(small_side(always), SERIES)
    values = _with_expected(values.withColumn("usual", F.coalesce("by_hour", "by_day")))
    error = F.least(F.abs(F.col("y") - F.col("expected")), F.lit(WORST))
    spread = values.where("known").groupBy(*SERIES).agg(F.greatest(F.avg(error), F.lit(0.05)).alias("spread"))

    # Minus the logarithm of the likelihood, with errors spread as in a Laplace distribution.
    present = -F.log(1 - F.col("absent")) + F.coalesce(error / F.col("spread") + F.log(2 * F.col("spread")), F.lit(WORST))
    cost = F.when(F.col("y").isNull(), -F.log("absent")).otherwise(present)
    costs = values.where("NOT known").join(small_side(spread), SERIES).groupBy(*POLL, "_cnt", "_pos", "label").agg(F.sum(cost).alias("cost"))
    costs = costs.groupBy(*POLL, "_cnt").agg(F.map_from_entries(F.collect_list(
        F.struct((F.col("_pos") * size + F.col("label")).cast("int"), "cost"))).alias("costs"))
    choices = reduce(lambda a, n: a.when(F.col("_cnt") == n, _choices(n, size)), range(2, size), F.when(F.col("_cnt") == 1, _choices(1, size)))
    costs = costs.withColumn("choices", choices).withColumn("best", F.array_min("choices"))
    odds = F.aggregate("choices", F.lit(0.0), lambda total, c: total + F.exp(F.col("best.cost") - c["cost"]))
    sure = costs.where(1 / odds >= certainty).select(*POLL, F.posexplode("best.chosen").alias("_pos", "_chosen"))

    named = polls.join(sure, [*POLL, "_pos"], "left")
    label = F.when(F.col("_cnt") == size, F.col("_pos")).otherwise(F.col("_chosen"))
    named = named.withColumn("checkpoint", F.coalesce(F.get(F.array(*map(F.lit, labels)), label), "checkpoint"))
    report = named.agg(F.count_if(F.col("_cnt") == size).alias("by_position"), F.count("_chosen").alias("by_series"),
                       F.count_if((F.col("_cnt") != size) & F.col("_chosen").isNull()).alias("rows_left"))
    return named.select(*polls.columns), report
