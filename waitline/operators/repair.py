"""Rule-driven history repair.

Each operator returns the repaired table and a matched-row count per rule,
so counts can be checked before anything is written.  Rewrites never modify
a table in place: the job writes a new version and leaves the old one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitline import schemas
from waitline.functions.rows import with_row_index
from waitline.operators.joins import small_side

KEY = ["airport", "checkpoint", "datetime"]


class RepairError(ValueError):
    """A rule set that would make the rewrite ambiguous."""


def dedupe_readings(readings: DataFrame, order_col: str | None = None):
    """One row per (airport, checkpoint, datetime), NULL-safe: the lowest
    ``wait_time`` (NULLs last), then ``order_col`` when given, then the other
    columns in order.

    Few keys repeat, so choosing or counting before the shuffle would sort or
    hold nearly every row of a scan task, which can be a row group of millions.
    Rows go to their key's task first.  Returns ``(deduped, report)`` with rows
    removed and groups affected.
    """
    order = [F.col("wait_time").asc_nulls_last()]
    if order_col:
        order.append(F.col(order_col).asc_nulls_last())
    # Any tied row may be kept; the remaining columns make the choice total,
    # so reruns (and retried tasks) keep the same row.
    order += [F.col(c).asc_nulls_last() for c in readings.columns
              if c not in (*KEY, "wait_time", order_col)]
    w = Window.partitionBy(*KEY).orderBy(*order)
    dealt = readings.repartition(*KEY)
    kept = dealt.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    report = dealt.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("rows_removed"),
        F.count(F.lit(1)).alias("groups_affected"))
    return kept, report


def relabel_by_position(readings: DataFrame, airport: str, name: str, labels: Sequence[str],
                        order_cols: Sequence[str], start=None, end=None):
    """Split a collapsed checkpoint name back into its real checkpoints.

    Within each poll (airport, datetime) the rows named ``name`` are numbered
    by ``order_cols``; when a poll holds exactly ``len(labels)`` such rows,
    row *i* takes ``labels[i]``.  Polls with another count are left unchanged
    (they are incomplete, so position means nothing).  Returns
    ``(relabelled, report)``.
    """
    hit = (F.col("airport") == airport) & (F.col("checkpoint") == name)
    if start is not None:
        hit = hit & (F.col("datetime") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        hit = hit & (F.col("datetime") <= F.lit(end).cast("timestamp_ntz"))
    hit = F.coalesce(hit, F.lit(False))
    target = readings.where(hit)
    rest = readings.where(~hit)
    poll = Window.partitionBy("airport", "datetime")
    ordered = poll.orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    t = (target.withColumn("_pos", F.row_number().over(ordered))
         .withColumn("_cnt", F.count(F.lit(1)).over(poll)))
    lab = F.array(*[F.lit(x) for x in labels])
    complete = F.col("_cnt") == len(labels)
    t = t.withColumn("checkpoint", F.when(complete, F.element_at(lab, F.col("_pos").cast("int")))
                     .otherwise(F.col("checkpoint")))
    report = t.agg(F.count_if(complete).alias("rows_relabelled"),
                   F.count_if(~complete).alias("rows_left"))
    out = rest.unionByName(t.drop("_pos", "_cnt"))
    return out, report


RULE_SCHEMA = ("airport string, from_checkpoint string, to_airport string, "
               "to_checkpoint string, start timestamp_ntz, end timestamp_ntz")


def _check_rule_overlap(rules: DataFrame) -> None:
    a, b = rules.alias("a"), rules.alias("b")
    lo = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    cond = ((F.col("a.rule_id") < F.col("b.rule_id")) & (F.col("a.airport") == F.col("b.airport"))
            & (F.col("a.from_checkpoint") == F.col("b.from_checkpoint"))
            & (F.coalesce(F.col("a.start"), lo) <= F.coalesce(F.col("b.end"), hi))
            & (F.coalesce(F.col("b.start"), lo) <= F.coalesce(F.col("a.end"), hi)))
    clash = a.join(b, cond).select("a.rule_id", "b.rule_id").limit(1).collect()
    if clash:
        raise RepairError(f"rules {clash[0][0]} and {clash[0][1]} overlap")


def remap_keys(readings: DataFrame, rules: DataFrame):
    """Rename checkpoints or move them to another airport by rule.

    A rule matches rows of its airport and exact ``from_checkpoint`` whose
    ``datetime`` lies in [start, end] (NULL is unbounded).  Rules apply once,
    never chained; overlapping rules are rejected before any row is read.
    Returns ``(remapped, counts)``; counts has one row per rule.
    """
    rules = with_row_index(rules, "rule_id")
    _check_rule_overlap(rules)
    r = rules.select(F.col("rule_id"), F.col("airport").alias("_ra"),
                     F.col("from_checkpoint").alias("_rf"), F.col("to_airport").alias("_ta"),
                     F.col("to_checkpoint").alias("_tc"), F.col("start").alias("_rs"),
                     F.col("end").alias("_re"))
    cond = ((F.col("airport") == F.col("_ra")) & (F.col("checkpoint") == F.col("_rf"))
            & (F.col("_rs").isNull() | (F.col("datetime") >= F.col("_rs")))
            & (F.col("_re").isNull() | (F.col("datetime") <= F.col("_re"))))
    j = readings.join(small_side(r), cond, "left")
    matched = F.col("rule_id").isNotNull()
    out = (j.withColumn("airport", F.when(matched, F.col("_ta")).otherwise(F.col("airport")))
           .withColumn("checkpoint", F.when(matched, F.col("_tc")).otherwise(F.col("checkpoint"))))
    counts = rules.join(j.where(matched).groupBy("rule_id").agg(F.count(F.lit(1)).alias("n")),
                        "rule_id", "left").select(
        "rule_id", "airport", "from_checkpoint", "to_airport", "to_checkpoint", "start", "end",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    return out.select(*readings.columns), counts


def purge_rows(readings: DataFrame, rules: Sequence[tuple[str, Column]]):
    """Delete rows for which any rule predicate is true; a NULL predicate
    keeps the row.  Returns ``(remaining, counts)`` with rows matched per
    rule, computed in one pass."""
    preds = [(name, F.coalesce(p, F.lit(False))) for name, p in rules]
    drop = F.lit(False)
    for _, p in preds:
        drop = drop | p
    counts = readings.agg(*[F.count_if(p).alias(name) for name, p in preds])
    counts = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).cast("long").alias("n"))
        for name, _ in preds])).alias("c")).select("c.*")
    return readings.where(~drop), counts


def default_purge_rules() -> list[tuple[str, Column]]:
    """NULL names, blank names, and one frozen period of a dead series."""
    return [
        ("null_checkpoint", F.col("checkpoint").isNull()),
        ("blank_checkpoint", F.trim(F.col("checkpoint")) == ""),
        ("mia_8_frozen", (F.col("airport") == "MIA") & (F.col("checkpoint") == "8")
         & (F.col("datetime") >= F.lit("2025-06-01 00:00:00").cast("timestamp_ntz"))
         & (F.col("datetime") < F.lit("2025-06-03 00:00:00").cast("timestamp_ntz"))),
    ]


PATCH_SCHEMA = "airport string, checkpoint string, datetime timestamp_ntz, column string, value int"


def spike_patches(readings: DataFrame, ceiling: int = 120) -> DataFrame:
    """Patches that null every standard value above ``ceiling``."""
    return readings.where(F.col("wait_time") > ceiling).select(
        *KEY, F.lit("wait_time").alias("column"), F.lit(None).cast("int").alias("value"))


def patch_cells(readings: DataFrame, patches: DataFrame):
    """Set (or NULL) named lane cells on every row whose exact key matches a
    patch.  Identical patches count once; two different patches for one cell
    fail the job.  Returns ``(patched, counts)`` with rows matched per patch.
    """
    p = patches.where(F.col("airport").isNotNull() & F.col("checkpoint").isNotNull()
                      & F.col("datetime").isNotNull()).distinct()
    bad = p.groupBy(*KEY, "column").count().where("count > 1").limit(1).collect()
    if bad:
        raise RepairError(f"two patches for one cell: {tuple(bad[0])[:4]}")
    unknown = p.select("column").distinct().where(~F.col("column").isin(*schemas.LANES))
    if unknown.limit(1).collect():
        raise RepairError("patches may only set lane columns")
    wide = p.groupBy(*KEY).agg(*[
        F.max(F.when(F.col("column") == lane, F.struct(F.col("value").alias("v")))).alias(f"_p_{lane}")
        for lane in schemas.LANES])
    wide = wide.select(*[F.col(k).alias(f"_k_{k}") for k in KEY], *[f"_p_{lane}" for lane in schemas.LANES])
    on = None
    for k in KEY:
        c = F.col(k) == F.col(f"_k_{k}")
        on = c if on is None else on & c
    j = readings.join(small_side(wide), on, "left")
    for lane in schemas.LANES:
        pc = F.col(f"_p_{lane}")
        j = j.withColumn(lane, F.when(pc.isNotNull(), pc["v"].cast("int")).otherwise(F.col(lane)))
    out = j.select(*readings.columns)
    # Only rows whose key has a patch are counted: a semi-join against the
    # (small) patch keys, so the whole table is never grouped by key.
    matched = readings.join(small_side(p.select(*KEY).distinct()), KEY, "left_semi")
    key_counts = matched.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    counts = p.join(key_counts, KEY, "left").select(
        *KEY, "column", "value", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    return out, counts
