"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline.session import checkpoint_root

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, **options: str) -> DataFrame:
    """``df`` written as a table in the shared folder, with the writer's
    ``options``, and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what led up to them.  The table stays in the job's shared folder until
    whoever owns that folder clears it.
    """
    root = checkpoint_root(df.sparkSession).rstrip("/")
    path = f"{root}/tables/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh(df: DataFrame, name: str) -> str:
    """A column name based on ``name`` that ``df`` doesn't have."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def word_count(text: Column) -> Column:
    """Words of a text; none in NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for a row, however often and
    deep in higher-order functions the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
