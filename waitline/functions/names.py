"""Checkpoint-name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waitline.functions.clock import col_


def squish(c: str | Column) -> Column:
    """Collapse runs of any Unicode white space (no-break space included) to
    one space and trim.  Plain ``\\s`` would miss U+00A0."""
    return F.trim(F.regexp_replace(col_(c), r"(?U)\s+", " "))


def schedule_key(c: str | Column) -> Column:
    """Key used to match readings to opening hours: upper case, spaces kept."""
    return F.upper(col_(c))
