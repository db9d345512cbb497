"""Free-text and loosely typed JSON values to numbers and flags.

Feed fields are declared as strings and converted here, because a JSON
number and a quoted number must both be read, and because under ANSI mode a
plain cast of dirty text throws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waitline.functions.clock import col_


def num(c: str | Column) -> Column:
    """Text (or raw JSON scalar) to double; NULL when not a number."""
    return F.trim(col_(c)).try_cast("double")


def _says_true(c: str | Column) -> Column:
    # Changing letter case is slow, so it's left to texts that may need it.
    t = F.trim(col_(c))
    return (t == "true") | ((F.length(t) == 4) & (F.lower(t) == "true"))


def is_true(c: str | Column) -> Column:
    """JSON ``true`` (as text); anything else, NULL included, is false."""
    return F.coalesce(_says_true(c), F.lit(False))


def is_one(c: str | Column) -> Column:
    """Flag written as 1 (or true)."""
    return F.coalesce((num(c) == 1) | _says_true(c), F.lit(False))


def to_minutes_int(c: str | Column) -> Column:
    """Round half to even, then to int; NULL on overflow."""
    return F.bround(col_(c), 0).try_cast("int")


def seconds_to_minutes(c: str | Column) -> Column:
    return to_minutes_int(num(c) / 60.0)


def first_int(c: str | Column) -> Column:
    """First run of digits as an integer; NULL when there is none."""
    return F.nullif(F.regexp_extract(col_(c), r"(\d+)", 1), F.lit("")).try_cast("int")


def largest_int(c: str | Column) -> Column:
    """Largest integer in the text (``4-7 mins`` is 7); NULL without digits."""
    nums = F.transform(F.regexp_extract_all(col_(c), F.lit(r"(\d+)"), 1),
                       lambda x: x.try_cast("int"))
    return F.array_max(nums)


def after_last_dash(c: str | Column) -> Column:
    """Integer after the last ``-`` (``9-13`` is 13); the whole text without one."""
    return F.trim(F.substring_index(col_(c), "-", -1)).try_cast("int")


def after_slash(c: str | Column) -> Column:
    """First integer after the first ``/`` (``0 / 12 min`` is 12); NULL without one."""
    return F.nullif(F.regexp_extract(col_(c), r"/\D*(\d+)", 1), F.lit("")).try_cast("int")


def wait_text_minutes(c: str | Column, zero_tokens: tuple[str, ...] = ("no wait",)) -> Column:
    """Display text to minutes: a zero token is 0, else the first integer."""
    t = F.lower(F.trim(col_(c)))
    return F.when(t.isin(*zero_tokens), F.lit(0)).otherwise(first_int(c))
