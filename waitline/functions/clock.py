"""Time handling: UTC to local wall clock, time of day, weekday, buckets.

Readings hold naive UTC instants; schedules hold naive local wall clock.
All time-of-day logic works on integer seconds since midnight, computed
after the zone conversion, so daylight saving can never produce an invalid
local time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400

# Weekday names as produced by the EEE pattern, Sunday first.
WEEKDAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
WORKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri"]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_local(ts: str | Column, tz: str | Column) -> Column:
    """Naive UTC instant to the naive wall clock of zone ``tz`` (DST applied)."""
    tz_col = F.lit(tz) if isinstance(tz, str) and "/" in tz else col_(tz)
    return F.convert_timezone(F.lit("UTC"), tz_col, col_(ts))


def seconds_of_day(ts: str | Column) -> Column:
    t = col_(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def weekday_name(ts_or_date: str | Column) -> Column:
    """Three-letter English weekday name, ``Sun`` .. ``Sat``."""
    return F.date_format(col_(ts_or_date), "EEE")


def weekday_index(name: str | Column) -> Column:
    """0 for Sunday .. 6 for Saturday, NULL for anything else."""
    return F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), col_(name)) - 1


def bucket_seconds(sec: str | Column, minutes: int = 15, mode: str = "ceil",
                   wrap: bool = True) -> Column:
    """Time-of-day bucket in seconds.

    ``ceil`` rounds up and leaves a time on a boundary where it is; with
    ``wrap`` the 24:00 bucket becomes 00:00 (the weekday is not changed).
    ``floor`` rounds down.
    """
    s = col_(sec)
    width = minutes * 60
    if mode == "ceil":
        b = F.ceil(s / F.lit(width)).cast("long") * width
    elif mode == "floor":
        b = F.floor(s / F.lit(width)).cast("long") * width
    else:
        raise ValueError(f"unknown bucket mode {mode!r}")
    return F.pmod(b, F.lit(DAY_SECONDS)) if wrap else b


def format_hms(sec: str | Column) -> Column:
    s = col_(sec)
    return F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"),
                           ((s % 3600) / 60).cast("int"), (s % 60).cast("int"))


def format_hm(sec: str | Column) -> Column:
    s = col_(sec)
    return F.format_string("%02d:%02d", (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"))


def format_12h(sec: str | Column) -> Column:
    """``07:45 AM`` style label of a time of day in seconds."""
    s = F.pmod(col_(sec), F.lit(DAY_SECONDS))
    h = (s / 3600).cast("int")
    m = ((s % 3600) / 60).cast("int")
    h12 = F.when(F.pmod(h, F.lit(12)) == 0, F.lit(12)).otherwise(F.pmod(h, F.lit(12)))
    return F.format_string("%02d:%02d %s", h12, m, F.when(h < 12, "AM").otherwise("PM"))


def parse_hm(text: str | Column) -> Column:
    """``HH:MM`` text to seconds since midnight; NULL when malformed."""
    t = F.trim(col_(text))
    ok = t.rlike(r"^\d{1,2}:\d{2}$")
    h = F.split(t, ":").getItem(0).try_cast("int")
    m = F.split(t, ":").getItem(1).try_cast("int")
    return F.when(ok & (h <= 24) & (m < 60), h * 3600 + m * 60)


def floor_minute(ts: str | Column) -> Column:
    return F.date_trunc("minute", col_(ts)).cast("timestamp_ntz")


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970 of a naive UTC timestamp."""
    return F.unix_seconds(col_(ts).cast("timestamp"))


def epoch_minutes(ts: str | Column) -> Column:
    """Floored epoch minutes; differences count minute boundaries crossed."""
    return F.floor(epoch_seconds(ts) / 60).cast("long")
