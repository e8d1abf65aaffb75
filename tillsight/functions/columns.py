"""Column expressions: text clean-up, missing numbers, calendar and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "EDGE_WHITESPACE", "strip_edges", "nan_to_null", "zero_if_missing", "is_present",
    "utc_date", "week_ending_sunday", "micros_between", "seconds_between",
    "round_half_even", "trunc_toward_zero", "days_interval", "seconds_interval",
    "whole_second", "round_seconds_2dp",
]

# Edge white space removed from codes, descriptions and reader lines:
# space, tab, carriage return and line feed.
EDGE_WHITESPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def strip_edges(c: Column | str) -> Column:
    """Remove edge white space; ``trim`` alone would leave tabs and CR."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, EDGE_WHITESPACE, "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN is a missing measure; make it NULL so aggregates skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def zero_if_missing(c: Column | str) -> Column:
    return F.coalesce(F.nanvl(_col(c), F.lit(0.0)), F.lit(0.0))


def is_present(c: Column | str) -> Column:
    """Not NULL and not NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp; sessions run in UTC (see ``session.prepare``)."""
    return F.to_date(_col(ts))


def week_ending_sunday(d: Column | str) -> Column:
    """The Sunday on or after a date: weeks run Monday to Sunday."""
    return F.next_day(F.date_sub(_col(d), 1), "Sun")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Fractional seconds from start to end."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def round_half_even(c: Column | str, scale: int = 0) -> Column:
    return F.bround(_col(c), scale)


def trunc_toward_zero(c: Column | str) -> Column:
    """Integer part of a double, as a bigint."""
    return _col(c).cast("bigint")


def days_interval(days: int) -> Column:
    return F.make_dt_interval(F.lit(days))


def seconds_interval(seconds: float) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def whole_second(ts: Column | str) -> Column:
    return F.date_trunc("second", _col(ts))


def round_seconds_2dp(micros: Column | str) -> Column:
    """Microseconds to seconds, rounded half-even to 2 places in exact decimal."""
    return F.bround(_col(micros).cast("decimal(20,0)") / F.lit(1_000_000), 2).cast("double")
