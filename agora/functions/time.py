"""Timestamp helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_second(col: Column) -> Column:
    """Round a timestamp to the nearest whole second, half a second rounding up."""
    return F.date_trunc("second", F.timestamp_add("MILLISECOND", F.lit(500), col))


def add_days(col: Column, days: int | Column) -> Column:
    """``col`` plus whole days of 24 hours, whatever the session time zone."""
    hours = (days if isinstance(days, Column) else F.lit(days)) * F.lit(24)
    return F.timestamp_add("HOUR", hours, col)


MICROS_PER_DAY = 86_400_000_000


def utc_day(col: Column) -> Column:
    """The UTC calendar day of a timestamp as ``yyyy-MM-dd``, whatever the session time zone."""
    days = F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


def utc(ts: str) -> Column:
    """A UTC timestamp literal from ``YYYY-MM-DD HH:MM:SS``."""
    return F.to_timestamp(F.lit(ts + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
