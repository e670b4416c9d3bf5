"""UTC, epoch-aligned periods that do not depend on the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"microsecond": 1, "millisecond": 1000, "second": 1_000_000,
          "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
          "week": 7 * 86_400_000_000}

DAY_US = MICROS["day"]


def period_micros(period: str | int) -> int:
    """Length of a period such as ``"1 hour"`` or ``"10 minutes"`` in microseconds."""
    if isinstance(period, int):
        return period
    m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", period.lower())
    if not m or m.group(2) not in MICROS:
        raise ValueError(f"unsupported period {period!r}")
    size = int(m.group(1)) * MICROS[m.group(2)]
    if size <= 0:
        raise ValueError(f"period must be positive: {period!r}")
    return size


def period_index(ts: Column, period: str | int) -> Column:
    """Index of the half-open, epoch-aligned period holding ``ts``."""
    size = period_micros(period)
    micros = F.unix_micros(ts)
    # Exact floor division: the dividend is a multiple of the divisor.
    return ((micros - F.pmod(micros, F.lit(size))) / F.lit(size)).cast("bigint")


def period_start(ts: Column, period: str | int) -> Column:
    """Start of the half-open, epoch-aligned UTC period holding ``ts``."""
    size = period_micros(period)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def index_start(index: Column, period: str | int) -> Column:
    """Start timestamp of the period with the given index."""
    return F.timestamp_micros(index * F.lit(period_micros(period)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(period_index(ts, DAY_US).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond precision, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def utc_wall_clock(ts: Column) -> Column:
    """An instant as UTC wall-clock time (TIMESTAMP_NTZ), for formatting in UTC."""
    return F.convert_timezone(None, F.lit("UTC"), ts)
