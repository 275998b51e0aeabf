"""Calendar helpers: UTC dates, ISO weeks, Monday weeks and fiscal years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = _col(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """The instant at which a date starts in UTC."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * 86_400)


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number (1-53) of a date."""
    return F.weekofyear(_col(d))


def week_start(d: Column | str) -> Column:
    """Monday on or before a date."""
    c = _col(d)
    return F.date_sub(c, (F.dayofweek(c) + 5) % 7)


def fiscal_year(d: Column | str) -> Column:
    """April-March fiscal year label ``YYYY-YY``: 2025-03-31 is ``2024-25``."""
    y = F.year(F.add_months(_col(d), -3))
    return F.format_string("%d-%02d", y, (y + 1) % 100)


def fiscal_year_start(d: Column | str) -> Column:
    """1 April of the fiscal year holding a date."""
    y = F.year(F.add_months(_col(d), -3))
    return F.make_date(y, F.lit(4), F.lit(1))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
