"""Arithmetic on ``timestamp_ntz`` columns. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def seconds_between(start: str, end: str) -> Column:
    """Return the signed whole seconds from ``start`` to ``end``."""
    return F.expr(f"CAST(`{end}` - `{start}` AS bigint)")


def hours_between(start: str, end: str) -> Column:
    """Return the signed fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def days_between(start: str, end: str) -> Column:
    """Return the signed fractional days from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def exact_days_between(start: str, end: str) -> Column:
    """Return fractional days with sub-second precision. Slower than ``days_between``."""
    return (
        F.expr(f"double(CAST(`{end}` - `{start}` AS decimal(18,6)))") / SECONDS_PER_DAY
    )


def date_of(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.expr(f"CAST(`{timestamp_col}` AS date)")


def month_label(timestamp_col: str) -> Column:
    """Format as ``YYYY-MM``. Avoids ``date_format``, which converts via the session time zone."""
    return F.expr(f"left(CAST(CAST(`{timestamp_col}` AS date) AS string), 7)")


def month_number(label: str) -> Column:
    """Convert a ``YYYY-MM`` label to an index in which consecutive months differ by one."""
    return F.expr(f"int(left(`{label}`, 4)) * 12 + int(right(`{label}`, 2))")


def iso_weekday(timestamp_col: str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_of(timestamp_col)) + 1
