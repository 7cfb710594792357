"""Strict parsing of raw strings into timestamps and numbers.

Spark's casts are lenient: they accept ``2023-1-5``, ``1e3`` and ``+7``. Exports use one format
per type and anything else is likely corrupt, so values that do not match that format are treated
as unparseable and become null. Leading and trailing spaces are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
MONEY_PATTERN = "-?[0-9]{1,12}(?:[.][0-9]{1,2})?"
INTEGER_PATTERN = "-?[0-9]{1,9}"


def read_time(column: str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` as ``timestamp_ntz``, returning null for invalid dates."""
    return _cast_if_matches(column, TIMESTAMP_PATTERN, "timestamp_ntz")


def read_money(column: str) -> Column:
    """Parse a signed amount with up to twelve integer digits and two decimals as a decimal."""
    return _cast_if_matches(column, MONEY_PATTERN, "decimal(18,2)")


def read_whole(column: str) -> Column:
    """Parse a signed integer of up to nine digits."""
    return _cast_if_matches(column, INTEGER_PATTERN, "int")


def _cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    return F.expr(
        rf"CASE WHEN `{column}` RLIKE r'^ *{pattern} *\z' THEN try_cast(`{column}` AS {data_type}) END"
    )
