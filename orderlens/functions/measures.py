"""Flags, ratios and totals with consistent handling of nulls and empty groups."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,2)"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null, so the mean is a rate."""
    return F.when(condition, 1).otherwise(0)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if none are given."""
    return reduce(operator.or_, conditions, F.lit(False))


def money_total(amount: Column | str) -> Column:
    """Sum an amount as an exact decimal, returning 0 for empty or all-null input."""
    return F.zeroifnull(F.sum(amount)).cast(TOTAL_TYPE)


def count_total(count: Column | str) -> Column:
    """Sum a column of counts, returning 0 for empty or all-null input."""
    return F.zeroifnull(F.sum(count))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either operand is null."""
    return F.zeroifnull(F.try_divide(numerator, denominator))


def varies(value: Column | str) -> Column:
    """Return whether a group has at least two distinct values.

    Variance is unreliable here: merging partial aggregates introduces floating-point error even
    for a constant column.
    """
    return F.min(value) < F.max(value)


def look_up(mapping: Mapping[str, Any], value_type: str, key: Column | str) -> Column:
    """Look up each row's key in a small mapping, returning null if it is missing.

    The mapping becomes a single map literal, which Spark scans linearly. Its values are not
    embedded in the generated code, so rerunning a query with new values needs no recompilation.
    """
    map_literal = F.from_json(F.lit(json.dumps(mapping)), f"map<string,{value_type}>")
    return F.try_element_at(map_literal, key)
