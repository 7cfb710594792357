"""P-values and deterministic random sampling."""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smaller p-values are reported as 0 because their digits are not meaningful.
MIN_P_VALUE = 1e-12

# Above this many degrees of freedom, the normal approximation gives a more accurate t tail.
_NORMAL_APPROX_MIN_DOF = 1e8

# Apache Commons Math ships with Spark.
_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"

_UNIFORM_BITS = 53

# P(X <= k) for a Poisson variable with mean 1; the mass beyond the last entry is below 1e-12.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(15)))


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value of a standard normal statistic."""
    return _zero_tiny_p_value(
        _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))
    )


def student_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of Student's t. Degrees of freedom may be fractional."""
    p_value = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, F.lit(0.5)
    )
    return F.when(dof > _NORMAL_APPROX_MIN_DOF, normal_p_value(t)).otherwise(
        _zero_tiny_p_value(p_value)
    )


def uniform_draw(seed: int, *key_columns: Column | str) -> Column:
    """Return a uniform value in [0, 1) determined only by the seed and the row's key columns.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *key_columns), 64 - _UNIFORM_BITS
    )
    return bits / float(2**_UNIFORM_BITS)


def poisson_weight(uniform_col: str) -> Column:
    """Convert a column of uniform samples to Poisson samples with mean 1."""
    when_clauses = " ".join(
        f"WHEN `{uniform_col}` < {threshold!r}D THEN {k}"
        for k, threshold in enumerate(_POISSON_CDF)
    )
    return F.expr(f"CASE {when_clauses} ELSE {len(_POISSON_CDF)} END")


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    qualified_name = F.lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}")
    return F.try_reflect(qualified_name, F.lit(method_name), *args).cast("double")


def _zero_tiny_p_value(p_value: Column) -> Column:
    return F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)
