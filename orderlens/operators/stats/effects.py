"""Ridge-penalised additive effects of two crossed factors, one of them high-cardinality.

Given the low-cardinality effects, each high-cardinality effect has a closed form. Substituting
it leaves a small linear system, which the conjugate gradient method solves in a few scans of a
table with one row per high-cardinality level. Those levels are never collected to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.frames import (
    collect_bounded,
    should_inline,
    create_local_dataframe,
    with_lookup_column,
)
from orderlens.functions.measures import look_up
from orderlens.operators.stats.features import MAX_LEVELS
from orderlens.operators.stats.logistic import FitError
from orderlens.sources.scratch import materialize


def two_way_effects(
    df: DataFrame,
    value_col: str,
    high_cardinality_col: str,
    low_cardinality_col: str,
    penalty: float,
    tolerance: float = 1e-5,
    max_iter: int = 200,
) -> tuple[DataFrame, DataFrame]:
    """Decompose ``value_col`` into its mean and per-factor effects, accurate to ``tolerance``.

    The effects minimise the squared errors plus ``penalty`` times the squared effects. Returns
    a DataFrame of ``key``, ``observations`` and ``effect`` for each factor, high-cardinality
    first. Input columns must be non-null. Triggers Spark jobs and raises ``FitError`` if the
    solver does not converge.
    """
    if penalty <= 0:
        raise ValueError("Without a positive penalty the effects are not unique")
    key_stats_df = materialize(
        df.groupBy(
            F.col(high_cardinality_col).alias("key"),
            F.col(low_cardinality_col).alias("level"),
        )
        .agg(F.count("*").alias("n"), F.sum(value_col).alias("total"))
        .groupBy("key")
        .agg(
            F.sum("n").alias("observations"),
            F.sum("total").alias("own_total"),
            F.collect_list(F.struct("level", "n", "total")).alias("cells"),
        )
    )
    level_stats_df = (
        key_stats_df.select(F.inline("cells"))
        .groupBy("level")
        .agg(F.sum("n"), F.sum("total"))
    )
    totals = sorted(
        collect_bounded(level_stats_df, MAX_LEVELS, f"{low_cardinality_col} levels"),
        key=lambda t: -t[1],
    )
    levels = [level for level, _, _ in totals]
    counts = np.array([n for _, n, _ in totals], dtype=np.int64)
    sums = np.array([total for _, _, total in totals], dtype=float)
    mean = float(sums.sum() / max(counts.sum(), 1))

    penalised_count = F.col("observations") + penalty
    unadjusted = (F.col("own_total") - F.col("observations") * mean) / penalised_count
    explained = F.col("explained") / penalised_count

    def apply_effects(effects: np.ndarray) -> DataFrame:
        return _with_explained(key_stats_df, dict(zip(levels, effects.tolist())))

    def sum_by_level(stats_df: DataFrame, value_expr: Column) -> np.ndarray:
        """Sum a per-key expression for each level, weighted by observation count."""
        cells_df = stats_df.withColumn("value", value_expr).selectExpr(
            "value", "inline(cells)"
        )
        level_sums = dict(
            cells_df.groupBy("level").agg(F.expr("sum(n * value)")).collect()
        )
        return np.array([level_sums[level] for level in levels])

    # The matrix is diagonally dominant by at least the penalty, so the error in any effect is
    # bounded by the largest residual divided by the penalty.
    effects = _conjugate_gradients(
        multiply=lambda v: (counts + penalty) * v
        - sum_by_level(apply_effects(v), explained),
        target=sums - counts * mean - sum_by_level(key_stats_df, unadjusted),
        diagonal=counts + penalty,
        max_residual=tolerance * penalty,
        max_iter=max_iter,
    )
    return (
        apply_effects(effects).select(
            "key", "observations", (unadjusted - explained).alias("effect")
        ),
        create_local_dataframe(
            df.sparkSession,
            zip(levels, counts.tolist(), effects.tolist()),
            "key string, observations bigint, effect double",
        ),
    )


def _with_explained(key_stats_df: DataFrame, effects: dict[str, float]) -> DataFrame:
    """Add ``explained``, the sum of the low-cardinality effects over each key's observations."""

    def add_cell_effect(acc: Column, cell: Column) -> Column:
        return acc + cell["n"] * look_up(effects, "double", cell["level"])

    if should_inline(effects):
        return key_stats_df.withColumn(
            "explained", F.aggregate("cells", F.lit(0.0), add_cell_effect)
        )
    cells_df = key_stats_df.selectExpr("key", "inline(cells)")
    cells_df = with_lookup_column(cells_df, "effect", effects, "double", F.col("level"))
    return key_stats_df.join(
        cells_df.groupBy("key").agg(F.expr("sum(n * effect) AS explained")), "key"
    )


def _conjugate_gradients(
    multiply: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    diagonal: np.ndarray,
    max_residual: float,
    max_iter: int,
) -> np.ndarray:
    solution = np.zeros_like(target)
    residual = target
    direction = residual / diagonal
    for _ in range(max_iter):
        if np.abs(residual).max(initial=0) <= max_residual:
            return solution
        residual_norm_sq = residual @ (residual / diagonal)
        matvec = multiply(direction)
        step_size = residual_norm_sq / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        direction = (
            residual / diagonal
            + direction * (residual @ (residual / diagonal)) / residual_norm_sq
        )
    raise FitError(f"The effects did not converge within {max_iter} iterations")
