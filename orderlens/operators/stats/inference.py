"""Significance tests, bootstrap confidence intervals and sampling using mergeable aggregates."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.distributions import (
    poisson_weight,
    student_p_value,
    uniform_draw,
)
from orderlens.functions.measures import varies

SIGNIFICANCE_LEVEL = 0.05
DEFAULT_SEED = 42


def welch_t_test(
    df: DataFrame,
    value_col: str,
    group_col: str,
    keys: Sequence[str] = (),
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run Welch's two-sided t-test on the difference in means, group 0 minus group 1.

    Returns ``n_0``, ``n_1``, ``mean_0``, ``mean_1``, the t-statistic, degrees of freedom, p-value
    and a significance flag. The test is skipped if either group has fewer than two values or
    both groups are constant.
    """
    samples = [
        F.when(F.col(group_col) == group, F.col(value_col)).cast("double")
        for group in (0, 1)
    ]
    moments_df = df.groupBy(*keys).agg(
        *(F.count(sample).alias(f"n_{i}") for i, sample in enumerate(samples)),
        *(F.avg(sample).alias(f"mean_{i}") for i, sample in enumerate(samples)),
        *(F.var_samp(sample).alias(f"var_{i}") for i, sample in enumerate(samples)),
        (varies(samples[0]) | varies(samples[1])).alias("varies"),
    )
    is_testable = F.expr("n_0 > 1 AND n_1 > 1 AND varies")
    difference = F.expr("mean_0 - mean_1")
    variance = F.expr("var_0 / n_0 + var_1 / n_1")
    dof_denominator = F.expr(
        "pow(var_0 / n_0, 2) / (n_0 - 1) + pow(var_1 / n_1, 2) / (n_1 - 1)"
    )
    return (
        moments_df.withColumns(
            {
                "t_stat": F.when(
                    is_testable, F.try_divide(difference, F.sqrt(variance))
                ),
                "degrees_of_freedom": F.when(
                    is_testable, F.try_divide(variance**2, dof_denominator)
                ),
            }
        )
        .withColumn(
            "p_value", student_p_value(F.col("t_stat"), F.col("degrees_of_freedom"))
        )
        .withColumn("significant", F.coalesce(F.col("p_value") < alpha, F.lit(False)))
        .drop("var_0", "var_1", "varies")
    )


def stratified_t_test(
    df: DataFrame,
    value_col: str,
    group_col: str,
    stratum_col: str,
    strata: Sequence | None = None,
) -> DataFrame:
    """Run ``welch_t_test`` per non-null stratum with data, optionally restricted to ``strata``."""
    valid_df = df.dropna(subset=[value_col, stratum_col])
    if strata is not None:
        valid_df = valid_df.filter(F.col(stratum_col).isin(*strata))
    return welch_t_test(valid_df, value_col, group_col, [stratum_col])


def group_mean_ci(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    id_col: str,
    confidence_level: float = 0.95,
    n_boot: int = 1000,
    seed: int = DEFAULT_SEED,
    n_buckets: int = 1024,
) -> DataFrame:
    """Compute ``n``, the exact ``mean`` and its percentile bootstrap interval per group.

    Rows are randomly assigned to ``n_buckets`` buckets, and each resample gives the buckets
    Poisson weights (Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012).
    The input is scanned once, and the resampling cost is independent of group size. All draws
    are deterministic given ``id_col`` and the seed.
    """
    bucket = F.floor(uniform_draw(seed, id_col) * n_buckets).alias("block")
    value = F.col(value_col).cast("double")
    resamples_df = (
        df.dropna(subset=value_col)
        .groupBy(*keys, bucket)
        .agg(
            F.count("*").alias("n"),
            F.sum(value).alias("total"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(n_boot))))
        .withColumn("draw", uniform_draw(seed, "block", "resample"))
        .withColumn("weight", poisson_weight("draw"))
        .groupBy(*keys, "resample")
        .agg(
            F.sum("n").alias("n"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.expr("sum(total) / sum(n) AS mean"),
            F.expr("try_divide(sum(weight * total), sum(weight * n)) AS resampled"),
        )
    )

    def compute_ci_bound(q: float) -> Column:
        """Return a quantile of the resampled means.

        The result is clamped to the data range to guard against floating-point error.
        """
        percentile = F.percentile("resampled", q)
        return F.least(F.greatest(percentile, F.min("lowest")), F.max("highest"))

    return resamples_df.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.max("mean").alias("mean"),
        compute_ci_bound((1 - confidence_level) / 2).alias("ci_low"),
        compute_ci_bound((1 + confidence_level) / 2).alias("ci_high"),
    )


def sample_rows(
    df: DataFrame, id_col: str, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``n`` rows uniformly, or all if there are fewer. ``id_col`` must be unique.

    Selects the rows with the smallest random draws. The row count is used to pre-filter the
    draws, so only slightly more than ``n`` rows reach the final sort. Triggers a Spark job.
    """
    # Oversample by ten standard deviations so the chance of fewer than n rows is below 1e-21.
    expected_count = n + 10 * math.sqrt(n) + 100
    draw = uniform_draw(seed, id_col)
    return (
        df.filter(draw < expected_count / max(df.count(), 1))
        .orderBy(draw, id_col)
        .limit(n)
    )
