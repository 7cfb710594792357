"""Exact descriptive statistics and correlations.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. This
module instead aggregates to a count per value and derives ranks from distributed running totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from orderlens.frames import create_local_dataframe
from orderlens.functions.measures import any_of, count_total, varies
from orderlens.operators.ranking import running_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and ``quantiles`` per group.

    Groups with only null values are omitted. Quantiles interpolate linearly between adjacent
    values, and only the slices that contain them are sorted. Triggers Spark jobs.
    """
    histogram_df = (
        df.select(*keys, F.col(value_col).cast("double").alias("value"))
        .dropna(subset="value")
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("n"), F.expr("count(*) * value AS mass"))
    )
    variance = F.expr("sum(n * pow(value - mass_total / n_total, 2)) / (sum(n) - 1)")
    stddev = F.when(varies("value"), F.sqrt(variance)).when(F.sum("n") > 1, 0.0)
    contains_quantile = any_of(
        (q * (F.col("n_total") - 1) - F.col("n_so_far")).between(
            -1, F.col("n_in_slice")
        )
        for q in quantiles.values()
    )
    return (
        running_totals(histogram_df, ["value"], ["n", "mass"], keys, contains_quantile)
        .groupBy(*keys)
        .agg(
            count_total("n").alias("value_count"),
            F.expr("sum(mass) / sum(n) AS mean_value"),
            stddev.alias("std_value"),
            F.min("value").alias("min_value"),
            *(_quantile(q).alias(name) for name, q in quantiles.items()),
            F.max("value").alias("max_value"),
        )
    )


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one ``describe`` row per column (default: all numeric columns) in a single scan."""
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    numeric_df = df.selectExpr(*(f"double(`{name}`) AS `{name}`" for name in columns))
    unpivoted_df = numeric_df.unpivot([], None, "column_name", "value")
    column_names_df = create_local_dataframe(
        df.sparkSession, zip(columns), "column_name string"
    )
    profile_df = describe(unpivoted_df, "value", ["column_name"])
    return column_names_df.join(profile_df, "column_name", "left").fillna(
        0, "value_count"
    )


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with the count of non-null pairs and their Pearson correlation.

    The correlation is null if either column is constant.
    """
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return df.dropna(subset=[x, y]).agg(
        F.count("*").alias("pair_count"),
        F.when(varies(x) & varies(y), correlation).alias("pearson"),
    )


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with the Spearman correlation of non-null pairs, averaging tied ranks.

    The result is null if either column is constant. Triggers Spark jobs and scans the input twice.
    """
    pair_counts_df = (
        df.selectExpr(f"double(`{x}`) AS x", f"double(`{y}`) AS y")
        .dropna()
        .groupBy("x", "y")
        .agg(F.count("*").alias("n"))
    )
    marginal_counts_df = (
        pair_counts_df.unpivot("n", ["x", "y"], "axis", "value")
        .groupBy("axis", "value")
        .agg(F.sum("n").alias("n"))
    )
    ranks_df = running_totals(marginal_counts_df, ["value"], ["n"], ["axis"])
    for axis in ("x", "y"):
        centred_ranks_df = ranks_df.filter(F.col("axis") == axis).selectExpr(
            f"value AS {axis}", f"n_so_far - (n + n_total) / 2 AS {axis}_rank"
        )
        pair_counts_df = pair_counts_df.join(centred_ranks_df, axis)
    denominator = F.expr("sqrt(sum(n * x_rank * x_rank) * sum(n * y_rank * y_rank))")
    return pair_counts_df.agg(
        F.try_divide(F.expr("sum(n * x_rank * y_rank)"), denominator).alias("spearman")
    )


def _quantile(q: float) -> Column:
    position = f"{float(q)!r}D * (n_total - 1)"
    lower = f"min(value) FILTER (WHERE n_so_far > floor({position}))"
    upper = f"min(value) FILTER (WHERE n_so_far > ceil({position}))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )
