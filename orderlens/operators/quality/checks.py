"""Generic data quality checks.

Each ``dq_`` function returns a single row of metrics; violation counts are 0 when the check
passes. Single-table checks are also available as aggregate expressions, so a report can
compute several in one scan.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.frames import combine_summaries, union_by_name
from orderlens.functions.measures import TOTAL_TYPE, any_of, count_total


def count_duplicate_rows(keys: Sequence[str]) -> Column:
    """Count duplicate rows, excluding the first occurrence of each key.

    Nulls are ignored in a single-column key but treated as values in a composite key.
    """
    key = F.col(keys[0]) if len(keys) == 1 else F.struct(*keys)
    return F.count(key) - F.count_distinct(key)


def count_incomplete_rows(columns: Sequence[str]) -> Column:
    """Count rows with a null in any of the given columns."""
    return F.count_if(F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns)))


def count_invalid_rows(column: str, allowed_values: Sequence, nullable: bool) -> Column:
    """Count rows with a value outside ``allowed_values``. Nulls are invalid unless ``nullable``."""
    return F.count_if(~F.coalesce(F.col(column).isin(*allowed_values), F.lit(nullable)))


def dq_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Check key uniqueness, reporting the duplicate count as ``surplus_rows``."""
    return df.agg(count_duplicate_rows(keys).alias("surplus_rows"))


def dq_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check required columns for nulls, reporting the failing row count as ``incomplete_rows``."""
    return df.agg(count_incomplete_rows(columns).alias("incomplete_rows"))


def dq_domain(
    df: DataFrame, column: str, allowed_values: Sequence, nullable: bool
) -> DataFrame:
    """Check a column against its allowed values, reporting violations as ``invalid_rows``."""
    return df.agg(
        count_invalid_rows(column, allowed_values, nullable).alias("invalid_rows")
    )


def dq_consistency(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count violations per rule. ``rules`` maps each rule name to its violation condition."""
    return df.agg(
        *(F.count_if(is_violated).alias(name) for name, is_violated in rules.items())
    )


def dq_row_count(
    model_df: DataFrame, source_df: DataFrame, predicate: Column
) -> DataFrame:
    """Reconcile row counts: return ``model_rows`` and the ``source_rows`` matching ``predicate``."""
    return combine_summaries(
        model_df.agg(F.count("*").alias("model_rows")),
        source_df.filter(predicate).agg(F.count("*").alias("source_rows")),
    )


def dq_amount(
    model_df: DataFrame,
    source_df: DataFrame,
    key: str,
    model_amount: Column | str,
    source_amount: Column | str,
) -> DataFrame:
    """Reconcile amounts: return ``model_total`` and the ``source_total`` for the model's keys.

    A total is null when there are no values to sum.
    """
    source_totals_df = source_df.groupBy(key).agg(F.sum(source_amount).alias("amount"))
    matched_totals_df = source_totals_df.join(model_df, key, "left_semi")
    return combine_summaries(
        model_df.agg(F.sum(model_amount).cast(TOTAL_TYPE).alias("model_total")),
        matched_totals_df.agg(F.sum("amount").cast(TOTAL_TYPE).alias("source_total")),
    )


def dq_key_coverage(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Check that ``child_df`` has exactly one row per key in ``parent_df``.

    If it does, ``parent_keys``, ``child_rows`` and ``child_keys`` are equal.
    """
    return _count_rows_per_key(child_df, parent_df, key).agg(
        F.expr("count_if(key IS NOT NULL AND parents > 0) AS parent_keys"),
        count_total("children").alias("child_rows"),
        F.expr("count_if(key IS NOT NULL AND children > 0) AS child_keys"),
        _sum_if("children - 1", "key IS NOT NULL AND children > 0").alias(
            "surplus_rows"
        ),
    )


def dq_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Check referential integrity by counting orphaned child rows and unreferenced parent rows."""
    return _count_rows_per_key(child_df, parent_df, key).agg(
        count_total("children").alias("child_rows"),
        _sum_if("children", "key IS NULL").alias("null_key_rows"),
        _sum_if("children", "key IS NULL OR parents = 0").alias("orphan_rows"),
        F.expr("count_if(key IS NOT NULL AND parents = 0) AS orphan_keys"),
        count_total("parents").alias("parent_rows"),
        _sum_if("parents", "key IS NULL OR children = 0").alias("childless_parents"),
    )


def diff_by_key(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    tolerance: float = 1e-9,
    hot_keys: bool = True,
) -> DataFrame:
    """Count the distinct keys added, removed and changed between ``before_df`` and ``after_df``.

    Comparisons are null-safe, and floats within ``tolerance`` are considered equal. Keys need
    not be unique: rows that match on all non-float columns are compared by row count and by
    the min and max of each float column.

    With ``hot_keys=False``, rows are repartitioned by key before aggregation. This avoids a
    second shuffle but sends all rows for a key to a single task.
    """
    float_cols = [
        name for name, dtype in after_df.dtypes if dtype in ("float", "double")
    ]
    exact_cols = [name for name in after_df.columns if name not in float_cols]

    def exceeds_tolerance(agg_func: str, name: str) -> Column:
        old, new = (
            F.expr(f"{agg_func}(if({side}, `{name}`, NULL))")
            for side in ("NOT _new", "_new")
        )
        return F.coalesce(F.abs(new - old) > tolerance, old.isNull() != new.isNull())

    before_count = F.count_if(~F.col("_new"))
    after_count = F.count_if("_new")
    is_changed = any_of(
        [
            before_count != after_count,
            *(
                exceeds_tolerance(agg_func, name)
                for agg_func in ("min", "max")
                for name in float_cols
            ),
        ]
    )
    combined_df = union_by_name(
        [
            before_df.withColumn("_new", F.lit(False)),
            after_df.withColumn("_new", F.lit(True)),
        ]
    )
    return (
        (combined_df if hot_keys else combined_df.repartition(*keys))
        .groupBy(*exact_cols)
        .agg(
            (before_count > 0).alias("_was"),
            (after_count > 0).alias("_is"),
            is_changed.alias("_differs"),
        )
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in ("_was", "_is", "_differs")))
        .selectExpr(
            "count_if(NOT _was) AS keys_added",
            "count_if(NOT _is) AS keys_removed",
            "count_if(_was AND _is AND _differs) AS keys_changed",
        )
    )


def _count_rows_per_key(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Count child and parent rows per key in one aggregation, avoiding join skew on hot keys."""
    return (
        child_df.selectExpr(f"`{key}` AS key", "true AS is_child")
        .union(parent_df.selectExpr(f"`{key}`", "false"))
        .groupBy("key")
        .agg(
            F.expr("count_if(is_child) AS children"),
            F.expr("count_if(NOT is_child) AS parents"),
        )
    )


def _sum_if(count_expr: str, condition: str) -> Column:
    return count_total(F.expr(f"CASE WHEN {condition} THEN {count_expr} END"))
