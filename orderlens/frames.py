"""Shared helpers for creating and combining DataFrames."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.functions.measures import look_up

MAX_INLINED_ENTRIES = 256


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row, in a single query."""
    union_df = union_by_name(summaries)
    return union_df.selectExpr(
        *(f"max(`{name}`) AS `{name}`" for name in union_df.columns)
    )


def prepend_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend string literal columns that identify the rows' source after a union."""
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = (F.equal_null(key, right_key) for key, right_key in right_keys.items())
    joined_df = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*right_keys.values())


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), struct_type.names), struct_type
    )


def should_inline(mapping: Mapping) -> bool:
    """Return whether a mapping is small enough to inline as a literal scanned for every row."""
    return len(mapping) <= MAX_INLINED_ENTRIES


def with_lookup_column(
    df: DataFrame, name: str, mapping: Mapping[str, Any], value_type: str, key: Column
) -> DataFrame:
    """Add column ``name`` with the mapped value for each row's key, or null if there is none.

    Small mappings are inlined as a literal. Larger ones are joined as a lookup table, letting
    Spark choose the join strategy by size.
    """
    if should_inline(mapping):
        return df.withColumn(name, look_up(mapping, value_type, key))
    lookup_df = create_local_dataframe(
        df.sparkSession, mapping.items(), f"_key string, {name} {value_type}"
    )
    return df.join(lookup_df, key == F.col("_key"), "left").drop("_key")


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` instead of truncating if they exceed ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit} {description}")
    return rows
