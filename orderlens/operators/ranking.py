"""Exact running totals, ranks and ntiles that scale by avoiding single-partition windows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from orderlens.frames import join_null_safe, union_by_name
from orderlens.functions.measures import any_of, flag
from orderlens.sources.scratch import materialize

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing

# Up to this many tied rows, sorting in a single task is faster than range partitioning.
MAX_TIES_PER_TASK = 100_000


def running_totals(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    weights: Sequence[str],
    keys: Sequence[str] = (),
    partition_filter: Column | None = None,
) -> DataFrame:
    """Add a running total ``w_so_far`` and a group total ``w_total`` for each weight column ``w``.

    ``order_by`` must be unique within each ``keys`` group. Rows are split into range partitions
    of roughly equal size, regardless of group skew. Each task sums one partition, offset by the
    total of the preceding ones. Runs Spark jobs: the partitions are materialized so that offsets
    and running sums use the same boundaries even if an executor is lost in between.

    ``partition_filter`` is a predicate on a partition's offset ``w_so_far``, its sum ``w_in_slice``
    and ``w_total``. Partitions that fail it are not sorted, and their running totals may be null.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    local_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    local_sums = {
        f"{w}_so_far": F.sum(w).over(local_window.rowsBetween(_START, 0))
        for w in weights
    }
    if len(partitioned.inputFiles()) == 1:
        # Spark put all rows in a single partition, so no offsets are needed.
        totals = {
            f"{w}_total": F.sum(w).over(local_window.rowsBetween(_START, _END))
            for w in weights
        }
        return partitioned.withColumns(local_sums | totals).drop("_slice")

    offset_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*(F.sum(w).alias(w) for w in weights))
        .select(
            *keys,
            "_slice",
            *(F.col(w).alias(f"{w}_in_slice") for w in weights),
            *(
                F.sum(w)
                .over(offset_window.rowsBetween(_START, -1))
                .alias(f"{w}_so_far")
                for w in weights
            ),
            *(
                F.sum(w)
                .over(offset_window.rowsBetween(_START, _END))
                .alias(f"{w}_total")
                for w in weights
            ),
        )
    )
    # Materialize the small offsets table so Spark knows its size and joins it without a shuffle.
    offsets = materialize(offsets.fillna(0, list(local_sums)))
    with_offsets = join_null_safe(partitioned, offsets, [*keys, "_slice"])
    totals = {name: F.col(name) + local_sum for name, local_sum in local_sums.items()}
    if partition_filter is None:
        with_totals = with_offsets.withColumns(totals)
    else:
        unsorted = with_offsets.filter(~partition_filter).drop(*local_sums)
        with_totals = union_by_name(
            [with_offsets.filter(partition_filter).withColumns(totals), unsorted]
        )
    return with_totals.drop("_slice", *(f"{w}_in_slice" for w in weights))


def with_row_number(
    rows: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, like ``row_number``. Runs Spark jobs."""
    numbered = running_totals(
        rows.withColumn("_row", F.lit(1)), order_by, ["_row"], keys
    )
    return numbered.withColumnRenamed("_row_so_far", name).drop("_row", "_row_total")


def with_ntiles(
    rows: DataFrame, scores: Mapping[str, str], key: str, num_tiles: int = 5
) -> DataFrame:
    """Add exact ``ntile`` scores; ``scores`` maps each new column to the measure it ranks.

    Measures must be non-null and share one type. Ties are broken by the unique ``key``, nulls
    last. Full rows are never sorted or shuffled: two passes over the key and measures find the tile
    boundaries, and each row is compared with them. Runs Spark jobs; pass a materialized table.
    """
    if num_tiles < 2:
        raise ValueError("There must be at least two tiles")
    boundaries = _get_ntile_boundaries(
        rows, sorted(set(scores.values())), key, num_tiles
    )

    def exceeds_boundary(boundary: Row) -> Column:
        value = F.col(boundary.measure)
        if boundary[key] is None:
            return value > boundary.value
        is_later_key = (F.col(key) > boundary[key]) | F.isnull(key)
        return (value > boundary.value) | ((value == boundary.value) & is_later_key)

    return rows.withColumns(
        {
            score: sum(
                (flag(exceeds_boundary(b)) for b in boundaries if b.measure == measure),
                F.lit(1),
            )
            for score, measure in scores.items()
        }
    )


def _get_ntile_boundaries(
    rows: DataFrame, measures: list[str], key: str, num_tiles: int
) -> list[Row]:
    """Return the value and key of the last row in each tile except the highest, per measure."""
    values = rows.unpivot(key, measures, "measure", "value")
    # Count all measures in one aggregation so that values they share are shuffled only once.
    counts = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count_if(F.col("measure") == name).alias("n"),
        )
        for name in measures
    )
    by_value = values.groupBy("value").agg(F.array(*counts).alias("counts"))
    histogram = by_value.select("value", F.inline("counts")).filter("n > 0")
    boundary_rank = (
        f"tile * (n_total div {num_tiles}) + least(tile, mod(n_total, {num_tiles}))"
    )
    boundaries = (
        running_totals(histogram, ["value"], ["n"], ["measure"])
        .selectExpr("*", f"explode(sequence(1, {num_tiles - 1})) AS tile")
        .selectExpr("*", f"{boundary_rank} AS rank")
        .filter("rank > n_so_far - n AND rank <= n_so_far")
        .selectExpr("measure", "value", "n", "rank - (n_so_far - n) AS place")
        .collect()
    )
    measure, value, tie_rank = map(F.col, ("measure", "value", "place"))
    value_matches = [(measure == b.measure) & (value == b.value) for b in boundaries]
    ties = values.filter(any_of(value_matches))
    key_order = F.asc_nulls_last(key)
    if sum(b.n for b in boundaries) > MAX_TIES_PER_TASK:
        ranked = with_row_number(ties, "place", [key_order], ["measure", "value"])
    else:
        tie_window = Window.partitionBy("measure", "value").orderBy(key_order)
        ranked = ties.withColumn("place", F.row_number().over(tie_window))
    is_boundary = any_of(
        matches & (tie_rank == b.place) for matches, b in zip(value_matches, boundaries)
    )
    return ranked.filter(is_boundary).collect()
