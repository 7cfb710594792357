"""Exercise the point lookups that the models' storage layouts are optimized for."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.frames import create_local_dataframe
from orderlens.jobs.models import Models, look_up
from orderlens.session import run_concurrently

# Model name -> (id column used to report matching rows, lookup columns).
COMMON_LOOKUPS = {
    "orders_obt": (
        "order_id",
        ("user_id", "purchase_ts", "delivery_status", "purchase_month"),
    ),
    "items_atomic": ("order_id", ("seller_id",)),
    "user_first_order": ("first_order_id", ("user_id", "first_order_id")),
    "first_order_categories": ("user_id", ("user_id", "category")),
}


def probe_lookups(models: Models) -> DataFrame:
    """Summarize the matches for each lookup column's minimum, maximum and most frequent value."""

    def probe_column(name: str, id_column: str, column: str) -> list[tuple]:
        model = getattr(models, name)
        aggregates = F.count("*"), F.min(id_column), F.max(id_column)
        row_count, probe_values = _get_row_count_and_probes(model, column)
        return [
            (
                name,
                column,
                probe_name,
                value,
                row_count,
                *look_up(model, column, value).agg(*aggregates).first(),
            )
            for probe_name, value in probe_values.items()
            if value is not None
        ]

    spark = models.orders_obt.sparkSession
    tasks = (
        partial(probe_column, name, id_column, column)
        for name, (id_column, columns) in COMMON_LOOKUPS.items()
        for column in columns
    )
    return create_local_dataframe(
        spark,
        [row for rows in run_concurrently(spark, *tasks) for row in rows],
        "model_name string, column_name string, probe string, key_value string, "
        "model_rows bigint, found_rows bigint, min_id string, max_id string",
    )


def _get_row_count_and_probes(
    model: DataFrame, column: str
) -> tuple[int, dict[str, str | None]]:
    frequency_sort_key = F.when(F.isnotnull(column), F.struct(-F.col("count"), column))
    most_frequent = F.min(frequency_sort_key)[column]
    probes = {
        "smallest": F.min(column),
        "greatest": F.max(column),
        "commonest": most_frequent,
    }
    string_exprs = (expr.cast("string") for expr in probes.values())
    row_count, *values = (
        model.groupBy(column).count().agg(F.sum("count"), *string_exprs).first()
    )
    return row_count, dict(zip(probes, values))
