"""Build and persist the six warehouse models from the raw layer."""

import logging
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import orders, users
from orderlens.session import run_concurrently
from orderlens.sources.raw import RawTables
from orderlens.sources.scratch import releasing_scratch
from orderlens.sources.tables import Namespace, write_clustered

logger = logging.getLogger(__name__)

ANALYTICS_NAMESPACE = "analytics"

# Partition column and sort columns for each model that serves point lookups.
LAYOUTS = {
    "orders_obt": ("purchase_month", ("user_id", "purchase_ts", "order_id")),
    "items_atomic": (None, ("seller_id", "order_id", "order_item_id")),
    "user_first_order": (None, ("user_id",)),
    "first_order_categories": (None, ("user_id", "category")),
}

# These models end in aggregations, so they are computed only once. The line item model's final
# join is cheaper to recompute than to materialize.
_REUSED_MODELS = ("orders_obt", "user_first_order", "first_order_categories")


class Models(NamedTuple):
    """The six warehouse models. Field names match the table names."""

    orders_obt: DataFrame
    items_atomic: DataFrame
    user_first_order: DataFrame
    first_order_categories: DataFrame
    user_metrics: DataFrame
    user_rfm: DataFrame

    @classmethod
    def read(cls, analytics: Namespace) -> "Models":
        """Read the models written by a previous run."""
        return cls(*map(analytics.read, cls._fields))


class _ClusteredNamespace(Namespace):
    def write(self, table: str, df: DataFrame, if_exists: str = "replace") -> DataFrame:
        if table in LAYOUTS and if_exists == "replace":
            return write_clustered(
                df,
                self.path(table),
                *LAYOUTS[table],
                derived=(
                    orders.duration_expressions() if table == "orders_obt" else None
                ),
                compute_once=table in _REUSED_MODELS,
            )
        return super().write(table, df, if_exists)


def look_up(model: DataFrame, column: str, value: Any) -> DataFrame:
    """Return the rows of a stored model where ``column`` equals ``value``.

    ``value`` may be a string for any column type, or None to match nulls. The predicate is pushed
    down to the scan: a month or purchase timestamp lookup reads one partition, and a user or
    seller lookup reads only the Parquet pages that can contain the value.
    """
    typed_value = F.lit(None if value is None else str(value)).try_cast(
        model.schema[column].dataType
    )
    matched_df = model.filter(
        F.isnull(column) if value is None else F.col(column) == typed_value
    )
    if column == "purchase_ts" and "purchase_month" in model.columns:
        month = F.left(typed_value.cast("string"), F.lit(len("YYYY-MM")))
        return matched_df.filter(F.col("purchase_month").eqNullSafe(month))
    return matched_df


def analytics_namespace(spark: SparkSession, warehouse: str) -> Namespace:
    """Return the namespace that holds the warehouse's models."""
    return Namespace.named(spark, warehouse, ANALYTICS_NAMESPACE)


def build_order_model(raw: RawTables) -> DataFrame:
    """Build the order model lazily from the raw tables."""
    return orders.orders_obt(
        raw.orders, raw.customers, raw.items, raw.payments, raw.reviews
    )


def materialize_models(raw: RawTables, analytics: Namespace) -> Models:
    """Rebuild all six models using ``LAYOUTS``, each from its persisted upstream tables."""
    spark = analytics.spark
    analytics = _ClusteredNamespace(spark, analytics.folder)
    obt = write_orders_obt(raw, analytics)

    def write_item_models() -> tuple[DataFrame, ...]:
        atomic, first_order = run_concurrently(
            spark,
            lambda: write_items_atomic(raw, obt, analytics),
            lambda: write_user_first_order(obt, analytics),
        )
        return (
            atomic,
            first_order,
            write_first_order_categories(first_order, atomic, analytics),
        )

    def write_user_models() -> tuple[DataFrame, ...]:
        metrics = write_user_metrics(obt, analytics)
        return metrics, store_user_rfm(metrics, analytics)

    item_models, user_models = run_concurrently(
        spark, write_item_models, write_user_models
    )
    return Models(obt, *item_models, *user_models)


def write_orders_obt(raw: RawTables, analytics: Namespace) -> DataFrame:
    """Overwrite the order model."""
    return analytics.write("orders_obt", build_order_model(raw))


def write_items_atomic(
    raw: RawTables, obt: DataFrame, analytics: Namespace
) -> DataFrame:
    """Overwrite the line item model."""
    atomic = orders.items_atomic(raw.items, obt, raw.products, raw.translation)
    return analytics.write("items_atomic", atomic)


def write_user_first_order(obt: DataFrame, analytics: Namespace) -> DataFrame:
    """Overwrite the table of each user's first order."""
    return analytics.write("user_first_order", users.user_first_order(obt))


def write_first_order_categories(
    first_order: DataFrame, atomic: DataFrame, analytics: Namespace
) -> DataFrame:
    """Overwrite the bridge table between users and the categories in their first order."""
    bridge = users.first_order_categories(first_order, atomic)
    return analytics.write("first_order_categories", bridge)


def write_user_metrics(obt: DataFrame, analytics: Namespace) -> DataFrame:
    """Overwrite the user model, logging its row count and the order model's distinct user count."""
    metrics, (user_count,) = run_concurrently(
        analytics.spark,
        lambda: analytics.write("user_metrics", users.user_metrics(obt)),
        obt.selectExpr("count(DISTINCT user_id)").first,
    )
    logger.info(
        "The user model has %d rows for %d known users", metrics.count(), user_count
    )
    return metrics


@releasing_scratch()
def store_user_rfm(metrics: DataFrame, analytics: Namespace) -> DataFrame:
    """Overwrite the user RFM scores."""
    return analytics.write("user_rfm", users.user_rfm(metrics))
