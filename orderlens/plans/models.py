"""Queries for the warehouse models and their intermediate tables."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs import models as jobs
from orderlens.jobs.lookups import probe_lookups
from orderlens.jobs.quality import summarize_models
from orderlens.operators import orders, users
from orderlens.plans.marketplace import Marketplace
from orderlens.sources.raw import RawTables
from orderlens.sources.scratch import materialize, scratch_folder
from orderlens.sources.tables import Namespace


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders with their buyer and five milestone timestamps."""
    raw = RawTables.in_folder(spark, data_dir)
    return orders.delivered_orders(raw.orders, raw.customers)


def order_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line items, sellers, price and freight per order."""
    return orders.order_item_rollup(RawTables.in_folder(spark, data_dir).items)


def order_payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amount paid, payment mix and voucher usage per order."""
    return orders.order_payment_rollup(RawTables.in_folder(spark, data_dir).payments)


def order_review_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's lowest review score."""
    return orders.order_review_rollup(RawTables.in_folder(spark, data_dir).reviews)


def orders_obt(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and write the order model, with one denormalized row per delivered order."""
    return jobs.write_orders_obt(
        RawTables.in_folder(spark, data_dir), _get_analytics_namespace(spark, target)
    )


def items_atomic(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and write the line item model: delivered items with category, review and delay."""
    market = Marketplace(spark, data_dir)
    obt = materialize(market.order_experience)
    return jobs.write_items_atomic(
        market.raw, obt, _get_analytics_namespace(spark, target)
    )


def user_first_order(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and write the table of each user's first delivered order."""
    purchases = Marketplace(spark, data_dir).purchases
    return jobs.write_user_first_order(
        purchases, _get_analytics_namespace(spark, target)
    )


def first_order_categories(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and write the bridge table from users to their first-order categories."""
    market = Marketplace(spark, data_dir)
    first_orders = users.user_first_order(market.purchases)
    namespace = _get_analytics_namespace(spark, target)
    return jobs.write_first_order_categories(
        first_orders, market.categorized_lines, namespace
    )


def user_primary_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's primary state, taken from their latest order that has one."""
    return users.user_primary_state(delivered_orders(spark, data_dir))


def user_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's order dates, order count, spend and delays."""
    return users.user_order_summary(Marketplace(spark, data_dir).order_history)


def repurchase_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each user's 90-day window has closed and whether they repurchased within it."""
    return users.repurchase_window(Marketplace(spark, data_dir).purchases)


def ltv_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 90-day, 365-day and lifetime GMV."""
    return users.ltv_windows(Marketplace(spark, data_dir).order_history)


def user_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and write the user model, logging its row count and the order model's user count."""
    obt = materialize(Marketplace(spark, data_dir).order_history)
    return jobs.write_user_metrics(obt, _get_analytics_namespace(spark, target))


def user_rfm(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute and write each user's recency, frequency, monetary and LTV scores."""
    metrics = materialize(Marketplace(spark, data_dir).user_metrics)
    return jobs.store_user_rfm(metrics, _get_analytics_namespace(spark, target))


def materialize_models(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and write all six models, then summarize each table's row count, keys and total."""
    raw = RawTables.in_folder(spark, data_dir)
    return summarize_models(
        jobs.materialize_models(raw, _get_analytics_namespace(spark, target))
    )


def model_lookups(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the models and run each standard lookup with its min, max and most frequent key."""
    raw = RawTables.in_folder(spark, data_dir)
    return probe_lookups(
        jobs.materialize_models(raw, _get_analytics_namespace(spark, target))
    )


def _get_analytics_namespace(spark: SparkSession, target: str | None) -> Namespace:
    return jobs.analytics_namespace(spark, target or scratch_folder(spark))
