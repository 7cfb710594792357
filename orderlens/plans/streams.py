"""Streaming queries that process all available data and stop. Reuse ``target`` to resume."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.bad_reviews import BadReviewModel, build_training_set
from orderlens.plans.marketplace import Marketplace
from orderlens.sources import filesystem
from orderlens.sources.buckets import DEFAULT_BUCKETS
from orderlens.sources.raw import RawTables
from orderlens.sources.scratch import materialize, scratch_folder
from orderlens.streaming.monitor import read_feed
from orderlens.streaming.order_feed import (
    BadReviewAlerts,
    DailyOrderStatus,
    OverdueOrders,
)
from orderlens.streaming.review_ingest import ReviewIngest
from orderlens.streaming.running_models import (
    FulfillmentCliff,
    SellerBreaches,
    UserRepurchase,
)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest incoming review CSV records, quarantine malformed ones and return per-file stats."""
    ingest = ReviewIngest(spark, target or scratch_folder(spark))
    return ingest.catch_up(read_feed(spark, data_dir, "review_csv_records"))


def stream_daily_order_status(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Count order updates and late deliveries per day and status from the update stream."""
    monitor = DailyOrderStatus(spark, target or scratch_folder(spark), buckets)
    return monitor.catch_up(read_feed(spark, data_dir, "order_updates"))


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track open orders that are past their promised delivery date."""
    raw = RawTables.in_folder(spark, data_dir)
    monitor = OverdueOrders(spark, target or scratch_folder(spark), raw.orders)
    return monitor.catch_up(read_feed(spark, data_dir, "order_updates"))


def stream_bad_review_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Score newly delivered orders for bad-review risk. The first run fits and saves the model."""
    marketplace = Marketplace(spark, data_dir)
    folder = target or scratch_folder(spark)
    if "model" not in filesystem.list_completed_writes(spark, folder):
        obt = marketplace.orders_with("items", "payments", "reviews")
        BadReviewModel.fit(materialize(build_training_set(obt))).save(
            spark, f"{folder}/model"
        )
    monitor = BadReviewAlerts(
        spark, folder, marketplace.raw, f"{folder}/model", buckets=buckets
    )
    return monitor.catch_up(read_feed(spark, data_dir, "order_updates"))


def stream_fulfillment_cliff(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Incrementally aggregate review scores by delay class as reviews arrive."""
    raw = RawTables.in_folder(spark, data_dir)
    monitor = FulfillmentCliff(
        spark, target or scratch_folder(spark), raw.orders, buckets
    )
    return monitor.catch_up(read_feed(spark, data_dir, "raw_order_reviews"))


def stream_seller_breaches(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Incrementally update each seller's volume, sales and SLA breaches as order items arrive."""
    raw = RawTables.in_folder(spark, data_dir)
    monitor = SellerBreaches(
        spark, target or scratch_folder(spark), raw.orders, buckets
    )
    return monitor.catch_up(read_feed(spark, data_dir, "raw_order_items"))


def stream_user_repurchase(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Incrementally update each user's first purchase and first repurchase as orders arrive."""
    raw = RawTables.in_folder(spark, data_dir)
    monitor = UserRepurchase(
        spark, target or scratch_folder(spark), raw.customers, buckets
    )
    return monitor.catch_up(read_feed(spark, data_dir, "raw_orders"))
