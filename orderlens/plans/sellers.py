"""Query plans for seller SLA compliance and governance."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs import studies
from orderlens.operators import sellers
from orderlens.operators.orders import filter_delivered
from orderlens.plans.marketplace import Marketplace
from orderlens.sources.raw import RawTables
from orderlens.sources.scratch import materialize, scratch_folder


def seller_governance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full seller study, write its outputs and return active sellers with segments."""
    raw = RawTables.in_folder(spark, data_dir)
    output_dir = target or scratch_folder(spark)
    return studies.seller_study(
        filter_delivered(raw.orders), raw.items, raw.sellers, output_dir
    )


def seller_sla_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered order items, flagging those handed to the carrier after the deadline."""
    raw = RawTables.in_folder(spark, data_dir)
    return sellers.seller_sla_audit(raw.items, filter_delivered(raw.orders))


def seller_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, sales and SLA breach rate per seller."""
    raw = RawTables.in_folder(spark, data_dir)
    return sellers.seller_stats(seller_sla_audit(spark, data_dir), raw.sellers)


def seller_peer_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's SLA breach rate with that of sellers in the same state."""
    return sellers.seller_peer_gap(materialize(seller_stats(spark, data_dir)))


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify active sellers into four segments by size and SLA compliance."""
    return sellers.seller_segments(seller_peer_gap(spark, data_dir))


def seller_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size, sales and breach rate of each seller segment."""
    return sellers.segment_summary(seller_segments(spark, data_dir))


def seller_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank small, slow-shipping sellers by expected breached orders, highest first."""
    return sellers.seller_review_queue(seller_segments(spark, data_dir))


def breach_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review queue's share of all SLA breaches."""
    return sellers.breach_concentration(seller_segments(spark, data_dir))


def risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales and mean breach rate of sellers in the review queue."""
    return sellers.risk_exposure(seller_segments(spark, data_dir))


def profit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the profit saved by acting on the review queue under 18 scenarios."""
    return sellers.profit_sensitivity(seller_segments(spark, data_dir))


def seller_breach_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's monthly and rolling three-month breach rates."""
    marketplace = Marketplace(spark, data_dir)
    return sellers.seller_breach_trend(marketplace.raw.items, marketplace.orders_with())


def approx_heavy_breachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers that account for more than 0.1% of all SLA breaches."""
    return sellers.approx_heavy_breachers(seller_sla_audit(spark, data_dir))


def seller_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's effect on fulfilment time, controlling for destination state."""
    marketplace = Marketplace(spark, data_dir)
    return sellers.seller_delay_effects(
        marketplace.orders_with("customers"), marketplace.raw.items
    )
