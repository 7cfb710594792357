"""Queries for category and product analysis."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs import studies
from orderlens.operators import categories, confounding, users
from orderlens.operators.retention import REPURCHASE_FLAG
from orderlens.plans.marketplace import Marketplace
from orderlens.sources.scratch import materialize, scratch_folder


def hook_category_screen(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full study of repurchase by first-order category and write its results."""
    bridge, outcomes = _load_bridge_and_users(spark, data_dir)
    return studies.category_study(outcomes, bridge, target or scratch_folder(spark))


def hook_confounding_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze repurchase by first-order category, controlling for state, price and delay."""
    market = Marketplace(spark, data_dir)
    first_orders = materialize(
        users.eligible_first_orders(market.order_history, confounding.CONTROL_COLUMNS)
    )
    return confounding.hook_confounding_study(first_orders, market.categorized_lines)


def category_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible users' first-order categories with their repurchase flag."""
    return categories.eligible_user_categories(*_load_bridge_and_users(spark, data_dir))


def category_repurchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 90-day repurchase rate by first-order category."""
    market = Marketplace(spark, data_dir)
    eligible = users.eligible_users(users.first_order_outcomes(market.purchases))
    bridge = users.first_order_categories(
        eligible, market.categorized_lines, keep=[REPURCHASE_FLAG]
    )
    return categories.category_repurchase_rates(bridge)


def top_repurchaser_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common first-order categories among repeat buyers."""
    return categories.top_repurchaser_categories(
        category_repurchase_rates(spark, data_dir)
    )


def category_sample_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the sample of repeat buyers is large enough to screen categories."""
    return categories.category_sample_check(category_repurchase_rates(spark, data_dir))


def category_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, delivery delays and review scores by category."""
    market = Marketplace(spark, data_dir)
    obt = materialize(market.order_experience)
    return categories.category_experience(market.items_atomic(obt))


def product_repurchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall and same-product repurchase rates for each product's first-time buyers."""
    market = Marketplace(spark, data_dir)
    return categories.product_repurchase_rates(
        materialize(market.purchases), market.raw.items
    )


def next_category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat buyers' category transitions from their first purchase to the next."""
    market = Marketplace(spark, data_dir)
    return categories.next_category_transitions(
        market.purchases, market.categorized_lines
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by category and month, with totals over each dimension."""
    market = Marketplace(spark, data_dir)
    obt = market.orders_with("customers")
    return categories.approx_distinct_buyers(obt, market.categorized_lines)


def _load_bridge_and_users(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    market = Marketplace(spark, data_dir)
    outcomes = materialize(users.first_order_outcomes(market.purchases))
    return users.first_order_categories(outcomes, market.categorized_lines), outcomes
