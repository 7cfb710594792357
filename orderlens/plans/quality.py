"""Data quality checks for the raw tables and warehouse models."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.rules import REVIEW_SCALE
from orderlens.jobs import quality as jobs
from orderlens.operators import orders, users
from orderlens.operators.changes import apply_order_updates
from orderlens.operators.quality import checks, model_reports, raw_audits
from orderlens.plans.marketplace import Marketplace
from orderlens.sources.raw import RawTables
from orderlens.sources.scratch import materialize, scratch_folder
from orderlens.sources.tables import Namespace


def dq_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw orders, payments and line items as modeled or dropped, with drop reasons."""
    raw = RawTables.in_folder(spark, data_dir)
    return raw_audits.dq_source_reconciliation(raw.orders, raw.items, raw.payments)


def dq_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the expected unique keys of the raw tables for duplicate and conflicting rows."""
    return raw_audits.dq_unique_keys(RawTables.in_folder(spark, data_dir))


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each foreign key in the raw tables for orphaned rows and unreferenced parents."""
    return raw_audits.dq_foreign_keys(RawTables.in_folder(spark, data_dir))


def dq_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unparseable and out-of-range values in each raw column that is cast."""
    return raw_audits.dq_value_audit(RawTables.in_folder(spark, data_dir))


def dq_unreadable_values(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine unparseable raw values. If ``strict`` is set, fail when any are found."""
    raw = RawTables.in_folder(spark, data_dir)
    return jobs.quarantine_unparseable_values(
        raw, _get_quality_namespace(spark, target), strict
    )


def dq_milestone_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for orders whose status and milestone timestamps are inconsistent."""
    return raw_audits.dq_milestone_consistency(
        RawTables.in_folder(spark, data_dir).orders
    )


def dq_payment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered orders whose payments differ from price plus freight by more than a cent."""
    obt = Marketplace(spark, data_dir).orders_with("items", "payments")
    return model_reports.dq_payment_mismatch(obt)


def dq_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the order model's row count with the raw delivered order count."""
    market = Marketplace(spark, data_dir)
    return model_reports.order_row_count(market.orders_obt, market.raw.orders)


def dq_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the order model's GMV with the raw payments for the same orders."""
    market = Marketplace(spark, data_dir)
    return model_reports.order_amount(market.order_history, market.raw.payments)


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the line item model for duplicate ``(order_id, order_item_id)`` keys."""
    market = Marketplace(spark, data_dir)
    order_items = market.items_atomic(market.order_experience)
    return checks.dq_unique(order_items, ["order_id", "order_item_id"])


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check orders for a null user id, purchase timestamp or delay, all required by the studies."""
    required = ["user_id", "purchase_ts", "delay_days"]
    return checks.dq_not_null(
        Marketplace(spark, data_dir).orders_with("customers"), required
    )


def dq_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for orders whose review score is outside the rating scale."""
    obt = Marketplace(spark, data_dir).orders_with("reviews")
    return checks.dq_domain(obt, "review_score", REVIEW_SCALE, nullable=True)


def dq_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each order's review flag and delivery status match its score and delay."""
    obt = Marketplace(spark, data_dir).orders_with("reviews")
    return checks.dq_consistency(obt, model_reports.order_consistency_rules())


def dq_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the first-order table has exactly one row per user in the order model."""
    purchases = Marketplace(spark, data_dir).purchases
    return checks.dq_key_coverage(
        users.user_first_order(purchases), purchases, "user_id"
    )


def dq_first_order_definition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each first order exists, belongs to its user and is their earliest."""
    purchases = materialize(Marketplace(spark, data_dir).purchases)
    first_orders = materialize(users.user_first_order(purchases))
    return model_reports.dq_first_order_definition(first_orders, purchases)


def dq_obt_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 12 source reconciliation and internal consistency metrics for the order model."""
    market = Marketplace(spark, data_dir)
    obt = materialize(
        _load_orders_for_checks(market).select(*model_reports.CHECKED_ORDER_COLUMNS)
    )
    return model_reports.dq_obt_report(obt, market.raw.orders, market.raw.payments)


def dq_first_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 13 data quality metrics for the first-order table and its category bridge table."""
    market = Marketplace(spark, data_dir)
    purchases = materialize(market.purchases)
    return model_reports.dq_first_order_report(
        purchases, *_build_first_order_tables(market, purchases)
    )


def dq_user_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the user model's user, order and GMV totals and check its internal consistency."""
    obt = materialize(Marketplace(spark, data_dir).order_history)
    return model_reports.dq_user_metrics_report(users.user_metrics(obt), obt)


def dq_stale_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose first order changes after the order updates are applied."""
    raw = RawTables.in_folder(spark, data_dir)
    stored, current = (
        users.user_first_order(orders.delivered_orders(snapshot, raw.customers))
        for snapshot in (raw.orders, apply_order_updates(raw.orders, raw.updates))
    )
    return model_reports.dq_stale_first_orders(stored, current)


def dq_gate(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run the 24 model checks, write each pass/warn/fail status and log the overall result."""
    market = Marketplace(spark, data_dir)
    columns = sorted({*model_reports.CHECKED_ORDER_COLUMNS, *users.HISTORY_COLUMNS})
    obt = materialize(_load_orders_for_checks(market).select(columns))
    gate_result = jobs.run_gate(
        market.raw,
        obt,
        market.items_atomic(obt),
        *_build_first_order_tables(market, obt),
        users.user_metrics(obt),
        _get_quality_namespace(spark, target),
    )
    return gate_result.checks


def _load_orders_for_checks(market: Marketplace) -> DataFrame:
    return market.orders_with("customers", "payments", "reviews")


def _build_first_order_tables(
    market: Marketplace, obt: DataFrame
) -> tuple[DataFrame, DataFrame]:
    first_orders = materialize(users.user_first_order(obt))
    bridge = users.first_order_categories(first_orders, market.categorized_lines)
    return first_orders, materialize(bridge)


def _get_quality_namespace(spark: SparkSession, target: str | None) -> Namespace:
    return Namespace.named(
        spark, target or scratch_folder(spark), jobs.QUALITY_NAMESPACE
    )
