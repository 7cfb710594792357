"""Queries for delivery performance and its effect on reviews."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderlens.frames import prepend_labels, union_by_name
from orderlens.jobs import studies
from orderlens.operators import backlog, delivery, forecast, users
from orderlens.operators.changes import apply_order_updates
from orderlens.operators.stats import descriptive, inference
from orderlens.plans.marketplace import Marketplace
from orderlens.session import run_concurrently
from orderlens.sources.raw import RawTables
from orderlens.sources.scratch import materialize, scratch_folder


def fulfillment_cliff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review scores across on-time, slightly late and severely late deliveries."""
    return delivery.fulfillment_cliff(
        Marketplace(spark, data_dir).orders_with("reviews")
    )


def delivery_experience_analysis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full delivery study, write its results and return the summary metrics."""
    obt = Marketplace(spark, data_dir).orders_with("items", "payments", "reviews")
    study_input = materialize(obt.select(*studies.DELIVERY_STUDY_COLUMNS))
    return studies.delivery_study(study_input, target or scratch_folder(spark))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for order and user metrics."""
    columns = sorted({*studies.PROFILED_ORDER_COLUMNS, *users.HISTORY_COLUMNS})
    order_model = Marketplace(spark, data_dir).orders_with(
        "customers", "payments", "reviews"
    )
    obt = materialize(order_model.select(columns))
    order_stats, user_stats = run_concurrently(
        spark,
        lambda: descriptive.numeric_profile(obt, studies.PROFILED_ORDER_COLUMNS),
        lambda: descriptive.numeric_profile(
            users.user_rfm(materialize(users.user_metrics(obt)))
        ),
    )
    return union_by_name(
        [
            prepend_labels(order_stats, table_name="orders_obt"),
            prepend_labels(user_stats, table_name="user_rfm"),
        ]
    )


def review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of delivered orders that have a review score."""
    return delivery.review_coverage(Marketplace(spark, data_dir).orders_with("reviews"))


def delay_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review coverage and the correlation between days late and review score."""
    obt = materialize(Marketplace(spark, data_dir).order_experience.drop("order_id"))
    return delivery.delay_score_correlation(obt)


def pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of review score and signed delay (negative if early)."""
    obt = Marketplace(spark, data_dir).orders_with("reviews")
    return descriptive.pearson(obt, "delay_days", "review_score")


def spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of review score and signed delay (negative if early)."""
    obt = materialize(Marketplace(spark, data_dir).order_experience.drop("order_id"))
    return descriptive.spearman(obt, "delay_days", "review_score")


def group_mean_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score and 95% bootstrap confidence interval by delivery status."""
    obt = Marketplace(spark, data_dir).orders_with("reviews")
    return inference.group_mean_ci(obt, "review_score", ["delivery_status"], "order_id")


def delay_day_score_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review scores by day of delay and evaluate each day as a bad-review threshold."""
    return delivery.delay_day_score_curve(
        Marketplace(spark, data_dir).orders_with("reviews")
    )


def delay_risk_monotone_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit bad-review risk as a non-decreasing function of delay in hours."""
    return delivery.delay_risk_monotone_fit(
        Marketplace(spark, data_dir).orders_with("reviews")
    )


def monthly_order_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month trends in orders, buyers, sales, delays and review scores."""
    obt = Marketplace(spark, data_dir).orders_with("customers", "payments", "reviews")
    return delivery.monthly_order_trend(obt)


def weekday_handling_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seller handling times for orders placed on weekends and weekdays."""
    return delivery.weekday_handling_speed(Marketplace(spark, data_dir).orders_with())


def route_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize approval, handling and shipping times for each state-to-state route."""
    market = Marketplace(spark, data_dir)
    obt = market.orders_with("customers")
    return delivery.route_fulfillment(obt, market.raw.items, market.raw.sellers)


def late_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late deliveries in which a seller missed the shipping deadline."""
    market = Marketplace(spark, data_dir)
    obt = market.orders_with("payments", "reviews")
    return delivery.late_order_attribution(obt, market.raw.items)


def approx_fulfillment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail durations of each fulfillment stage by customer state."""
    obt = Marketplace(spark, data_dir).orders_with("customers")
    return delivery.approx_fulfillment_quantiles(obt)


def in_transit_severe_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each open order's risk of arriving over three days late, as of the latest update."""
    return forecast.severe_delay_forecast(
        *_load_timelines_and_as_of_time(spark, data_dir)
    )


def in_transit_forecast_backtest(
    spark: SparkSession, data_dir: str, days_back: int = 45
) -> DataFrame:
    """Backtest the severe-delay forecast from ``days_back`` days earlier against later outcomes."""
    timelines, as_of = _load_timelines_and_as_of_time(spark, data_dir)
    return forecast.forecast_backtest(timelines, as_of - timedelta(days_back), as_of)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily midnight snapshots of open orders and their delays, by state and stage."""
    raw = RawTables.in_folder(spark, data_dir)
    as_of = forecast.get_as_of_time(raw.orders, raw.updates)
    current = apply_order_updates(raw.orders, raw.updates)
    return backlog.open_order_backlog(
        current, raw.closures, raw.customers, raw.payments, as_of
    )


def _load_timelines_and_as_of_time(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, datetime]:
    raw = RawTables.in_folder(spark, data_dir)
    as_of = forecast.get_as_of_time(raw.orders, raw.updates)
    current = apply_order_updates(raw.orders, raw.updates)
    timelines = forecast.build_order_timelines(
        current, raw.customers, raw.items, raw.sellers, as_of
    )
    return materialize(timelines), as_of
