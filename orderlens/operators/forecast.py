"""Forecast the probability that an open order will be delivered severely late.

This is a landmark model. History is replayed at weekly landmarks, and every order open at a
landmark yields a training row with its state at that time. A row is used only if the order's
deadline has passed by the forecast time. The label is then known whether or not the order was
delivered, which avoids censoring bias from excluding slow and lost orders.
"""

import logging
from datetime import datetime
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.frames import join_null_safe
from orderlens.functions import rules
from orderlens.functions.measures import flag
from orderlens.functions.parsing import read_time
from orderlens.functions.times import days_between
from orderlens.operators.orders import with_buyer, with_milestones
from orderlens.operators.stats.evaluation import forecast_quality
from orderlens.operators.stats.features import Scaling
from orderlens.operators.stats.logistic import FitError, logit_fit, logit_score
from orderlens.sources.scratch import materialize

logger = logging.getLogger(__name__)

WITH_SELLER = "with_seller"
WITH_CARRIER = "with_carrier"

# Maximum training rows per historical order, sampled evenly across its timeline, so that an
# order with a mistyped year does not dominate the training data.
MAX_LANDMARKS = 26

_EVENT_COLUMNS = {
    "bought": "purchase_ts",
    "shipped": "carrier_ts",
    "arrived": "delivered_ts",
}
_LANDMARK_DAYS = 7

# Maps each pace feature to its grouping keys and a SQL expression for the duration in days.
_PACE_DEFINITIONS = {
    "seller_pace": (["seller_id"], "shipped - bought"),
    "route_pace": (["seller_state", "customer_state"], "arrived - shipped"),
}
# Smoothing prior: at this many orders, a seller's or route's mean and the global mean weigh equally.
_PRIOR_ORDERS = 10

# Model features. Wait time has a different effect before and after carrier handover, and the
# seller's pace no longer matters once the order has shipped.
_FEATURES = {
    "time_left": "ln(days_left)",
    "seller_wait": "if(is_shipped, 0, log1p(days_in_stage))",
    "carrier_wait": "if(is_shipped, log1p(days_in_stage), 0)",
    "time_allowed": "ln(days_left + days_in_stage)",
    "seller_effect": "if(is_shipped, 0, seller_pace)",
    "route_effect": "route_pace",
}


def get_as_of_time(orders: DataFrame, updates: DataFrame) -> datetime:
    """Return the latest update timestamp, falling back to the latest purchase timestamp."""
    (latest,) = updates.agg(F.max("changed_at")).first()
    return (
        latest
        or with_milestones(orders).agg(F.max("purchase_ts")).first()[0]
        or datetime.max
    )


def build_order_timelines(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return open and delivered orders with their milestones, route and the seller due to ship last.

    Recorded events are assumed to have happened, so future timestamps are capped at ``now``.
    Orders marked shipped get ``shipped_by`` set to ``now``, even without a handover timestamp.
    """
    latest_deadline = F.max(F.struct(read_time("shipping_limit_date"), "seller_id"))
    last_due_sellers = (
        items.filter("seller_id IS NOT NULL")
        .groupBy("order_id")
        .agg(latest_deadline["seller_id"].alias("seller_id"))
    )
    is_delivered = (F.col("order_status") == rules.DELIVERED) & F.isnotnull(
        "delivered_ts"
    )
    times = [
        F.when(F.isnotnull(t), F.least(t, _timestamp_literal(now))).alias(t)
        for t in _EVENT_COLUMNS.values()
    ]
    times.append(
        F.when(F.col("order_status") == rules.SHIPPED, _timestamp_literal(now)).alias(
            "shipped_by"
        )
    )
    return (
        with_buyer(
            with_milestones(orders).filter(rules.is_open() | is_delivered), customers
        )
        .join(last_due_sellers.join(sellers, "seller_id", "left"), "order_id", "left")
        .select(
            "order_id",
            "seller_id",
            "seller_state",
            "customer_state",
            *times,
            "estimated_ts",
        )
    )


def severe_delay_forecast(
    timelines: DataFrame, now: datetime, max_landmarks: int = MAX_LANDMARKS
) -> DataFrame:
    """Score the orders open at ``now`` with a model trained on the history up to that time.

    No events after ``now`` are used. ``basis`` is ``model``, ``past_deadline`` (the probability
    is 1), ``no_estimate`` (the time left is mean-imputed) or ``overall_rate`` (no model could be
    fitted, so the base rate is used). Triggers Spark jobs and scans its input several times; pass
    materialized ``build_order_timelines`` output.
    """
    snapshots = materialize(
        _build_landmark_snapshots(
            _with_pace_features(_timelines_as_of(timelines, now)), max_landmarks
        )
    )
    basis = (
        F.when(F.col("days_left") <= 0, "past_deadline")
        .when(~F.col("is_modelled"), "overall_rate")
        .when(F.isnull("days_left"), "no_estimate")
        .otherwise("model")
    )
    training_data = snapshots.filter("landmark > 0")
    return _with_probability(snapshots.filter("landmark = 0"), training_data).select(
        "order_id",
        _timestamp_literal(now).alias("as_of"),
        "stage",
        "estimated_ts",
        "days_in_stage",
        "days_left",
        basis.alias("basis"),
        F.expr("if(days_left <= 0, 1D, probability) AS severe_delay_probability"),
    )


def forecast_backtest(
    timelines: DataFrame, cutoff: datetime, now: datetime
) -> DataFrame:
    """Forecast as of ``cutoff`` and evaluate each stage against the outcomes known at ``now``.

    Only includes orders that the model scored at ``cutoff`` and whose label is known at ``now``.
    """
    predictions = (
        severe_delay_forecast(timelines, cutoff)
        .filter("basis = 'model'")
        .join(
            _timelines_as_of(timelines, now).select("order_id", "is_severe"), "order_id"
        )
    )
    metrics = forecast_quality(
        predictions, "is_severe", "severe_delay_probability", ["stage"]
    )
    return metrics.withColumnsRenamed({"n": "orders", "observed_rate": "severe_rate"})


def _with_probability(open_orders: DataFrame, training_data: DataFrame) -> DataFrame:
    """Add ``probability``, falling back to the smoothed base rate if no model can be fitted."""
    scaling = Scaling.fit(training_data, list(_FEATURES))
    features = [f"z_{name}" for name, stddev in scaling.deviations.items() if stddev]

    def scale_and_impute(df: DataFrame) -> DataFrame:
        return scaling.apply(df).fillna(0.0, features)

    try:
        model = logit_fit(
            scale_and_impute(training_data), "is_severe", features, "stage"
        )
    except FitError as error:
        logger.warning(
            "The forecast falls back on the overall rate of severe delays: %s", error
        )
        base_rate = training_data.selectExpr(
            "(count_if(is_severe = 1) + 1) / (count(*) + 2)"
        )
        return open_orders.withColumns(
            {"probability": base_rate.scalar(), "is_modelled": F.lit(False)}
        )
    return logit_score(scale_and_impute(open_orders), model).withColumn(
        "is_modelled", F.lit(True)
    )


def _timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def _timelines_as_of(timelines: DataFrame, as_of: datetime) -> DataFrame:
    """Return point-in-time timelines with events as day offsets from ``as_of``, null if later."""
    offsets = {
        event: days_between("moment", column)
        for event, column in _EVENT_COLUMNS.items()
    }
    delay = days_between("estimated_ts", "delivered_ts")
    met_deadline = F.isnotnull("arrived") & (delay <= rules.SEVERE_AFTER_DAYS)
    return (
        timelines.withColumn("moment", _timestamp_literal(as_of))
        .filter("purchase_ts IS NULL OR purchase_ts <= moment")
        .withColumns(
            {event: F.when(offset <= 0, offset) for event, offset in offsets.items()}
        )
        .withColumn(
            "deadline", days_between("moment", "estimated_ts") + rules.SEVERE_AFTER_DAYS
        )
        .withColumn("is_severe", F.when(F.col("deadline") <= 0, 1 - flag(met_deadline)))
    )


def _with_pace_features(timelines: DataFrame) -> DataFrame:
    """Add each seller's and route's smoothed deviation from the global mean duration, in log days.

    The group means are leave-one-out: an order's own duration is excluded to avoid target leakage.
    """
    log_durations = {
        feature: F.expr(f"CASE WHEN {days} >= 0 THEN log1p({days}) END")
        for feature, (_, days) in _PACE_DEFINITIONS.items()
    }
    grouping_sets = [keys for keys, _ in _PACE_DEFINITIONS.values()]
    aggregates = (
        F.struct(F.sum(duration).alias("total"), F.count(duration).alias("n")).alias(
            feature
        )
        for feature, duration in log_durations.items()
    )
    duration_stats = materialize(
        timelines.groupingSets(grouping_sets, *chain(*grouping_sets)).agg(
            *aggregates, (F.grouping("seller_id") == 0).alias("is_seller")
        )
    )
    enriched = timelines
    for (feature, duration), keys in zip(log_durations.items(), grouping_sets):
        feature_rows = duration_stats.filter(
            F.col("is_seller") == ("seller_id" in keys)
        )
        group_stats = feature_rows.select(*keys, f"{feature}.*")
        global_mean = group_stats.selectExpr("try_divide(sum(total), sum(n))").scalar()
        other_order_count = F.col("n") - flag(F.isnotnull(duration))
        residual_sum = (
            F.col("total") - F.zeroifnull(duration) - other_order_count * global_mean
        )
        enriched = (
            join_null_safe(enriched, group_stats, keys)
            .withColumn(
                feature,
                F.zeroifnull(residual_sum / (other_order_count + _PRIOR_ORDERS)),
            )
            .drop("total", "n")
        )
    return enriched


def _build_landmark_snapshots(timelines: DataFrame, max_landmarks: int) -> DataFrame:
    """Snapshot open orders at landmark 0 (the as-of time) and labeled orders at earlier landmarks."""
    latest = f"floor(-least(arrived, deadline) / {_LANDMARK_DAYS}) + 1"
    earliest = f"floor(-bought / {_LANDMARK_DAYS})"
    stride = f"({earliest} - ({latest})) div {max_landmarks} + 1"
    is_training_order = (
        f"is_severe IS NOT NULL AND bought IS NOT NULL AND {latest} <= {earliest}"
    )
    current_landmark = "if(arrived IS NULL, array(0L), array())"
    past_landmarks = (
        f"if({is_training_order}, sequence({latest}, {earliest}, {stride}), array())"
    )
    is_shipped = (
        "coalesce(shipped <= day, landmark = 0 AND shipped_by <= moment, false)"
    )
    return (
        timelines.withColumn(
            "landmark",
            F.explode(F.expr(f"concat({current_landmark}, {past_landmarks})")),
        )
        .withColumn("day", F.col("landmark") * -_LANDMARK_DAYS)
        .withColumn("is_shipped", F.expr(is_shipped))
        .withColumns(
            {
                "stage": F.when(F.col("is_shipped"), WITH_CARRIER).otherwise(
                    WITH_SELLER
                ),
                "days_in_stage": F.expr("day - if(is_shipped, shipped, bought)"),
                "days_left": F.expr("deadline - day"),
            }
        )
        .selectExpr(
            *(
                f"if(landmark = 0, {name}, NULL) AS {name}"
                for name in ("order_id", "estimated_ts")
            ),
            "landmark",
            "stage",
            "days_in_stage",
            "days_left",
            "is_severe",
            *(f"{expression} AS {name}" for name, expression in _FEATURES.items()),
        )
    )
