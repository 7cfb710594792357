"""Seller governance: shipping SLA breaches relative to peers, and the associated sales exposure.

SLA breaches are a proxy for a seller's contribution to late deliveries, and item prices are a proxy
for exposure. The results prioritize sellers for review; they don't prove fault or loss.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.frames import prepend_labels, union_by_name
from orderlens.functions.measures import flag, money_total, ratio_or_zero
from orderlens.functions.parsing import read_money, read_time, read_whole
from orderlens.functions.times import month_number
from orderlens.operators.ranking import with_row_number
from orderlens.operators.stats.descriptive import describe
from orderlens.operators.stats.effects import two_way_effects
from orderlens.sources.scratch import materialize

# Seller segments, in order: slow/low sales, slow/high sales, on-time/high sales, on-time/low sales.
BAD = "Bad"
POTENTIAL = "Potential"
GOOD = "Good"
STANDARD = "Standard"

# A seller is active above this many orders, and slow above this gap to the state's breach rate.
MIN_ORDERS = 30
BREACH_GAP_THRESHOLD = 0.05

# Profit sensitivity scenarios, in percent.
RECOVERY_PCTS = (5, 10, 15, 20, 25, 30)
MARGIN_PCTS = (10, 15, 20)

# Prevents a gap equal to the threshold from exceeding it due to floating-point error.
_GAP_EPSILON = 1e-12

_EXPECTED_BREACHED_ORDERS = "order_volume * sla_breach_rate"


def seller_sla_audit(
    items: DataFrame, obt: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return delivered line items, flagging those that reached the carrier after their deadline.

    Null timestamps are not counted as breaches. ``keep`` lists extra order columns to include.
    """
    line_items = items.select(
        "order_id",
        read_whole("order_item_id").alias("order_item_id"),
        "seller_id",
        read_money("price").alias("price"),
        read_time("shipping_limit_date").alias("shipping_limit_date"),
    ).join(obt.select("order_id", "carrier_ts", *keep), "order_id")
    return line_items.withColumn(
        "is_sla_breach", flag(F.expr("carrier_ts > shipping_limit_date"))
    )


def seller_stats(audit: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return each seller's state, distinct order count, sales and line-item SLA breach rate."""
    metrics = (
        audit.filter("seller_id IS NOT NULL")
        .groupBy("seller_id")
        .agg(
            F.count_distinct("order_id").alias("order_volume"),
            money_total("price").alias("price"),
            F.avg("is_sla_breach").alias("sla_breach_rate"),
        )
    )
    with_state = metrics.join(sellers, "seller_id", "left")
    return with_state.select("seller_id", "seller_state", *metrics.columns[1:])


def seller_peer_gap(stats: DataFrame) -> DataFrame:
    """Add the unweighted mean breach rate of the seller's state, and the seller's gap to it.

    Both are null for sellers with a null state. Runs a Spark job; pass a materialized table.
    """
    benchmarks = stats.groupBy("seller_state").agg(
        F.avg("sla_breach_rate").alias("state_avg_breach_rate")
    )
    # seller_state can be skewed, and Spark can't split a skewed join fed by an aggregate on the
    # join key. Materializing lets it broadcast the table if small, or use a skew join otherwise.
    return stats.join(materialize(benchmarks), "seller_state", "left").selectExpr(
        *stats.columns,
        "state_avg_breach_rate",
        "sla_breach_rate - state_avg_breach_rate AS performance_gap",
    )


def seller_segments(
    gaps: DataFrame,
    min_orders: int = MIN_ORDERS,
    gap_threshold: float = BREACH_GAP_THRESHOLD,
) -> DataFrame:
    """Assign active sellers to four segments by breach rate gap and sales versus their median.

    Runs Spark jobs and scans its input twice.
    """
    active = gaps.filter(F.col("order_volume") > min_orders)
    median = describe(active, "price", quantiles={"median": 0.5}).select("median")
    is_slow = F.col("performance_gap") - gap_threshold > _GAP_EPSILON
    has_high_sales = F.expr("double(price) > price_threshold")
    segment = (
        F.when(is_slow & has_high_sales, POTENTIAL)
        .when(is_slow, BAD)
        .when(has_high_sales, GOOD)
        .otherwise(STANDARD)
    )
    return active.withColumn("price_threshold", median.scalar()).withColumn(
        "segment", segment
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Return the seller count, total sales, mean breach rate and sales rank of each segment."""
    totals = segments.groupBy("segment").agg(
        F.count("*").alias("sellers"),
        money_total("price").alias("price"),
        F.avg("sla_breach_rate").alias("mean_breach_rate"),
    )
    sales_window = Window.orderBy(F.desc("price"), "segment")
    return totals.withColumn("price_rank", F.row_number().over(sales_window))


def seller_review_queue(segments: DataFrame, segment: str = BAD) -> DataFrame:
    """Rank the sellers in ``segment`` by expected breached orders, descending."""
    segment_sellers = segments.filter(F.col("segment") == segment).selectExpr(
        "seller_id",
        "seller_state",
        "order_volume",
        "price",
        "sla_breach_rate",
        "performance_gap",
        f"{_EXPECTED_BREACHED_ORDERS} AS expected_breached_orders",
    )
    order_by = [F.desc("expected_breached_orders"), "seller_id"]
    return with_row_number(segment_sellers, "queue_position", order_by)


def breach_concentration(segments: DataFrame, segment: str = BAD) -> DataFrame:
    """Return one row with a segment's share of sellers and breached orders, and its total sales."""
    in_segment = F.col("segment") == segment
    breached_orders = F.expr(_EXPECTED_BREACHED_ORDERS)
    segment_breaches = F.zeroifnull(F.sum(F.when(in_segment, breached_orders)))
    total_breaches = F.zeroifnull(F.sum(breached_orders))
    return segments.agg(
        F.count("*").alias("active_sellers"),
        F.count_if(in_segment).alias("bad_sellers"),
        F.avg(flag(in_segment)).alias("bad_share"),
        segment_breaches.alias("bad_breached_orders"),
        total_breaches.alias("total_breached_orders"),
        ratio_or_zero(segment_breaches, total_breaches).alias("concentration"),
        money_total(F.when(in_segment, F.col("price"))).alias("exposure"),
        F.avg(F.when(in_segment, F.col("sla_breach_rate"))).alias("bad_breach_rate"),
    )


def risk_exposure(segments: DataFrame, segment: str = BAD) -> DataFrame:
    """Return one row with a segment's total sales (0 if empty) and mean breach rate."""
    return breach_concentration(segments, segment).select("exposure", "bad_breach_rate")


def profit_sensitivity(
    segments: DataFrame,
    recovery_pcts: Sequence[int] = RECOVERY_PCTS,
    margin_pcts: Sequence[int] = MARGIN_PCTS,
) -> DataFrame:
    """Estimate the profit saved for each combination of exposure recovery rate and margin."""
    return (
        risk_exposure(segments)
        .withColumn("margin_pct", F.explode(F.lit(list(margin_pcts))))
        .withColumn("recovery_pct", F.explode(F.lit(list(recovery_pcts))))
        .selectExpr(
            "margin_pct",
            "recovery_pct",
            "format_string('Margin %s%%', margin_pct) AS margin_label",
            "format_string('Recovery %s%%', recovery_pct) AS recovery_label",
            "exposure",
            "double(exposure) * recovery_pct / 100 * margin_pct / 100 AS saved_profit",
        )
    )


def profit_matrix(
    scenarios: DataFrame, recovery_pcts: Sequence[int] = RECOVERY_PCTS
) -> DataFrame:
    """Pivot ``profit_sensitivity`` to one row per margin and one column per recovery rate."""
    labels = [f"Recovery {pct}%" for pct in recovery_pcts]
    pivoted = scenarios.groupBy("margin_pct", "margin_label").pivot(
        "recovery_label", labels
    )
    return pivoted.max("saved_profit").orderBy("margin_pct").drop("margin_pct")


def seller_breach_trend(items: DataFrame, obt: DataFrame, months: int = 3) -> DataFrame:
    """Return each seller's monthly breach rate and rolling rate over ``months`` calendar months."""
    monthly = (
        seller_sla_audit(items, obt, keep=["purchase_month"])
        .filter("seller_id IS NOT NULL AND purchase_month IS NOT NULL")
        .groupBy("seller_id", "purchase_month")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("is_sla_breach").alias("breaches"),
            F.avg("is_sla_breach").alias("breach_rate"),
        )
    )
    rolling_window = (
        Window.partitionBy("seller_id")
        .orderBy(month_number("purchase_month"))
        .rangeBetween(1 - months, Window.currentRow)
    )
    line_count = F.sum("line_count").over(rolling_window)
    return monthly.withColumns(
        {
            "rolling_lines": line_count,
            "rolling_breach_rate": F.sum("breaches").over(rolling_window) / line_count,
        }
    )


def approx_heavy_breachers(audit: DataFrame, share: float = 0.001) -> DataFrame:
    """Return all sellers with over ``share`` of all breaches, and none with under half that share.

    Uses a fixed-size frequent-items sketch to avoid a shuffle by seller. The sketch overcounts by
    at most ``3.5 * total / max_items_tracked``, which here is a quarter of ``share * total``.
    """
    max_items_tracked = math.ceil(14 / share)
    top_k = math.ceil(2 / share)
    top_sellers = audit.filter(
        "seller_id IS NOT NULL AND is_sla_breach = 1"
    ).selectExpr(
        f"approx_top_k(seller_id, {top_k}, {max_items_tracked}) AS top",
        "count(*) AS total_breaches",
    )
    return top_sellers.selectExpr(
        "inline(top) AS (seller_id, approx_breaches)", "total_breaches"
    ).filter(F.col("approx_breaches") > 0.75 * share * F.col("total_breaches"))


def seller_delay_effects(
    obt: DataFrame, items: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Estimate seller and customer state effects on fulfilment days, controlling for each other.

    ``penalty`` shrinks effects with few observations towards 0. Runs Spark jobs.
    """
    order_sellers = items.select("order_id", "seller_id").dropna()
    order_durations = obt.select(
        "order_id", "customer_state", "total_fulfill_days"
    ).dropna()
    observations = order_sellers.join(order_durations, "order_id").distinct()
    factor_effects = two_way_effects(
        observations, "total_fulfill_days", "seller_id", "customer_state", penalty
    )
    effects = union_by_name(
        prepend_labels(df, effect_kind=kind)
        for df, kind in zip(factor_effects, ("seller", "state"))
    )
    return effects.withColumnsRenamed({"key": "effect_key", "effect": "effect_days"})
