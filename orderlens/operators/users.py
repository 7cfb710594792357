"""User models: first order, first-order categories, lifetime metrics and RFM scores.

Orders without a known buyer are grouped under a null ``user_id``. The null key or a reseller may
account for a large share of all orders. To avoid skew, no step collects a user's orders in one
partition: they are first aggregated per user or reduced to one entry per purchase date, which
bounds the group size by the number of calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import rules
from orderlens.functions.measures import flag, money_total
from orderlens.functions.times import date_of
from orderlens.operators.ranking import with_ntiles

# Repurchase window and lifetime value (LTV) horizons, in days since the first order.
REPURCHASE_DAYS = 90
LTV_HORIZONS = (90, 365)

# Inclusive recency upper bounds, in days, for scores 5, 4, 3 and 2, and the frequency score cap.
RECENCY_EDGES = (30, 90, 180, 365)
MAX_FREQUENCY_SCORE = 5

# Order model columns required to build the user model.
HISTORY_COLUMNS = (
    "order_id",
    "user_id",
    "customer_state",
    "purchase_ts",
    "gmv",
    "delay_days",
    "delivery_status",
)

# Maps each ntile score column to the monetary column it ranks.
AMOUNT_SCORES = {
    "m_score": "monetary",
    "ltv90_score": "monetary_90d",
    "ltv365_score": "monetary_365d",
}


def user_first_order(obt: DataFrame) -> DataFrame:
    """Return each user's earliest order. Null timestamps sort last; the lowest id breaks ties."""
    first_orders = obt.groupBy("user_id").agg(_first_order())
    return first_orders.selectExpr(
        "user_id",
        "first_order.order_id AS first_order_id",
        "first_order.purchase_ts AS first_purchase_ts",
    )


def first_order_categories(
    first_orders: DataFrame, order_items: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the bridge table from each user to the distinct categories of their first order.

    ``keep`` lists additional columns of ``first_orders`` to include in the output.
    """
    first_order_ids = first_orders.selectExpr(
        "user_id", "first_order_id AS order_id", *keep
    )
    first_items = order_items.join(first_order_ids, "order_id")
    # Each user has one first order, so deduplication can reuse the join's order_id partitioning.
    bridge = first_items.select(
        "order_id", "user_id", rules.coalesce_unknown("category"), *keep
    ).distinct()
    return bridge.drop("order_id")


def user_metrics(
    obt: DataFrame,
    days: int = REPURCHASE_DAYS,
    horizons: Sequence[int] = LTV_HORIZONS,
    observed_until: Column | None = None,
) -> DataFrame:
    """Build the user model: order history, primary state, censored repurchase and LTV by horizon.

    A user is *eligible* once ``days`` have passed between their first order and ``observed_until``,
    which defaults to the latest purchase date. Until then the repurchase outcome is unknown and
    left null. The null ``user_id`` represents many buyers, so it is not assigned a state, a
    repurchase or a windowed LTV.
    """
    if observed_until is None:
        observed_until = latest_purchase_date(obt)
    daily = obt.groupBy("user_id", date_of("purchase_ts").alias("day")).agg(
        F.count("*").alias("orders"),
        F.sum("gmv").alias("gmv"),
        F.sum("delay_days").alias("delay_sum"),
        F.count("delay_days").alias("delay_count"),
        F.count_if(F.col("delivery_status") == rules.LATE_SEVERE).alias("severe"),
        _latest_state(),
    )
    # The date is enough to order daily rows, so timestamps and order ids skip the next shuffle.
    dated_state = F.struct(F.isnull("day"), "day", "latest.customer_state")
    daily = daily.withColumn("latest", F.when(F.isnotnull("latest"), dated_state))
    first_day = F.min("day").over(Window.partitionBy("user_id"))
    with_age = daily.withColumn(
        "age", F.when(F.isnotnull("user_id"), F.datediff("day", first_day))
    )
    age = F.col("age")
    ltv_aggs = {
        f"monetary_{h}d": money_total(F.when(age <= h, F.col("gmv"))) for h in horizons
    }
    history_aggs = {
        "first_order_date": F.min("day"),
        "last_order_date": F.max("day"),
        "frequency": F.sum("orders"),
        "monetary": money_total("gmv"),
        "avg_delay_days": F.expr("try_divide(sum(delay_sum), sum(delay_count))"),
        "severe_late_rate": F.expr("sum(severe) / sum(orders)"),
        "primary_state": F.expr("max(latest).customer_state"),
    }
    aggs = {
        **history_aggs,
        **ltv_aggs,
        "return_date": F.min(F.when(age > 0, F.col("day"))),
    }
    users = with_age.groupBy("user_id").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return users.select(
        "user_id",
        *history_aggs,
        *_repurchase_flags(observed_until, days),
        *ltv_aggs,
        F.col("monetary").alias("monetary_long"),
    )


def user_primary_state(obt: DataFrame) -> DataFrame:
    """Return the latest non-null customer state for each known user."""
    latest = obt.groupBy("user_id").agg(_latest_state()).filter("latest IS NOT NULL")
    return latest.selectExpr("user_id", "latest.customer_state AS primary_state")


def user_order_summary(obt: DataFrame) -> DataFrame:
    """Compute first/last order date, order count, GMV, mean delay and severe-late rate per user."""
    return obt.groupBy("user_id").agg(
        F.min(date_of("purchase_ts")).alias("first_order_date"),
        F.max(date_of("purchase_ts")).alias("last_order_date"),
        F.count("*").alias("frequency"),
        money_total("gmv").alias("monetary"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.avg(flag(F.col("delivery_status") == rules.LATE_SEVERE)).alias(
            "severe_late_rate"
        ),
    )


def ltv_windows(obt: DataFrame, horizons: Sequence[int] = LTV_HORIZONS) -> DataFrame:
    """Return each user's GMV within each horizon after their first order, plus lifetime GMV."""
    ltv_columns = [f"monetary_{horizon}d" for horizon in horizons]
    return user_metrics(obt, horizons=horizons).select(
        "user_id", *ltv_columns, "monetary_long"
    )


def purchase_dates(
    purchases: DataFrame, date_col: Column, *extra_aggs: Column
) -> DataFrame:
    """Return each user's first, second and last distinct purchase dates.

    ``extra_aggs`` are additional aggregations to compute in the same shuffle.
    """
    users = purchases.groupBy("user_id").agg(
        F.sort_array(F.collect_set(date_col)).alias("days"), *extra_aggs
    )
    return users.selectExpr(
        "* EXCEPT (days)",
        "get(days, 0) AS first_order_date",
        "try_element_at(days, -1) AS last_order_date",
        "get(days, 1) AS return_date",
    )


def repurchase_window(obt: DataFrame, days: int = REPURCHASE_DAYS) -> DataFrame:
    """Compute only the two repurchase flags of ``user_metrics``, in a single shuffle."""
    user_dates = purchase_dates(obt, date_of("purchase_ts"))
    return user_dates.select(
        "user_id", *_repurchase_flags(latest_purchase_date(obt), days)
    )


def first_order_outcomes(obt: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return each user's first-order id, date and ``columns``, with their repurchase flags.

    Equivalent to joining the user, first-order and order models, but avoids the joins.
    """
    return purchase_dates(obt, date_of("purchase_ts"), _first_order(*columns)).select(
        "user_id",
        F.col("first_order.order_id").alias("first_order_id"),
        "first_order_date",
        *(f"first_order.{name}" for name in columns),
        *_repurchase_flags(latest_purchase_date(obt), REPURCHASE_DAYS),
    )


def eligible_first_orders(obt: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return ``first_order_outcomes`` for known users whose 90-day window has closed."""
    return eligible_users(first_order_outcomes(obt, columns)).filter(
        "user_id IS NOT NULL"
    )


def eligible_users(users: DataFrame) -> DataFrame:
    """Filter to users whose 90-day repurchase window has closed."""
    return users.filter("eligible_repurchase_90d = 1")


def latest_purchase_date(obt: DataFrame) -> Column:
    """Return the latest purchase date (the observation cutoff) as a scalar subquery."""
    return obt.agg(F.max(date_of("purchase_ts"))).scalar()


def is_window_closed(end_date: Column, days: int = REPURCHASE_DAYS) -> Column:
    """Return whether ``end_date`` is at least ``days`` after ``first_order_date``."""
    return F.datediff(end_date, "first_order_date") >= days


def repurchased_within(days: int = REPURCHASE_DAYS) -> Column:
    """Return 1 if ``return_date`` is at most ``days`` after ``first_order_date``, else 0."""
    return flag(F.datediff("return_date", "first_order_date") <= days)


def user_rfm(
    metrics: DataFrame, recency_edges: Sequence[int] = RECENCY_EDGES, num_tiles: int = 5
) -> DataFrame:
    """Add recency, frequency, monetary and per-horizon LTV scores to the user model.

    Each monetary column present is scored with exact ntiles over all users. This triggers Spark
    jobs, so pass a materialized table.
    """
    amount_scores = {
        score: name for score, name in AMOUNT_SCORES.items() if name in metrics.columns
    }
    recency_flags = (flag(F.col("recency_days") <= edge) for edge in recency_edges)
    as_of_date = metrics.agg(F.max("last_order_date")).scalar()
    scored = with_ntiles(metrics, amount_scores, "user_id", num_tiles).withColumn(
        "recency_days", F.datediff(as_of_date, "last_order_date") + 1
    )
    return scored.select(
        *metrics.columns,
        "recency_days",
        sum(recency_flags, F.lit(1)).alias("r_score"),
        F.least("frequency", F.lit(MAX_FREQUENCY_SCORE)).cast("int").alias("f_score"),
        *amount_scores,
        F.col("m_score").alias("ltvlong_score"),
    )


def _first_order(*extra_columns: str) -> Column:
    sort_key = F.struct(
        F.isnull("purchase_ts"), "purchase_ts", "order_id", *extra_columns
    )
    return F.min(sort_key).alias("first_order")


def _latest_state() -> Column:
    # An order with a null purchase timestamp sorts as the latest.
    sort_key = F.struct(
        F.isnull("purchase_ts"), "purchase_ts", "order_id", "customer_state"
    )
    has_user_and_state = F.expr("user_id IS NOT NULL AND customer_state IS NOT NULL")
    return F.max(F.when(has_user_and_state, sort_key)).alias("latest")


def _repurchase_flags(end_date: Column, days: int) -> list[Column]:
    is_eligible = is_window_closed(end_date, days)
    repurchased = F.when(F.isnull("user_id"), 0).otherwise(repurchased_within(days))
    return [
        flag(is_eligible).alias(f"eligible_repurchase_{days}d"),
        F.when(is_eligible, repurchased).alias(f"repurchase_within_{days}d"),
    ]
