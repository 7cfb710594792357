"""Repurchase rates by first-order category and product, and category performance metrics.

``lines`` is the line model, or any table of order lines that has ``order_id`` and ``category``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.frames import join_null_safe, union_by_name
from orderlens.functions import rules
from orderlens.functions.measures import count_total, money_total
from orderlens.functions.times import date_of
from orderlens.operators.retention import REPURCHASE_FLAG, repurchase_rate
from orderlens.operators.users import (
    REPURCHASE_DAYS,
    eligible_first_orders,
    eligible_users,
)
from orderlens.sources.scratch import materialize

# Minimum sample size for screening, measured as returning users in the top category.
MIN_RETURNING_USERS = 30

# A category is screened if it has more than this many first-time buyers.
MIN_ACQUISITION_USERS = 500

NO_CATEGORY = "N/A"


def eligible_user_categories(bridge: DataFrame, users: DataFrame) -> DataFrame:
    """Return the first-order categories of eligible users, with each user's repurchase flag."""
    return join_null_safe(
        bridge, eligible_users(users).select("user_id", REPURCHASE_FLAG), ["user_id"]
    )


def category_repurchase_rates(user_categories: DataFrame) -> DataFrame:
    """Compute acquired users, returning users and the repurchase rate per category."""
    return user_categories.groupBy("category").agg(*_acquisition_aggregates())


def top_repurchaser_categories(
    rates: DataFrame, k: int = 10, min_users: int = MIN_RETURNING_USERS
) -> DataFrame:
    """Return the top ``k`` first-order categories by returning users, or one ``N/A`` row if none.

    ``sample_sufficient`` is true if the top category has at least ``min_users`` returning users.
    """
    top_categories = (
        rates.filter("repurchased_users_90d > 0")
        .selectExpr(
            "struct(-repurchased_users_90d AS negated_users, category) AS entry"
        )
        .orderBy("entry")
        .limit(k)
        .agg(F.sort_array(F.collect_list("entry")).alias("top"))
    )
    return top_categories.selectExpr(
        "top", "posexplode_outer(top) AS (place, entry)"
    ).selectExpr(
        "coalesce(place, 0) + 1 AS category_rank",
        f"coalesce(entry.category, '{NO_CATEGORY}') AS category",
        "coalesce(-entry.negated_users, 0) AS returning_users",
        f"coalesce(-get(top, 0).negated_users, 0) >= {min_users} AS sample_sufficient",
    )


def category_sample_check(
    rates: DataFrame, min_users: int = MIN_RETURNING_USERS
) -> DataFrame:
    """Return one row with the top category by returning users and its sample size check."""
    return top_repurchaser_categories(rates, 1, min_users).drop("category_rank")


def hook_category_screen(
    rates: DataFrame,
    users: DataFrame,
    min_users: int = MIN_ACQUISITION_USERS,
    k: int = 10,
) -> DataFrame:
    """Rank categories above ``min_users`` by repurchase rate and flag the top ``k`` as candidates.

    The baseline is computed at user grain, because summing over categories would double count.
    """
    has_enough_users = F.col("acquisition_users") > min_users
    rank_window = Window.partitionBy(has_enough_users).orderBy(
        F.desc("repurchase_rate_90d"), "category"
    )
    return (
        rates.withColumn(
            "baseline_rate", repurchase_rate(users).select("repurchase_rate").scalar()
        )
        .withColumn(
            "screen_rank", F.when(has_enough_users, F.row_number().over(rank_window))
        )
        .withColumn("is_candidate", has_enough_users & (F.col("screen_rank") <= k))
    )


def category_experience(line_model: DataFrame) -> DataFrame:
    """Aggregate sales, late rate and review scores by category. An order counts once per category."""
    order_grain = ["category", "order_id", "is_late", "review_score"]
    seller_grain = ["category", "seller_id"]
    # Grouping sets compute both grains in one shuffle. Each set leaves the other's columns null,
    # so aggregating those columns only picks up rows of the matching grain.
    rollups = (
        line_model.fillna(rules.UNKNOWN, "category")
        .groupingSets([order_grain, seller_grain], *order_grain, "seller_id")
        .agg(
            (F.grouping("order_id") == 0).alias("is_order"),
            F.count("*").alias("lines"),
            F.sum("price").alias("price"),
        )
    )
    is_order = F.col("is_order")
    return rollups.groupBy("category").agg(
        F.sum(F.when(is_order, F.col("lines"))).alias("line_count"),
        money_total(F.when(is_order, F.col("price"))).alias("price"),
        F.count("seller_id").alias("sellers"),
        F.count_if(is_order).alias("orders"),
        F.avg("is_late").alias("late_rate"),
        F.avg("review_score").alias("mean_score"),
        F.avg(rules.bad_review()).alias("bad_rate"),
    )


def product_repurchase_rates(obt: DataFrame, items: DataFrame) -> DataFrame:
    """Compute repurchase metrics per first-order product, including same-product repurchases.

    Triggers Spark jobs and scans the orders several times; pass a materialized table.
    """
    first_orders = materialize(eligible_first_orders(obt))
    days_since_first_order = F.datediff(date_of("purchase_ts"), "first_order_date")
    relevant_orders = (
        obt.join(first_orders, "user_id")
        .withColumn("is_first", F.expr("order_id = first_order_id"))
        .filter(F.col("is_first") | days_since_first_order.between(1, REPURCHASE_DAYS))
    )
    return (
        items.filter("product_id IS NOT NULL")
        .join(relevant_orders, "order_id")
        .groupBy("product_id", "user_id", REPURCHASE_FLAG)
        .agg(
            F.expr("bool_or(is_first) AS was_first"),
            F.expr("bool_or(NOT is_first) AS again"),
        )
        .filter("was_first")
        .groupBy("product_id")
        .agg(
            *_acquisition_aggregates(),
            F.count_if("again").alias("same_product_users_90d"),
        )
    )


def next_category_transitions(obt: DataFrame, lines: DataFrame) -> DataFrame:
    """Count category transitions from each user's first order to their next one on a later day."""
    first_two_visits = (
        obt.filter("user_id IS NOT NULL AND purchase_ts IS NOT NULL")
        .groupBy("user_id", date_of("purchase_ts").alias("day"))
        .agg(F.expr("min(struct(purchase_ts, order_id)).order_id AS order_id"))
        .groupBy("user_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(day, order_id))).order_id AS order_ids"
            )
        )
        .filter("size(order_ids) > 1")
        .selectExpr(
            "user_id", "posexplode(slice(order_ids, 1, 2)) AS (visit, order_id)"
        )
    )
    basket_aggregates = [
        F.expr(
            f"sort_array(collect_set(category) FILTER (WHERE visit = {visit})) AS {name}"
        )
        for visit, name in enumerate(["first_basket", "next_basket"])
    ]
    # Pre-aggregate users by basket pair before exploding the baskets into category pairs.
    basket_pairs = (
        lines.select("order_id", rules.coalesce_unknown("category"))
        .join(first_two_visits, "order_id")
        .groupBy("user_id")
        .agg(*basket_aggregates)
        .groupBy("first_basket", "next_basket")
        .agg(F.count("*").alias("users"))
    )
    transitions = (
        basket_pairs.selectExpr("*", "explode(first_basket) AS first_category")
        .selectExpr("*", "posexplode(next_basket) AS (place, next_category)")
        .groupBy("first_category", "next_category")
        .agg(
            F.sum("users").alias("users"),
            F.expr("sum(if(place = 0, users, 0)) AS counted_once"),
        )
    )
    cohort_size = F.sum("counted_once").over(Window.partitionBy("first_category"))
    return transitions.withColumns(
        {
            "first_category_users": cohort_size,
            "transition_share": F.col("users") / cohort_size,
        }
    ).drop("counted_once")


def approx_distinct_buyers(
    obt: DataFrame, lines: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct buyers by category and month, with null-keyed subtotals and grand total.

    One HyperLogLog sketch is built per category and month, and the totals are unions of those.
    The relative standard error is ``1.04 / sqrt(2 ** sketch_bits)``, 0.8% by default.
    """
    buyers = obt.filter("user_id IS NOT NULL AND purchase_month IS NOT NULL").select(
        "order_id", "purchase_month", F.xxhash64("user_id").alias("user")
    )
    keys = ["category", "purchase_month"]
    sketches = (
        lines.select("order_id", rules.coalesce_unknown("category"))
        .join(buyers, "order_id")
        .groupBy(keys)
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("user", sketch_bits).alias("users"),
        )
    )
    aggregates = [
        count_total("lines").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    ]
    with_subtotals = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        *aggregates
    )
    return union_by_name([with_subtotals, sketches.agg(*aggregates)])


def _acquisition_aggregates() -> list[Column]:
    return [
        F.count("*").alias("acquisition_users"),
        F.sum(REPURCHASE_FLAG).alias("repurchased_users_90d"),
        F.avg(REPURCHASE_FLAG).alias("repurchase_rate_90d"),
    ]
