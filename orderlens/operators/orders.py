"""Build the order model and the line model.

Lines, payments and reviews are each pre-aggregated to one row per order before joining to orders.
This prevents join fan-out and reduces skew by collapsing very large orders before any shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import rules
from orderlens.functions.measures import TOTAL_TYPE, flag
from orderlens.functions.parsing import read_money, read_time, read_whole
from orderlens.functions.times import (
    days_between,
    hours_between,
    iso_weekday,
    month_label,
)

# Maps the five order milestones to their raw source columns.
MILESTONES = {
    "purchase_ts": "order_purchase_timestamp",
    "approved_ts": "order_approved_at",
    "carrier_ts": "order_delivered_carrier_date",
    "delivered_ts": "order_delivered_customer_date",
    "estimated_ts": "order_estimated_delivery_date",
}

# Durations between milestones in the order model.
DURATION_COLUMNS = (
    "approve_hours",
    "handling_days",
    "shipping_days",
    "total_fulfill_days",
    "delay_days",
)

# Order-level columns denormalized onto each line.
EXPERIENCE_COLUMNS = ("review_score", "has_review", "delay_days")

_MODEL_COLUMNS = (
    "user_id",
    "order_id",
    "customer_state",
    *MILESTONES,
    *DURATION_COLUMNS,
    "delivery_status",
    "items_cnt",
    "sellers_cnt",
    "items_value",
    "freight_value",
    "is_voucher_user",
    "gmv",
    "freight_ratio",
    "avg_item_price",
    "payment_method",
    "review_score",
    "has_review",
    "purchase_month",
    "purchase_dow",
)


def with_milestones(orders: DataFrame) -> DataFrame:
    """Add the five parsed milestone timestamps to raw orders of any status."""
    return orders.withColumns(
        {name: read_time(raw) for name, raw in MILESTONES.items()}
    )


def with_buyer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the buyer's ``user_id`` and state to each order; null if no customer matches."""
    buyers = customers.selectExpr(
        "customer_id", "customer_unique_id AS user_id", "customer_state"
    )
    return orders.join(buyers, "customer_id", "left")


def filter_delivered(orders: DataFrame) -> DataFrame:
    """Filter to orders marked delivered that have a delivery timestamp, and add their milestones."""
    delivered = orders.filter(F.col("order_status") == rules.DELIVERED)
    return with_milestones(delivered).filter("delivered_ts IS NOT NULL")


def delivered_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per delivered order, with its buyer and five milestones."""
    return with_buyer(filter_delivered(orders), customers).select(
        "order_id", "user_id", "customer_state", *MILESTONES
    )


def order_item_rollup(items: DataFrame) -> DataFrame:
    """Aggregate line count, distinct seller count, total price and total freight per order."""
    return items.groupBy("order_id").agg(
        F.count("*").alias("items_cnt"),
        F.count_distinct("seller_id").alias("sellers_cnt"),
        F.sum(read_money("price")).alias("items_value"),
        F.sum(read_money("freight_value")).alias("freight_value"),
    )


def order_payment_rollup(payments: DataFrame) -> DataFrame:
    """Aggregate amount paid (GMV), ``+``-delimited payment types and a voucher flag per order."""
    order_payments = payments.groupBy("order_id").agg(
        F.sum(read_money("payment_value")).alias("gmv"),
        F.collect_set("payment_type").alias("types"),
    )
    return order_payments.selectExpr(
        "order_id",
        "gmv",
        "CASE WHEN size(types) > 0 THEN array_join(sort_array(types), '+') END AS payment_method",
        f"int(array_contains(types, '{rules.VOUCHER}')) AS is_voucher_user",
    )


def order_review_rollup(reviews: DataFrame) -> DataFrame:
    """Return the lowest score per order, since the worst review is the one later buyers read."""
    return reviews.groupBy("order_id").agg(
        F.min(read_whole("review_score")).alias("review_score")
    )


def duration_expressions() -> dict[str, Column]:
    """Return the expressions that derive the ``DURATION_COLUMNS`` from the milestones."""
    return {
        "approve_hours": hours_between("purchase_ts", "approved_ts"),
        "handling_days": days_between("approved_ts", "carrier_ts"),
        "shipping_days": days_between("carrier_ts", "delivered_ts"),
        "total_fulfill_days": days_between("purchase_ts", "delivered_ts"),
        "delay_days": days_between("estimated_ts", "delivered_ts"),
    }


def orders_obt(
    orders: DataFrame,
    customers: DataFrame | None = None,
    items: DataFrame | None = None,
    payments: DataFrame | None = None,
    reviews: DataFrame | None = None,
    severe_after_days: float = rules.SEVERE_AFTER_DAYS,
) -> DataFrame:
    """Build the order model ("one big table"), with one denormalized row per delivered order.

    Includes the buyer, milestones, durations, delivery status, and the item, payment and review
    rollups. Missing counts and amounts default to 0; a missing score stays null. Omitting an
    optional table skips its join and its columns.
    """
    model = filter_delivered(orders)
    derived = {
        **duration_expressions(),
        "purchase_month": month_label("purchase_ts"),
        "purchase_dow": iso_weekday("purchase_ts"),
    }
    if customers is not None:
        model = with_buyer(model, customers)
    if items is not None:
        model = model.join(order_item_rollup(items), "order_id", "left")
        derived |= _zero_if_missing("bigint", "items_cnt", "sellers_cnt")
        derived |= _zero_if_missing(TOTAL_TYPE, "items_value", "freight_value")
    if payments is not None:
        model = model.join(order_payment_rollup(payments), "order_id", "left")
        derived |= _zero_if_missing("int", "is_voucher_user") | _zero_if_missing(
            TOTAL_TYPE, "gmv"
        )
        derived["payment_method"] = rules.coalesce_unknown("payment_method")
    if items is not None and payments is not None:
        # All columns are derived in one projection, so the ratios use values before null filling.
        derived["freight_ratio"] = F.expr(
            "if(gmv > 0, double(freight_value) / double(gmv), 0D)"
        )
        derived["avg_item_price"] = F.expr("double(gmv) / items_cnt")
    if reviews is not None:
        model = model.join(order_review_rollup(reviews), "order_id", "left")
        derived["has_review"] = flag(F.isnotnull("review_score"))

    status = rules.delivery_status("delay_days", severe_after_days)
    model = model.withColumns(derived).withColumn("delivery_status", status)
    available_columns = set(model.columns)
    return model.selectExpr(
        *(name for name in _MODEL_COLUMNS if name in available_columns)
    )


def with_category(
    items: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Add each line's English ``category``; null if the product or translation is missing."""
    categories = products.join(translation, "product_category_name").selectExpr(
        "product_id", "product_category_name_english AS category"
    )
    return items.join(categories, "product_id", "left")


def items_atomic(
    items: DataFrame, obt: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Build the line model: one row per delivered order line, with its category, review and delay.

    Pass a materialized order model so Spark can apply skew join optimization to very large orders.
    """
    lines = items.select(
        "order_id",
        read_whole("order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        read_money("price").alias("price"),
    )
    return (
        with_category(lines, products, translation)
        .join(obt.select("order_id", *EXPERIENCE_COLUMNS), "order_id")
        .select(*lines.columns, "category", *EXPERIENCE_COLUMNS)
        .withColumn("is_late", flag(F.col("delay_days") > 0))
    )


def filter_by_orders(child_rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Semi-join to a small set of orders, so that only their rows are rolled up and joined."""
    return child_rows.join(orders.select("order_id"), "order_id", "left_semi")


def _zero_if_missing(data_type: str, *columns: str) -> dict[str, Column]:
    return {
        name: F.expr(f"CAST(coalesce({name}, 0) AS {data_type})") for name in columns
    }
