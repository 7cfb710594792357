"""Monitors that join each micro-batch to a static table and update running aggregates.

State is kept in keyed tables instead of the state store. Stateful queries run without adaptive
query execution, so a heavily skewed order or customer would be joined in a single task. Here
each micro-batch is a regular batch job that pre-aggregates before shuffling and splits hot keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.frames import union_by_name
from orderlens.functions import rules
from orderlens.functions.measures import money_total
from orderlens.functions.times import date_of, days_between
from orderlens.operators.delivery import summarize_scores
from orderlens.operators.orders import filter_delivered, order_review_rollup, with_buyer
from orderlens.operators.sellers import seller_sla_audit
from orderlens.operators.users import purchase_dates, repurchased_within
from orderlens.sources.buckets import DEFAULT_BUCKETS
from orderlens.streaming.monitor import Monitor


class FulfillmentCliff(Monitor):
    """Aggregate streaming review scores by delivery status, using each order's lowest score."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        orders: DataFrame,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, folder, buckets)
        statuses = (
            filter_delivered(orders)
            .withColumn("delay_days", days_between("estimated_ts", "delivered_ts"))
            .select(
                "order_id", rules.delivery_status("delay_days").alias("delivery_status")
            )
        )
        self._statuses = self._fixed_table("statuses", statuses, "order_id")
        self._scores = self._table(
            "scores", ["order_id"], "order_id string, review_score int"
        )
        self._summary = self._summary_table(
            "summary",
            ["delivery_status"],
            "delivery_status string, orders bigint, bad_orders bigint, mean_score double, "
            "median_score double, score_counts array<struct<review_score: int, orders: bigint>>",
        )

    def read(self) -> DataFrame:
        return self._summary.read().drop("score_counts")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("order_id", "review_score")

    def _store(self, batch: DataFrame, version: int) -> None:
        previous_scores = self._scores.look_up(batch, version - 1).toDF(
            "order_id", "old_score"
        )
        changed_scores = self._staged(
            self._statuses.near(batch)
            .join(order_review_rollup(batch), "order_id")
            .join(previous_scores, "order_id", "left")
            .filter(
                "review_score < old_score OR (review_score IS NOT NULL AND old_score IS NULL)"
            )
        )
        # For each changed order, increment the new score's count and decrement the old score's.
        deltas = changed_scores.selectExpr(
            "delivery_status",
            "stack(2, review_score, 1L, old_score, -1L) (review_score, orders)",
        )
        counts = self._summary.read(version - 1).select(
            "delivery_status", F.inline("score_counts")
        )
        histogram = (
            union_by_name([counts, deltas])
            .groupBy("delivery_status", "review_score")
            .agg(F.sum("orders").alias("orders"))
            .filter("orders > 0")
        )
        summary = summarize_scores(histogram)
        self._upsert_all(
            version, {self._scores: changed_scores, self._summary: summary}
        )


class SellerBreaches(Monitor):
    """Track line count, distinct orders, sales and SLA breaches per seller from order lines."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        orders: DataFrame,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, folder, buckets)
        carrier_handovers = filter_delivered(orders).select("order_id", "carrier_ts")
        self._delivered = self._fixed_table("hand_overs", carrier_handovers, "order_id")
        self._shipments = self._table(
            "seller_orders",
            ["seller_id", "order_id"],
            "seller_id string, order_id string",
        )
        self._sellers = self._table(
            "sellers",
            ["seller_id"],
            "seller_id string, line_count bigint, order_volume bigint, price decimal(28,2), "
            "breaches bigint, sla_breach_rate double",
        )

    def read(self) -> DataFrame:
        return self._sellers.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("seller_id IS NOT NULL").drop(
            "product_id", "freight_value"
        )

    def _store(self, batch: DataFrame, version: int) -> None:
        keys = self._shipments.keys
        totals = self._staged(
            seller_sla_audit(batch, self._delivered.near(batch))
            .groupBy(keys)
            .agg(
                F.count("*").alias("line_count"),
                money_total("price").alias("price"),
                F.sum("is_sla_breach").alias("breaches"),
            )
        )
        new_shipments = totals.join(
            self._shipments.look_up(totals, version - 1), keys, "left_anti"
        )
        partial_aggregates = [
            self._sellers.look_up(totals, version - 1),
            totals,
            new_shipments.selectExpr("seller_id", "1L AS order_volume"),
        ]
        sellers = (
            union_by_name(partial_aggregates)
            .groupBy("seller_id")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("line_count", "order_volume", "breaches")
                ),
                money_total("price").alias("price"),
                F.expr("sum(breaches) / sum(line_count) AS sla_breach_rate"),
            )
        )
        self._upsert_all(
            version, {self._shipments: new_shipments, self._sellers: sellers}
        )


class UserRepurchase(Monitor):
    """Track each user's first purchase and first repurchase, allowing out-of-order events.

    Later batches only need the two earliest purchase dates and the latest one, so the stored
    row holds all of a user's state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, folder, buckets)
        buyers = customers.select("customer_id", "customer_unique_id", "customer_state")
        self._customers = self._fixed_table("customers", buyers, "customer_id")
        self._users = self._table(
            "users",
            ["user_id"],
            "user_id string, orders bigint, first_order_date date, last_order_date date, "
            "return_date date, returned_90d int",
        )

    def read(self) -> DataFrame:
        return self._users.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        valid_orders = filter_delivered(stream).filter("purchase_ts IS NOT NULL")
        return valid_orders.select("customer_id", date_of("purchase_ts").alias("day"))

    def _store(self, batch: DataFrame, version: int) -> None:
        user_orders = with_buyer(batch, self._customers.near(batch)).filter(
            "user_id IS NOT NULL"
        )
        new_purchases = self._staged(
            user_orders.selectExpr("user_id", "day", "1L AS n")
        )
        previous_state = self._users.look_up(new_purchases, version - 1).selectExpr(
            "user_id",
            "stack(3, first_order_date, orders, return_date, 0L, last_order_date, 0L) AS (day, n)",
        )
        users = purchase_dates(
            union_by_name([previous_state, new_purchases]),
            F.col("day"),
            F.sum("n").alias("orders"),
        )
        self._users.upsert(
            users.withColumn("returned_90d", repurchased_within()), version=version
        )
