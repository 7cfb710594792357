"""Monitors for the order change feed. Spark's state store tracks the latest update per order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.frames import union_by_name
from orderlens.functions import rules
from orderlens.functions.times import date_of, days_between, exact_days_between
from orderlens.jobs.refresh import OrderJoinTables
from orderlens.operators.bad_reviews import BadReviewModel
from orderlens.operators.changes import PRECEDENCE_COLUMNS, latest_updates
from orderlens.operators.orders import with_milestones
from orderlens.sources.buckets import DEFAULT_BUCKETS
from orderlens.sources.raw import RawTables
from orderlens.streaming.monitor import Monitor


class DailyOrderStatus(Monitor):
    """Counts order updates and late deliveries per day and status, deduplicated by update ID."""

    _KEYS = ["change_date", "order_status"]
    _COUNTS = ("updates", "late_deliveries", "severe_deliveries")

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, folder, buckets)
        self._seen = self._table("seen_updates", ["update_id"], "update_id bigint")
        self._days = self._summary_table(
            "daily_counts",
            self._KEYS,
            "change_date date, order_status string, "
            "updates bigint, late_deliveries bigint, severe_deliveries bigint",
        )

    def read(self) -> DataFrame:
        return self._days.read()

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        is_delivered = F.col("order_status") == rules.DELIVERED
        return with_milestones(feed_df).select(
            "update_id",
            date_of("changed_at").alias("change_date"),
            "order_status",
            F.when(is_delivered, days_between("estimated_ts", "delivered_ts")).alias(
                "delay_days"
            ),
        )

    def _store(self, batch_df: DataFrame, version: int) -> None:
        seen_df = self._seen.look_up(batch_df, version - 1)
        new_updates_df = self._staged(
            batch_df.distinct().join(seen_df, "update_id", "left_anti")
        )
        increments_df = new_updates_df.selectExpr(
            *self._KEYS,
            "1L AS updates",
            "if(delay_days > 0, 1L, 0L) AS late_deliveries",
            f"if(delay_days > {rules.SEVERE_AFTER_DAYS}, 1L, 0L) AS severe_deliveries",
        )
        grouped = union_by_name([self._days.read(version - 1), increments_df]).groupBy(
            self._KEYS
        )
        totals_df = grouped.agg(*(F.sum(name).alias(name) for name in self._COUNTS))
        self._upsert_all(version, {self._seen: new_updates_df, self._days: totals_df})


class OverdueOrders(Monitor):
    """Tracks open orders past their estimated delivery date.

    Orders still classified as ``Late_Small`` can be expedited before they become severely late.
    Lateness uses the latest event time rather than wall-clock time, so replays are deterministic.
    """

    def __init__(self, spark: SparkSession, folder: str, exported_orders_df: DataFrame):
        super().__init__(spark, folder)
        self._orders = self._summary_table(
            "order_states",
            ["order_id"],
            "order_id string, order_status string, estimated_ts timestamp_ntz, "
            "is_open boolean, changed_at timestamp_ntz",
        )
        initial_df = exported_orders_df.withColumn(
            "changed_at", F.lit(None).cast("timestamp_ntz")
        )
        self._orders.create(self._states(initial_df).filter("is_open"))

    def read(self) -> DataFrame:
        states_df = self._orders.read()
        return (
            states_df.withColumn("now", states_df.agg(F.max("changed_at")).scalar())
            .filter("is_open AND estimated_ts < now")
            .withColumn("overdue_days", exact_days_between("estimated_ts", "now"))
            .withColumn("delivery_status", rules.delivery_status("overdue_days"))
            .drop("is_open", "changed_at", "now")
        )

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        columns = [
            "order_id",
            "order_status",
            "estimated_ts",
            "is_open",
            *PRECEDENCE_COLUMNS,
        ]
        return latest_updates(self._states(feed_df).select(columns))

    def _store(self, batch_df: DataFrame, version: int) -> None:
        self._orders.upsert(batch_df, version=version)

    @staticmethod
    def _states(orders_df: DataFrame) -> DataFrame:
        return with_milestones(orders_df).withColumn("is_open", rules.is_open())


class BadReviewAlerts(Monitor):
    """Scores the bad-review risk of each delivered order in the feed, using a saved model.

    A later update replaces the score, or clears it if the order's status is no longer delivered.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        raw: RawTables,
        model_path: str,
        threshold: float = 0.5,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, folder, buckets)
        self._sides = OrderJoinTables(raw, folder, ["items", "payments"], buckets)
        self._model = BadReviewModel.load(spark, model_path)
        self._threshold = threshold
        self._scores = self._summary_table(
            "scores",
            ["order_id"],
            "order_id string, delay_days double, probability double, is_alert boolean",
        )

    def read(self) -> DataFrame:
        return self._scores.read().filter("probability IS NOT NULL")

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        return latest_updates(feed_df)

    def _store(self, batch_df: DataFrame, version: int) -> None:
        changes = self._sides.changes(batch_df)
        scored_df = self._model.score(changes.rows, self._threshold)
        alerts_df = changes.order_ids.join(scored_df, "order_id", "left")
        self._scores.upsert(
            alerts_df.withColumn("is_alert", F.expr("predicted = 1")), version=version
        )
