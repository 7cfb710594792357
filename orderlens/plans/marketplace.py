"""Warehouse models as lazily evaluated DataFrames over a directory of raw tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.jobs.models import build_order_model
from orderlens.operators import orders, users
from orderlens.sources.raw import RawTables


class Marketplace:
    """Provides the warehouse models and narrower projections that read fewer source tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.raw = RawTables.in_folder(spark, data_dir)

    @cached_property
    def orders_obt(self) -> DataFrame:
        """The full order model, denormalized into one big table (OBT)."""
        return build_order_model(self.raw)

    def orders_with(self, *tables: str) -> DataFrame:
        """Build the order model, joining only the given tables.

        ``tables`` may include ``customers``, ``items``, ``payments`` and ``reviews``.
        """
        return orders.orders_obt(
            self.raw.orders, **{t: getattr(self.raw, t) for t in tables}
        )

    @cached_property
    def purchases(self) -> DataFrame:
        """The user id and purchase timestamp of each delivered order."""
        delivered = orders.delivered_orders(self.raw.orders, self.raw.customers)
        return delivered.select("order_id", "user_id", "purchase_ts")

    @cached_property
    def order_history(self) -> DataFrame:
        """The order model columns required by the user model."""
        return self.orders_with("customers", "payments").select(*users.HISTORY_COLUMNS)

    @cached_property
    def order_experience(self) -> DataFrame:
        """The order model columns required by the line item model."""
        return self.orders_with("reviews").select(
            "order_id", *orders.EXPERIENCE_COLUMNS
        )

    @cached_property
    def categorized_lines(self) -> DataFrame:
        """The raw line items of all orders, with their English category name."""
        return orders.with_category(
            self.raw.items, self.raw.products, self.raw.translation
        )

    def items_atomic(self, obt: DataFrame) -> DataFrame:
        """Build the line item model from the given order model."""
        return orders.items_atomic(
            self.raw.items, obt, self.raw.products, self.raw.translation
        )

    @cached_property
    def user_metrics(self) -> DataFrame:
        """The full user model."""
        return users.user_metrics(self.order_history)

    @cached_property
    def user_delays(self) -> DataFrame:
        """The user model without monetary columns, which avoids reading payments."""
        zero_gmv_orders = self.orders_with("customers").withColumn("gmv", F.lit(0))
        return users.user_metrics(zero_gmv_orders, horizons=()).drop(
            "monetary", "monetary_long"
        )
