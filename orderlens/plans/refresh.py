"""Queries that incrementally refresh persisted tables from the order change feed."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs import refresh
from orderlens.jobs.releases import ReleasedWarehouse
from orderlens.operators.changes import latest_updates, split_by_time
from orderlens.plans.marketplace import Marketplace
from orderlens.session import run_concurrently
from orderlens.sources.buckets import DEFAULT_BUCKETS
from orderlens.sources.raw import RawTables
from orderlens.sources.scratch import scratch_folder


def orders_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = 3,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Write the raw orders table and upsert the change feed into it in batches."""
    raw = RawTables.in_folder(spark, data_dir)
    output_dir = target or scratch_folder(spark)
    table = refresh.orders_table(raw.orders, f"{output_dir}/raw_orders", buckets)
    for batch in split_by_time(raw.updates, batches):
        refresh.upsert_orders(table, batch)
    return table.read()


def obt_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Write the order model and refresh it, recomputing only the orders in the change feed."""
    market = Marketplace(spark, data_dir)
    output_dir = target or scratch_folder(spark)
    obt, raw = market.orders_obt, market.raw
    table, join_tables = run_concurrently(
        spark,
        lambda: refresh.keyed_table(
            obt, f"{output_dir}/orders_obt", "order_id", buckets=buckets
        ),
        lambda: refresh.OrderJoinTables(raw, output_dir, buckets=buckets),
    )
    refresh.refresh_order_model(table, join_tables.changes(latest_updates(raw.updates)))
    return table.read()


def user_metrics_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Write the user model and refresh it, recomputing only the users affected by the changes."""
    market = Marketplace(spark, data_dir)
    output_dir = target or scratch_folder(spark)
    history, raw = market.order_history, market.raw

    def init_user_model() -> refresh.UserModel:
        obt = refresh.keyed_table(
            history, f"{output_dir}/order_history", "order_id", buckets=buckets
        )
        return refresh.UserModel(obt, output_dir, buckets)

    def compute_order_changes() -> refresh.OrderChanges:
        join_tables = refresh.OrderJoinTables(
            raw, output_dir, ["customers", "payments"], buckets
        )
        return join_tables.changes(latest_updates(raw.updates))

    model, changes = run_concurrently(spark, init_user_model, compute_order_changes)
    # First recover any previous run that was interrupted between the order and user refreshes.
    refresh.refresh_user_model(model)
    refresh.refresh_order_model(model.obt, changes)
    refresh.refresh_user_model(model)
    return model.metrics.read()


def warehouse_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = 3,
    buckets: int = 8,
) -> DataFrame:
    """Write all six models, apply the change feed to them and report the resulting changes."""
    raw = RawTables.in_folder(spark, data_dir)
    output_dir = target or scratch_folder(spark)
    warehouse = ReleasedWarehouse(raw, output_dir, buckets, kept_releases=batches + 1)
    warehouse.apply_backlog(split_by_time(raw.updates, batches))
    return warehouse.changes(since=0)
