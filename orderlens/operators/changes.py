"""Change data capture (CDC) for orders. Each update carries the full row after the change.

Updates can be duplicated, late or out of order. The latest ``changed_at`` takes precedence, with
ties broken by the highest ``update_id``. Any update supersedes the exported row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.frames import union_by_name

PRECEDENCE_COLUMNS = ("changed_at", "update_id")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order. On a stream, this is a stateful aggregation."""
    payload_columns = [
        name
        for name in updates.columns
        if name not in ("order_id", *PRECEDENCE_COLUMNS)
    ]
    latest = updates.groupBy("order_id").agg(
        F.max(F.struct(*PRECEDENCE_COLUMNS, *payload_columns)).alias("won")
    )
    return latest.select("order_id", "won.*")


def drop_superseded_updates(latest: DataFrame, applied: DataFrame) -> DataFrame:
    """Drop updates in ``latest`` that are superseded by a newer update in ``applied``.

    An update that matches the applied version is kept, so an interrupted run can be resumed.
    """
    applied_versions = applied.filter("update_id IS NOT NULL").select(
        "order_id", F.struct(*PRECEDENCE_COLUMNS).alias("applied")
    )
    is_current = F.isnull("applied") | (
        F.struct(*PRECEDENCE_COLUMNS) >= F.col("applied")
    )
    return (
        latest.join(applied_versions, "order_id", "left")
        .filter(is_current)
        .drop("applied")
    )


def apply_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest updates into ``orders``. Upserted rows carry the update's ID and timestamp."""
    latest = latest_updates(updates)
    return union_by_name([orders.join(latest, "order_id", "left_anti"), latest])


def split_by_time(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split updates into ``num_batches`` consecutive ``changed_at`` ranges. Triggers a Spark job."""
    min_ts, max_ts = updates.agg(F.min("changed_at"), F.max("changed_at")).first()
    if min_ts is None:
        return []
    split_times = (
        min_ts + (max_ts - min_ts) * i / num_batches for i in range(1, num_batches)
    )
    boundaries = [F.lit(ts.isoformat()).cast("timestamp_ntz") for ts in split_times]
    start_filters = [
        F.lit(True),
        *(F.col("changed_at") >= boundary for boundary in boundaries),
    ]
    end_filters = [
        *(F.col("changed_at") < boundary for boundary in boundaries),
        F.lit(True),
    ]
    return [
        updates.filter(start & end) for start, end in zip(start_filters, end_filters)
    ]
