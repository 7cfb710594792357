"""Incrementally refresh the raw orders, order model and user model from the change feed.

Only changed orders and affected users are recomputed and written, and only their buckets are read;
see ``KeyedTable`` and ``LookupTable``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.frames import union_by_name
from orderlens.functions.measures import flag
from orderlens.functions.times import date_of
from orderlens.jobs.models import build_order_model
from orderlens.operators import orders, users
from orderlens.operators.changes import latest_updates, drop_superseded_updates
from orderlens.session import run_concurrently
from orderlens.sources.buckets import DEFAULT_BUCKETS, LookupTable
from orderlens.sources.keyed_table import KeyedTable
from orderlens.sources.raw import RawTables
from orderlens.sources.scratch import materialize, releasing_scratch
from orderlens.streaming.monitor import start_query

# Columns the order model needs from each table joined to the orders; the join key comes first.
_JOIN_TABLE_COLUMNS = {
    "customers": ("customer_id", "customer_unique_id", "customer_state"),
    "items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
    ),
    "payments": ("order_id", "payment_type", "payment_value"),
    "reviews": ("order_id", "review_score"),
}


def keyed_table(rows: DataFrame, folder: str, *keys: str, **layout) -> KeyedTable:
    """Open the keyed table in ``folder``, initializing it with ``rows`` on the first call."""
    table = KeyedTable(rows.sparkSession, folder, keys, rows.schema, **layout)
    table.create(rows)
    return table


def orders_table(
    exported: DataFrame, folder: str, buckets: int = DEFAULT_BUCKETS
) -> KeyedTable:
    """Open or create the raw orders table, which tracks each order's last update id and time."""
    null_update_columns = {
        "update_id": F.lit(None).cast("long"),
        "changed_at": F.lit(None).cast("timestamp_ntz"),
    }
    return keyed_table(
        exported.withColumns(null_update_columns), folder, "order_id", buckets=buckets
    )


def upsert_orders(table: KeyedTable, updates_df: DataFrame) -> None:
    """Upsert a batch of updates. An update never overwrites a newer one from an earlier batch."""
    table.upsert(
        drop_superseded_updates(latest_updates(updates_df), table.look_up(updates_df))
    )


@dataclass(frozen=True)
class OrderChanges:
    """The ids of changed orders, and the new model rows for those that count as delivered."""

    order_ids: DataFrame
    rows: DataFrame

    @classmethod
    def derive(
        cls,
        changed_df: DataFrame,
        customers: DataFrame | None = None,
        **child_tables: DataFrame,
    ) -> "OrderChanges":
        """Build model rows from materialized, current raw order rows; see ``orders_obt``."""
        if customers is not None:
            # Spark can only split a skewed customer's orders if the customers are materialized.
            customer_ids = changed_df.select("customer_id").distinct()
            customers = materialize(customers.join(customer_ids, "customer_id", "semi"))
        filtered_tables = {
            name: orders.filter_by_orders(df, changed_df)
            for name, df in child_tables.items()
        }
        model_df = orders.orders_obt(changed_df, customers, **filtered_tables)
        return cls(changed_df.select("order_id"), materialize(model_df))


class OrderJoinTables:
    """Column-pruned, bucketed copies of selected tables that the order model joins to orders."""

    def __init__(
        self,
        raw: RawTables,
        folder: str,
        table_names: Sequence[str] = tuple(_JOIN_TABLE_COLUMNS),
        buckets: int = DEFAULT_BUCKETS,
    ):
        def create_lookup_table(name: str) -> LookupTable:
            df = getattr(raw, name).select(*_JOIN_TABLE_COLUMNS[name])
            return LookupTable(df, f"{folder}/sides/{name}", df.columns[0], buckets)

        tables = run_concurrently(
            raw.orders.sparkSession,
            *(partial(create_lookup_table, name) for name in table_names),
        )
        self.tables = dict(zip(table_names, tables))

    def changes(self, changed_df: DataFrame) -> OrderChanges:
        """Build model rows from changed orders' current raw rows, reading only their buckets."""
        changed_df = materialize(changed_df)
        lookups = (partial(table.near, changed_df) for table in self.tables.values())
        pruned_dfs = run_concurrently(changed_df.sparkSession, *lookups)
        return OrderChanges.derive(changed_df, **dict(zip(self.tables, pruned_dfs)))


def refresh_order_model(
    obt: KeyedTable, changes: OrderChanges, version: int | None = None
) -> None:
    """Upsert the changed orders that are delivered, and delete the other changed orders."""
    obt.replace(changes.order_ids, changes.rows, version)


class UserModel:
    """User metrics derived from a keyed order model, with orders indexed by user and by date."""

    def __init__(self, obt: KeyedTable, folder: str, buckets: int = DEFAULT_BUCKETS):
        def make_table_task(
            name: str, rows: DataFrame, *keys: str, buckets: int = buckets
        ):
            path = f"{folder}/{name}"
            return partial(
                keyed_table, rows, path, *keys, bucket_by=keys[:1], buckets=buckets
            )

        history_df = _dated_history(obt.read())
        orders_by_day_df = history_df.select("day", "order_id", "user_id")
        daily_counts_df = history_df.groupBy("day").agg(F.count("*").alias("orders"))
        self.obt = obt
        self.metrics, self.by_user, self.by_day, self.days = run_concurrently(
            obt.spark,
            make_table_task("user_metrics", users.user_metrics(history_df), "user_id"),
            make_table_task("orders_by_user", history_df, "user_id", "order_id"),
            make_table_task("orders_by_day", orders_by_day_df, "day", "order_id"),
            make_table_task("purchase_days", daily_counts_df, "day", buckets=1),
        )

    def observed_until(self, version: int) -> Column:
        """Return the latest purchase date as of ``version``."""
        days_df = self.days.read(version).filter("orders > 0")
        return F.lit(days_df.agg(F.max("day").cast("string")).first()[0]).cast("date")


@releasing_scratch()
def refresh_user_model(
    model: UserModel, history: list[DataFrame] | None = None
) -> None:
    """Recompute metrics for users whose orders or eligibility changed.

    ``history`` is an optional precomputed result of ``get_changed_order_history`` since the user
    model's version.
    """
    obt = model.obt
    applied_version = model.metrics.version()
    version = model.obt.version()
    if applied_version == version:
        return
    before_df, after_df = history or get_changed_order_history(obt, applied_version)
    count_deltas = [
        before_df.selectExpr("day", "-1L AS orders"),
        after_df.selectExpr("day", "1L AS orders"),
    ]
    grouped_by_day = union_by_name(
        [model.days.read(applied_version), *count_deltas]
    ).groupBy("day")
    run_concurrently(
        obt.spark,
        partial(model.by_user.replace, before_df, after_df, version),
        partial(model.by_day.replace, before_df, after_df, version),
        partial(
            model.days.upsert,
            grouped_by_day.agg(F.sum("orders").alias("orders")),
            version=version,
        ),
    )

    old_end_date, end_date = map(model.observed_until, (applied_version, version))
    eligibility_changed = flag(users.is_window_closed(old_end_date)) != flag(
        users.is_window_closed(end_date)
    )
    affected_days_df = (
        model.days.read()
        .withColumn("first_order_date", F.col("day"))
        .filter(eligibility_changed)
    )
    affected_dfs = [before_df, after_df, model.by_day.look_up(affected_days_df)]
    user_ids = materialize(
        union_by_name(df.select("user_id") for df in affected_dfs).distinct()
    )
    metrics_df = users.user_metrics(
        model.by_user.look_up(user_ids), observed_until=end_date
    )
    model.metrics.replace(user_ids, materialize(metrics_df), version)


def get_changed_order_history(obt: KeyedTable, since: int) -> list[DataFrame]:
    """Return before and after snapshots of user model inputs for orders changed since a version."""
    order_ids = materialize(obt.changed_keys(since))

    def load_snapshot(**version_kwargs: int) -> DataFrame:
        return materialize(_dated_history(obt.look_up(order_ids, **version_kwargs)))

    return run_concurrently(
        obt.spark,
        partial(load_snapshot, as_of=since),
        partial(load_snapshot, since=since),
    )


class LiveWarehouse:
    """The raw orders, order model and user model, stored in one directory and refreshed together.

    Each model's version is the raw orders version it was built from. A model left stale by an
    interruption catches up before the next batch, while the version it needs is still retained.
    """

    def __init__(self, raw: RawTables, folder: str, buckets: int = DEFAULT_BUCKETS):
        self._folder = folder
        obt_folder = f"{folder}/orders_obt"
        self.orders, self.orders_obt, self._sides = run_concurrently(
            raw.orders.sparkSession,
            partial(orders_table, raw.orders, f"{folder}/raw_orders", buckets),
            partial(
                keyed_table,
                build_order_model(raw),
                obt_folder,
                "order_id",
                buckets=buckets,
            ),
            partial(OrderJoinTables, raw, folder, buckets=buckets),
        )
        self._users = UserModel(self.orders_obt, folder, buckets)
        self.user_metrics = self._users.metrics

    @releasing_scratch()
    def apply(self, updates_df: DataFrame) -> None:
        """Apply a batch of updates. Batches may arrive out of order or be replayed."""
        self._catch_up()
        upsert_orders(self.orders, updates_df)
        self._catch_up()

    def follow(
        self, change_feed: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Apply a stream of updates in micro-batches; see ``start_query``."""
        writer = change_feed.writeStream.foreachBatch(
            lambda batch_df, _: self.apply(batch_df)
        )
        return start_query(writer, f"{self._folder}/checkpoint", interval)

    def _catch_up(self) -> None:
        obt = self.orders_obt
        version = self.orders.version()
        if (applied_version := obt.version()) < version:
            changed_df = self.orders.look_up(
                self.orders.changed_keys(applied_version), since=applied_version
            )
            refresh_order_model(obt, self._sides.changes(changed_df), version)
        # Downstream versions diverge only after an interruption; otherwise one history is shared.
        stale_versions = {table.version() for table in self._followers()} - {version}
        self._follow_order_model(
            version,
            {since: get_changed_order_history(obt, since) for since in stale_versions},
        )

    def _follow_order_model(
        self, version: int, history_by_version: Mapping[int, list[DataFrame]]
    ) -> None:
        if (applied_version := self.user_metrics.version()) < version:
            refresh_user_model(self._users, history_by_version[applied_version])

    def _followers(self) -> list[KeyedTable]:
        """Return the table written last by each model group downstream of the order model."""
        return [self.user_metrics]


def _dated_history(obt: DataFrame) -> DataFrame:
    return obt.select(*users.HISTORY_COLUMNS, date_of("purchase_ts").alias("day"))
