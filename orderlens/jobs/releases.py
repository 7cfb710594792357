"""Incremental refresh of all six models, published to readers as quality-checked releases."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.frames import union_by_name
from orderlens.jobs.models import Models
from orderlens.jobs.quality import QUALITY_NAMESPACE, summarize_model_changes
from orderlens.jobs.refresh import LiveWarehouse, keyed_table
from orderlens.jobs.warehouse import check_models
from orderlens.operators import orders, users
from orderlens.session import run_concurrently
from orderlens.sources import filesystem
from orderlens.sources.buckets import DEFAULT_BUCKETS, LookupTable
from orderlens.sources.key_filter import flag_possible_matches
from orderlens.sources.keyed_table import KeyedTable
from orderlens.sources.raw import RawTables
from orderlens.sources.scratch import materialize, releasing_scratch
from orderlens.sources.tables import Namespace

_RELEASED = "_RELEASED"

# Keyed tables retain at least their last 16 versions, which covers four releases at this limit.
_MAX_BATCHES_PER_RELEASE = 4


class ReleasedWarehouse(LiveWarehouse):
    """A live warehouse of all six models that never exposes a partially applied batch.

    Line items, first orders and their categories are recomputed only for the orders and users
    affected by a batch. RFM scoring ranks all users and the quality gate checks all rows, so both
    scan full tables, once per release. The version is marked as released after both are written.

    Of the releases it creates, a run retains only the last ``kept_releases``.
    """

    def __init__(
        self,
        raw: RawTables,
        folder: str,
        buckets: int = DEFAULT_BUCKETS,
        kept_releases: int = 4,
    ):
        super().__init__(raw, folder, buckets)
        self._raw, self._spark, self._kept_releases = (
            raw,
            self.orders.spark,
            kept_releases,
        )
        self._own_releases: list[filesystem.ManagedFolder] = []

        def init_table(name: str, df: DataFrame, key: str, unique: bool):
            return keyed_table(
                df, f"{folder}/{name}", key, buckets=buckets, unique=unique
            )

        obt = self.orders_obt.read()
        products = raw.products["product_id", "product_category_name"]
        line_items = orders.items_atomic(raw.items, obt, products, raw.translation)
        self._products, self._lines, self._first_orders = run_concurrently(
            self._spark,
            partial(
                LookupTable, products, f"{folder}/sides/products", "product_id", buckets
            ),
            partial(init_table, "items_atomic", line_items, "order_id", False),
            partial(
                init_table,
                "user_first_order",
                users.user_first_order(obt),
                "user_id",
                True,
            ),
        )
        bridge = users.first_order_categories(
            self._first_orders.read(), self._lines.read()
        )
        self._bridge = init_table("first_order_categories", bridge, "user_id", False)
        if self.release() is None:
            self._release(0)

    def apply(self, updates: DataFrame) -> None:
        """Apply one batch of updates and publish a release."""
        self.apply_backlog([updates])

    def apply_backlog(self, batches: Iterable[DataFrame]) -> None:
        """Apply batches in order, publishing a release after every fourth batch and the last."""
        for updates in batches:
            super().apply(updates)
        self._catch_up()
        if self.release() < (version := self.orders.version()):
            self._release(version)

    def release(self) -> int | None:
        """Return the latest release number, which equals the number of batches it includes."""
        markers = filesystem.glob_paths(
            self._spark, f"{self._release_folder('*')}/{_RELEASED}"
        )
        return max((int(marker.split("/")[-2]) for marker in markers), default=None)

    def models(self, release: int | None = None) -> Models:
        """Return all six models as of a release, defaulting to the latest."""
        release = self.release() if release is None else release
        scores = Namespace(self._spark, self._release_folder(release)).read("user_rfm")
        return self._unscored_models(release)._replace(user_rfm=scores)

    def gate(self) -> DataFrame:
        """Return the quality gate results for the latest release."""
        folder = self._release_folder(self.release())
        return Namespace.named(self._spark, folder, QUALITY_NAMESPACE).read("dq_gate")

    def changes(self, since: int) -> DataFrame:
        """Run ``summarize_model_changes`` from release ``since`` to the latest. Runs Spark jobs.

        Only keys written between the two releases are compared, since all others share the same
        stored rows. RFM scores can change for any user, so they are compared for all users.
        """
        latest = self.release()

        def read_changed_rows(table: KeyedTable) -> tuple[DataFrame, ...]:
            keys = materialize(table.changed_keys(since, latest))
            return keys, table.look_up(keys, since), table.look_up(keys, latest, since)

        steps = (partial(read_changed_rows, table) for table in self._keyed_models())
        (*_, user_ids), before, after = zip(*run_concurrently(self._spark, *steps))
        old, new = (
            self._scores_and_metrics_of(user_ids, release)
            for release in (since, latest)
        )
        return summarize_model_changes(
            Models(*before, old), Models(*after, new), self.models(latest)
        )

    def _scores_and_metrics_of(self, user_ids: DataFrame, release: int) -> DataFrame:
        """Return scored users, with null metrics for those definitely not in ``user_ids``."""
        scored = Namespace(self._spark, self._release_folder(release)).read("user_rfm")
        metric_names = (
            name for name in self.user_metrics.schema.names if name != "user_id"
        )
        masked = {
            name: F.when(F.col("_doubtful"), F.col(name)) for name in metric_names
        }
        return (
            flag_possible_matches(scored, user_ids, ["user_id"])
            .withColumns(masked)
            .drop("_doubtful")
        )

    def _follow_order_model(
        self, version: int, histories: Mapping[int, list[DataFrame]]
    ) -> None:
        run_concurrently(
            self._spark,
            partial(super()._follow_order_model, version, histories),
            partial(self._refresh_line_models, version, histories),
        )
        if version - self.release() >= _MAX_BATCHES_PER_RELEASE:
            self._release(version)

    def _followers(self) -> list[KeyedTable]:
        return [*super()._followers(), self._bridge]

    def _refresh_line_models(
        self, version: int, histories: Mapping[int, list[DataFrame]]
    ) -> None:
        if (base_version := self._bridge.version()) == version:
            return

        def refresh_line_items() -> None:
            order_ids = materialize(self.orders_obt.changed_keys(base_version))
            obt = materialize(self.orders_obt.look_up(order_ids, since=base_version))
            items = materialize(
                orders.filter_by_orders(self._sides.tables["items"].near(obt), obt)
            )
            products = self._products.near(items)
            line_items = orders.items_atomic(
                items, obt, products, self._raw.translation
            )
            self._lines.replace(order_ids, materialize(line_items), version)

        def refresh_first_orders() -> tuple[DataFrame, DataFrame]:
            before, after = histories[base_version]
            affected = union_by_name([before, after])
            previous = self._users.by_user.look_up(affected, base_version)
            current = union_by_name(
                [previous.join(before, "order_id", "left_anti"), after]
            )
            first_orders = materialize(users.user_first_order(current))
            self._first_orders.replace(affected, first_orders, version)
            return affected, first_orders

        _, (affected, first_orders) = run_concurrently(
            self._spark, refresh_line_items, refresh_first_orders
        )
        line_items = self._lines.look_up(
            first_orders.selectExpr("first_order_id AS order_id")
        )
        bridge = materialize(users.first_order_categories(first_orders, line_items))
        self._bridge.replace(affected, bridge, version)

    @releasing_scratch()
    def _release(self, version: int) -> None:
        folder = self._release_folder(version)
        models = self._unscored_models(version, repeatedly=True)
        if not filesystem.exists(self._spark, folder):
            self._own_releases.append(filesystem.ManagedFolder(self._spark, folder))
        overrides = {"raw_orders": self.orders.read(version)}
        raw = RawTables(
            lambda name: overrides[name] if name in overrides else self._raw[name]
        )
        namespace = Namespace(self._spark, folder)
        run_concurrently(
            self._spark,
            lambda: namespace.write("user_rfm", users.user_rfm(models.user_metrics)),
            lambda: check_models(self._spark, raw, models, folder),
        )
        filesystem.make_folder(self._spark, f"{folder}/{_RELEASED}")
        while len(self._own_releases) > max(self._kept_releases, 1):
            self._own_releases.pop(0).remove()

    def _keyed_models(self) -> tuple[KeyedTable, ...]:
        return (
            self.orders_obt,
            self._lines,
            self._first_orders,
            self._bridge,
            self.user_metrics,
        )

    def _unscored_models(self, version: int, repeatedly: bool = False) -> Models:
        reads = (
            partial(table.read, version, repeatedly) for table in self._keyed_models()
        )
        return Models(*run_concurrently(self._spark, *reads), user_rfm=None)

    def _release_folder(self, release: int | str) -> str:
        return f"{self._folder}/releases/{release}"
