"""Upserts and deletes on plain Parquet, with cost proportional to the change, not the table size.

A keyed table is a folder of ordinary Spark writes: a full ``snapshot-N``, an optional ``merged-N``
of compacted changes since that snapshot, and any later ``changes-N``. Readers see only completed
writes, so a job that fails midway leaves the table unchanged. Only one job may write at a time.
Every write is bucketed by key, so a lookup reads only the buckets of the requested keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.frames import join_null_safe
from orderlens.sources import filesystem
from orderlens.sources.buckets import DEFAULT_BUCKETS, BucketLayout
from orderlens.sources.key_filter import split_by_bloom_filter
from orderlens.sources.scratch import materialize

_SNAPSHOT = "snapshot"
_MERGED = "merged"
_CHANGES = "changes"

# Compaction rewrites the full table only once the changes reach this fraction of the snapshot.
_REWRITE_THRESHOLD = 0.1


class KeyedTable:
    """A versioned table with one row per key. Null is treated as a regular key value.

    Change sets are compacted once ``compact_after`` of them accumulate. Versions older than the
    previous compaction may then be removed, and requesting one raises ``LookupError``.

    Lookups use ``bucket_by``, a subset of the key columns (all by default). If ``unique`` is false,
    a key may have multiple rows, which are always replaced together.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType | str,
        compact_after: int = 16,
        buckets: int = DEFAULT_BUCKETS,
        bucket_by: Sequence[str] = (),
        unique: bool = True,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.compact_after = compact_after
        self._unique = unique
        storage_schema = (
            StructType(list(self.schema))
            .add("_deleted", "boolean")
            .add("_version", "long")
        )
        self._buckets = BucketLayout(
            spark, folder, bucket_by or keys, storage_schema, buckets
        )
        self._scan = self._buckets.scan
        self._own_folders: dict[str, filesystem.ManagedFolder] = {}

    def version(self) -> int | None:
        """Return the latest committed version, or None if no write has completed."""
        return max((version for version, _ in self._writes()), default=None)

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot as version 0, unless the table already exists."""
        if self.version() is None:
            self._write(_SNAPSHOT, 0, self._marked_live(df))

    def read(self, as_of: int | None = None, repeatedly: bool = False) -> DataFrame:
        """Return the current rows, or the rows as of an earlier version.

        Set ``repeatedly`` if the result will be reused: a Spark job eagerly merges the changes and
        materializes only the potentially affected rows. Each pass then scans the snapshot once,
        without a shuffle.
        """
        snapshot_paths, change_paths = self._parts(as_of)
        if not change_paths:
            return self._live(self._scan(snapshot_paths))
        changes_df = self._scan(change_paths)
        latest_df = self._newest(changes_df) if len(change_paths) > 1 else changes_df
        unchanged_df = None
        if snapshot_paths:
            keys_df = (
                changes_df if self._unique else changes_df.select(*self.keys).distinct()
            )
            candidates_df = self._scan(snapshot_paths)
            if self._buckets.are_worth_sifting(snapshot_paths):
                candidates_df, unchanged_df = split_by_bloom_filter(
                    candidates_df, changes_df, self.keys
                )
            latest_df = join_null_safe(
                candidates_df, keys_df, self.keys, "left_anti"
            ).unionByName(latest_df)
        merged_df = (
            materialize(self._live(latest_df)) if repeatedly else self._live(latest_df)
        )
        return (
            merged_df
            if unchanged_df is None
            else self._live(unchanged_df).unionByName(merged_df)
        )

    def look_up(
        self, keys_df: DataFrame, as_of: int | None = None, since: int | None = None
    ) -> DataFrame:
        """Return the rows whose ``bucket_by`` values appear in ``keys_df``. Runs a Spark job.

        Pass ``since`` if only keys changed after that version are needed. Writes up to and
        including it are then skipped, and other keys may be omitted.
        """
        snapshot_paths, change_paths = self._parts(as_of, since)
        join_keys = self._buckets.keys
        candidates_df = self._scan(snapshot_paths + change_paths, keys_df)
        matched_df = join_null_safe(
            candidates_df, keys_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        if len(snapshot_paths + change_paths) <= 1:
            return self._live(matched_df)
        if self._unique or not snapshot_paths:
            return self._live(self._newest(matched_df))
        # The changes alone identify superseded rows, which avoids a second scan of the snapshot.
        return self._live(
            self._not_replaced(matched_df, self._scan(change_paths, keys_df))
        )

    def changed_keys(self, since: int, as_of: int | None = None) -> DataFrame:
        """Return the keys upserted or deleted after a retained version, for downstream tables."""
        later_versions = (
            v for v, kind in self._history(since) if kind == _CHANGES and v > since
        )
        paths = [
            self._path(_CHANGES, v)
            for v in later_versions
            if as_of is None or v <= as_of
        ]
        return self._scan(paths).select(*self.keys).distinct()

    def upsert(
        self,
        df: DataFrame,
        deleted: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Atomically upsert ``df`` and delete the keys in ``deleted``.

        Keys must be unique across both inputs. A job that consumes a stream or an upstream table
        passes the ``version`` it has reached, so that a retry overwrites the previous attempt.
        """
        if version is None:
            version = (self.version() or 0) + 1
        changes_df = self._marked_live(df)
        if deleted is not None:
            tombstones_df = deleted.select(*self.keys, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(_CHANGES, version, changes_df)
        self._compact_if_due(version)

    def replace(
        self, stale_df: DataFrame, df: DataFrame, version: int | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys of ``stale_df`` that are absent from it."""
        old_keys_df, new_keys_df = (
            side.select(*self.keys).distinct() for side in (stale_df, df)
        )
        self.upsert(
            df,
            join_null_safe(old_keys_df, new_keys_df, self.keys, "left_anti"),
            version,
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders not needed by the last compaction or any later version, oldest first.

        A run deletes only the folders it wrote. Those from earlier runs are safe to delete in
        this order, and are left for the storage owner to clean up.
        """
        history = self._history(None)
        compacted_version = max(
            (version for version, kind in history if kind != _CHANGES), default=0
        )
        older_writes = [
            (version, kind) for version, kind in history if version < compacted_version
        ]
        retained_paths = {
            path for paths in self._parts_of(older_writes) for path in paths
        }
        return [
            path
            for v, kind in older_writes
            if (path := self._path(kind, v)) not in retained_paths
        ]

    def _compact_if_due(self, version: int) -> None:
        snapshot_paths, change_paths = self._parts(version)
        if len(change_paths) < self.compact_after:
            return
        if (
            self._scan(change_paths).count()
            < _REWRITE_THRESHOLD * self._scan(snapshot_paths).count()
        ):
            kind = _MERGED
            compacted_df = self._newest(self._scan(change_paths))
        else:
            kind = _SNAPSHOT
            compacted_df = self._marked_live(self.read(version))
        self._write(kind, version, compacted_df)
        # The inputs of this compaction are retained for in-flight readers and batch retries.
        for path in self.superseded_folders():
            if path in self._own_folders:
                self._own_folders.pop(path).remove()

    def _write(self, kind: str, version: int, df: DataFrame) -> None:
        path = self._path(kind, version)
        if not filesystem.exists(self.spark, path):
            self._own_folders[path] = filesystem.ManagedFolder(self.spark, path)
        versioned_df = df.withColumn("_version", F.lit(version).cast("long"))
        self._buckets.write(versioned_df, path, whole_table=kind == _SNAPSHOT)

    def _writes(self) -> list[tuple[int, str]]:
        name_parts = (
            name.split("-")
            for name in filesystem.list_completed_writes(self.spark, self.folder)
        )
        return [(int(version), kind) for kind, version in name_parts]

    def _history(self, required_version: int | None) -> list[tuple[int, str]]:
        """Return all writes in order; raise ``LookupError`` if ``required_version`` has expired."""
        writes = set(self._writes())
        # A compacted write outlives its change sets, so it shows which versions have been removed.
        oldest_version = max(
            (v for v, _ in writes if (v, _CHANGES) not in writes), default=0
        )
        if required_version is not None and required_version < oldest_version:
            raise LookupError(
                f"Version {required_version} of {self.folder} is no longer kept"
            )
        # Within a version, the alphabetical order of the kinds matches their write order.
        return sorted(writes)

    def _parts(
        self, as_of: int | None, since: int | None = None
    ) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and of the changes after it."""
        writes = [
            write for write in self._history(as_of) if since is None or write[0] > since
        ]
        return self._parts_of(
            [write for write in writes if as_of is None or write[0] <= as_of]
        )

    def _parts_of(self, writes: list[tuple[int, str]]) -> tuple[list[str], list[str]]:
        snapshot_paths, change_paths = [], []
        for version, kind in writes:
            if kind == _SNAPSHOT:
                snapshot_paths = [self._path(kind, version)]
                change_paths = []
            else:
                change_paths = [
                    *(change_paths if kind == _CHANGES else ()),
                    self._path(kind, version),
                ]
        return snapshot_paths, change_paths

    def _path(self, kind: str, version: int) -> str:
        return f"{self.folder}/{kind}-{version}"

    def _newest(self, df: DataFrame) -> DataFrame:
        if not self._unique:
            return self._not_replaced(df, df)
        # Each write has at most one row per key, so the window partitions stay small.
        latest_first = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        return (
            df.withColumn("_age", F.rank().over(latest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def _not_replaced(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_versions_df = changes_df.groupBy(*self.keys).agg(
            F.max("_version").alias("_latest")
        )
        joined_df = join_null_safe(df, latest_versions_df, self.keys, "left")
        return joined_df.filter("_latest IS NULL OR _version = _latest").drop("_latest")

    def _marked_live(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, F.lit(False).alias("_deleted"))

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT _deleted").select(*self.schema.names)
