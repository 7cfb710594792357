"""Shared monitor infrastructure: a file source, checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlens.session import apply_defaults, run_concurrently
from orderlens.sources import filesystem
from orderlens.sources.buckets import DEFAULT_BUCKETS, LookupTable
from orderlens.sources.keyed_table import KeyedTable
from orderlens.sources.raw import SCHEMAS, open_raw_table
from orderlens.sources.scratch import releasing_scratch
from orderlens.sources.tables import table_path

# By default Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession, folder: str, table: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a Parquet file stream, using its declared schema."""
    if filesystem.exists(spark, table_path(folder, table)):
        open_raw_table(spark, folder, table, is_feed=True)
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", _MAX_FILE_AGE)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # Braces turn the path into a glob, which can match a single file as well as a folder.
    return reader.parquet(table_path(folder, f"{{{table}}}"))


def start_query(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every ``interval``; if None, process all available data and stop."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


class Monitor(ABC):
    """A streaming job that keeps its result, state and checkpoint in one folder on shared storage.

    Batch ``n`` reads its tables as of version ``n`` and writes version ``n + 1``. A batch retried
    after a failure therefore overwrites its previous attempt, and nothing is double-counted.

    State and static lookup tables are split into ``buckets`` by key, and a batch reads only the
    buckets that contain its keys.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        self.spark = apply_defaults(spark)
        self.folder = folder
        self.buckets = buckets

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming the feed from the last checkpoint; see ``start_query``."""

        @releasing_scratch()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._store(batch_df, batch_id + 1)

        writer = (
            self._prepare(feed_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        return start_query(writer, f"{self.folder}/checkpoint", interval)

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(feed_df).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    @abstractmethod
    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def _store(self, batch_df: DataFrame, version: int) -> None:
        """Merge one micro-batch of the prepared stream into the tables as the given version."""

    def _table(self, name: str, keys: list[str], schema: str) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", keys, schema, buckets=self.buckets
        )

    def _summary_table(self, name: str, keys: list[str], schema: str) -> KeyedTable:
        """Return a single-bucket table; it is always read in full, so bucketing would not help."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", keys, schema, buckets=1)

    def _fixed_table(self, name: str, df: DataFrame, key: str) -> LookupTable:
        return LookupTable(df, f"{self.folder}/sides/{name}", key, self.buckets)

    def _staged(self, df: DataFrame) -> DataFrame:
        """Materialize data that a batch reuses, overwriting the previous batch's staged data.

        Staged data has a known size, so Spark can broadcast a small batch in joins to large tables.
        """
        path = f"{self.folder}/latest_batch"
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)

    def _upsert_all(self, version: int, changes: dict[KeyedTable, DataFrame]) -> None:
        upserts = (
            partial(table.upsert, df, version=version) for table, df in changes.items()
        )
        run_concurrently(self.spark, *upserts)
