"""Tables hash-partitioned by key, so that key lookups read only the matching partitions."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.frames import create_local_dataframe
from orderlens.sources import filesystem
from orderlens.sources.key_filter import split_by_bloom_filter

# Suits tables of a few GB. Choose a count that gives about 50 MB per bucket in the largest table.
DEFAULT_BUCKETS = 64

# Below this on-disk size, shuffling the data is faster than applying a Bloom filter.
MIN_SIFTED_BYTES = 2_000_000

# Above this bucket count, one file per task and bucket would produce too many small files.
_MAX_FILES_PER_TASK = 16

_BUCKET_COUNT_PREFIX = "_buckets-"


class BucketLayout:
    """Bucket layout of the table in a folder. An existing table keeps its original bucket count."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType,
        count: int,
    ):
        if count < 1:
            raise ValueError("There must be at least one bucket")
        markers = filesystem.glob_paths(spark, f"{folder}/{_BUCKET_COUNT_PREFIX}*")
        self.count = int(markers[0].rpartition("-")[2]) if markers else count
        self.keys = list(keys)
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def write(self, rows: DataFrame, path: str, whole_table: bool = False) -> None:
        """Write rows partitioned by bucket and sorted by key, splitting skewed buckets over tasks.

        A ``whole_table`` write with few buckets skips the shuffle, because each task already has
        enough rows for every bucket.
        """
        filesystem.make_folder(
            self._spark, f"{self._folder}/{_BUCKET_COUNT_PREFIX}{self.count}"
        )
        bucketed_df = rows.withColumn("key_bucket", self._bucket())
        if not whole_table or self.count > _MAX_FILES_PER_TASK:
            bucketed_df = bucketed_df.hint("rebalance", "key_bucket")
        writer = filesystem.table_writer(
            bucketed_df.sortWithinPartitions("key_bucket", *self.keys)
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", "key_bucket"
        )

    def scan(self, paths: Sequence[str], keys_df: DataFrame | None = None) -> DataFrame:
        """Read ``paths``, pruned to a superset of the rows matching ``keys_df`` if it is given."""
        use_bloom_filter = keys_df is not None and self.are_worth_sifting(paths)
        if paths and keys_df is not None:
            bucket_ids = keys_df.select(self._bucket()).distinct().collect()
            pattern = (
                "key_bucket={" + ",".join(str(bucket) for (bucket,) in bucket_ids) + "}"
            )
            matches = (
                filesystem.glob_paths(self._spark, f"{path}/{pattern}")
                for path in paths
            )
            paths = [*chain.from_iterable(matches)]
        if not paths:
            return create_local_dataframe(self._spark, [], self._schema.toDDL())
        df = self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return (
            split_by_bloom_filter(df, keys_df, self.keys)[0] if use_bloom_filter else df
        )

    def are_worth_sifting(self, paths: Sequence[str]) -> bool:
        """Return whether any path holds enough data to justify a Bloom filter before a shuffle."""
        return any(
            filesystem.size(self._spark, path) >= MIN_SIFTED_BYTES for path in paths
        )

    def _bucket(self) -> Column:
        key_cols = (F.col(key).cast(self._schema[key].dataType) for key in self.keys)
        return F.pmod(F.xxhash64(*key_cols), F.lit(self.count))


class LookupTable:
    """A bucketed copy of a DataFrame for repeated joins across batches.

    The copy is keyed by a fingerprint of the input files of ``rows``, so a restart reuses it
    unless they have changed. A DataFrame with no input files is rewritten every time.
    """

    def __init__(
        self, rows: DataFrame, folder: str, key: str, buckets: int = DEFAULT_BUCKETS
    ):
        spark = rows.sparkSession
        digest = _fingerprint_input_files(rows)
        self._buckets = BucketLayout(spark, folder, [key], rows.schema, buckets)
        self._path = f"{folder}/copy-{digest}"
        if digest is None or f"copy-{digest}" not in filesystem.list_completed_writes(
            spark, folder
        ):
            self._buckets.write(rows, self._path, whole_table=True)

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching ``keys_df`` and possibly others in their buckets. Runs a Spark job."""
        return self._buckets.scan([self._path], keys_df)


def _fingerprint_input_files(rows: DataFrame) -> str | None:
    if not (paths := rows.inputFiles()):
        return None
    files = rows.sparkSession.read.format("binaryFile").load(
        [*map(filesystem.plain_path, paths)]
    )
    file_hash = F.xxhash64(
        "path", "length", "modificationTime", F.lit(rows.schema.simpleString())
    )
    return files.agg(F.hex(F.bit_xor(file_hash))).first()[0]
