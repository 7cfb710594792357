"""Hamming distance verification of candidate fingerprint pairs, per bucket, in bounded-size tiles.

An indexing scheme assigns each fingerprint buckets to be stored in (``INDEXED``) and buckets to
probe (``PROBING``). Candidate pairs are compared within a task and never materialized as Spark rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import concat_ranges
from orderlens.llm.runtime import bounded_slices
from orderlens.sources.scratch import materialize

INDEXED, PROBING = 1, 2
TILE_ROWS = 1024

_CANDIDATE_BATCH_SIZE = 1 << 20

Reducer = Callable[[pa.RecordBatch, pa.RecordBatch], pa.RecordBatch]


def find_verified_matches(
    entries: DataFrame,
    radius: int,
    reducer: Reducer,
    schema: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Match probing and indexed entries in the same bucket within Hamming distance ``radius``.

    ``entries`` has the columns ``bucket``, ``role`` (a bit mask of ``INDEXED`` and ``PROBING``)
    and ``fingerprint``. ``reducer`` receives the matches in bounded chunks, as aligned batches of
    probing and indexed entries, and converts each chunk to rows of ``schema``.

    A skewed bucket, with more than ``tile_rows`` entries in either role, is split into a grid of
    tiles distributed across tasks. Each pair is compared in exactly one tile, so no match is lost.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            for probing, indexed in _find_matches(batch, radius):
                yield reducer(batch.take(probing), batch.take(indexed))

    tiled = _assign_tiles(entries, tile_rows)
    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_partition, schema)
    )


def _assign_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    def has_role(role: int) -> Column:
        return F.col("role").bitwiseAND(role) != 0

    def count_splits(role: int) -> Column:
        return F.greatest(F.ceil(F.count_if(has_role(role)) / tile_rows), F.lit(1))

    def compute_salt(axis: str) -> Column:
        return F.pmod(F.xxhash64("fingerprint"), F.col(axis))

    def replicate_along(
        axis: str, role: int, get_coordinates: Callable[[Column], tuple]
    ) -> Column:
        def build_assignment(index: Column) -> Column:
            tile = F.xxhash64("bucket", *get_coordinates(index))
            return F.struct(tile.alias("tile"), F.lit(role).cast("byte").alias("role"))

        assignments = F.transform(
            F.sequence(F.lit(0), F.col(axis) - 1), build_assignment
        )
        return F.when(has_role(role), assignments).otherwise(F.array())

    skewed_buckets = materialize(
        entries.groupBy("bucket")
        .agg(count_splits(INDEXED).alias("across"), count_splits(PROBING).alias("down"))
        .filter("across > 1 OR down > 1")
    )
    single_tile = F.array(F.struct(F.col("bucket").alias("tile"), F.col("role")))
    grid_tiles = F.concat(
        replicate_along("down", INDEXED, lambda row: (compute_salt("across"), row)),
        replicate_along(
            "across", PROBING, lambda column: (column, compute_salt("down"))
        ),
    )
    assignments = F.inline(
        F.when(F.isnull("across"), single_tile).otherwise(grid_tiles)
    )
    passthrough_columns = entries.drop("bucket", "role").columns
    return entries.join(skewed_buckets, "bucket", "left").select(
        assignments, *passthrough_columns
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def _find_matches(
    batch: pa.RecordBatch, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of matching probing and indexed entries, excluding equal fingerprints."""
    tiles = batch["tile"].to_numpy()
    roles = batch["role"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    probing = np.flatnonzero(roles & PROBING)
    indexed = np.flatnonzero(roles & INDEXED)
    starts = np.searchsorted(tiles[indexed], tiles[probing], "left")
    counts = np.searchsorted(tiles[indexed], tiles[probing], "right") - starts
    for chunk in bounded_slices(counts, _CANDIDATE_BATCH_SIZE, len(counts)):
        left = np.repeat(probing[chunk], counts[chunk])
        right = indexed[concat_ranges(starts[chunk], counts[chunk])]
        distance = np.bitwise_count(fingerprints[left] ^ fingerprints[right])
        is_match = (distance > 0) & (distance <= radius)
        if is_match.any():
            yield left[is_match], right[is_match]
