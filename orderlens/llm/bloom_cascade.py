"""Exact set membership as a column expression, via a Bloom filter cascade (Larisch et al., 2017).

Level 0 contains the listed keys. Level 1 contains level 0's false positives from the universe,
level 2 the listed keys that are false positives of level 1, and so on until none remain. A key in
the universe is listed if and only if the first level that rejects it has an odd depth.
"""

from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.scratch import materialize, releasing_scratch

# The cascade is embedded in the query plan: 2 to 5 bytes per listed key, regardless of the corpus.
MAX_BYTES = 64 << 20

# Deeper levels have a false positive rate of 1 in 2^6, so only a few of them are needed.
_DEEPER_LEVEL_HASHES = 6
_PAGE_BYTES = 4096


@dataclass(frozen=True)
class BloomLevel:
    """A Bloom filter whose hash functions are seeded with its depth in the cascade."""

    depth: int
    hashes: int
    bits: bytes

    def might_hold(self, key: Column) -> Column:
        """Test membership, with occasional false positives but no false negatives."""

        def is_bit_set(seed: Column) -> Column:
            position = _bit_position(key, self.depth, seed, len(self.bits))
            byte = F.substring(F.lit(self.bits), F.shiftright(position, 3) + 1, 1)
            return F.getbit(F.ascii(F.decode(byte, "ISO-8859-1")), position % 8) == 1

        return F.forall(F.lit([*range(self.hashes)]), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A cascade of Bloom filters. An empty key list produces no levels."""

    levels: tuple[BloomLevel, ...]

    def holds(self, key: Column) -> Column:
        """Test whether a key is listed; false for null. Exact for keys seen at build time."""
        is_member = F.when(key.isNull(), False)
        for level in self.levels:
            is_member = is_member.when(~level.might_hold(key), level.depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


@releasing_scratch()
def build_cascade(
    listed: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomCascade:
    """Build a cascade that separates the listed ``key`` values from the rest of ``universe``.

    Null and duplicate keys are ignored. The universe is scanned twice; only the few keys that pass
    level 0 are shuffled. Raises ``ValueError`` if the cascade needs more than ``max_bytes``.
    """
    included = materialize(listed.select("key").dropna().distinct())
    levels, excluded = [], None
    while num_keys := included.count():
        num_hashes = _DEEPER_LEVEL_HASHES
        if not levels:
            # Size level 0 to yield about as many false positives as there are listed keys.
            universe_size = universe.agg(F.approx_count_distinct("key")).first()[0]
            num_hashes = max(num_hashes, ceil(log2(max(universe_size / num_keys, 1))))
        num_bytes = max(ceil(num_keys * num_hashes / log(2) / 8), 16)
        if num_bytes + sum(len(level.bits) for level in levels) > max_bytes:
            raise ValueError(
                f"The cascade needs more than {max_bytes} bytes; split the list"
            )
        level = BloomLevel(
            len(levels),
            num_hashes,
            _build_bit_array(included, len(levels), num_hashes, num_bytes),
        )
        passes = level.might_hold(F.col("key"))
        false_positives = (
            excluded.filter(passes)
            if levels
            else _subtract_keys(universe.filter(passes), included)
        )
        levels.append(level)
        included, excluded = materialize(false_positives), included
    return BloomCascade(tuple(levels))


def _subtract_keys(keys: DataFrame, excluded: DataFrame) -> DataFrame:
    tagged = keys.selectExpr("key", "true AS wanted").union(
        excluded.selectExpr("key", "false")
    )
    return (
        tagged.groupBy("key")
        .agg(F.min("wanted").alias("wanted"))
        .filter("wanted")
        .select("key")
    )


def _bit_position(key: Column, depth: int, seed: Column, num_bytes: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(depth), seed, key), F.lit(8 * num_bytes)).cast("int")


def _build_bit_array(
    keys: DataFrame, depth: int, num_hashes: int, num_bytes: int
) -> bytes:
    """Build the filter's bit array on the driver from bitmap pages aggregated by Spark."""
    pages = (
        keys.select("key", F.explode(F.lit([*range(num_hashes)])).alias("seed"))
        .select(
            _bit_position(F.col("key"), depth, F.col("seed"), num_bytes).alias(
                "position"
            )
        )
        .groupBy(F.expr(f"position div {8 * _PAGE_BYTES}"))
        .agg(F.bitmap_construct_agg(F.col("position").cast("long") % (8 * _PAGE_BYTES)))
    )
    bits = bytearray(num_bytes + _PAGE_BYTES)
    for page, bitmap in pages.collect():
        bits[page * _PAGE_BYTES : (page + 1) * _PAGE_BYTES] = bitmap
    return bytes(bits[:num_bytes])
