"""Pre-filter rows by join key so that rows that cannot match are not shuffled.

The keys are aggregated into a Bloom filter, a table of 64-bit words that is small enough to
broadcast regardless of the key count. It produces false positives, so an exact join must follow.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Gives a false positive rate of about 1% with two million keys.
_BLOOM_FILTER_WORDS = 1 << 19

# Bit offsets into a key's hash, used to derive its three bit positions within a word.
_HASH_OFFSETS = (40, 48, 56)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may be in ``keys_df`` and rows that cannot match.

    Null is treated as a regular key. ``keys_df`` must return the same keys on every evaluation.
    """
    bloom_df, condition = _build_bloom_filter(df, keys_df, keys)
    return df.join(bloom_df, condition, "left_semi"), df.join(
        bloom_df, condition, "left_anti"
    )


def flag_possible_matches(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Flag possible matches in ``_doubtful``; a single-scan form of ``split_by_bloom_filter``."""
    bloom_df, condition = _build_bloom_filter(df, keys_df, keys)
    flagged_df = df.join(bloom_df, condition, "left").withColumn(
        "_doubtful", F.isnotnull("_word")
    )
    return flagged_df.drop(*bloom_df.columns)


def _build_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the broadcast Bloom filter and the join condition that tests ``df`` against it."""
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    positions = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_OFFSETS
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions
    )
    word_idx = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
    bloom_df = F.broadcast(
        keys_df.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return bloom_df, (word_idx == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
