"""Compute 64-bit SimHash fingerprints from term hashes by bitwise majority vote."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 64

# Lookup table from a byte value to the signs of its eight bits: +1 if set, otherwise -1.
_SIGNS = ((np.arange(256)[:, None] >> np.arange(8)) & 1) * 2.0 - 1


def compute_simhash(
    hashes: np.ndarray,
    text_indices: np.ndarray,
    num_texts: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Return each text's fingerprint: the bits set in a strict weighted majority of its hashes.

    Integer weights sum exactly, so a text's result never depends on the other texts in the batch.
    """
    bin_offsets = text_indices * 256
    fingerprints = np.empty((num_texts, 8), np.uint8)
    for byte_index, values in enumerate(
        hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ):
        histogram = np.bincount(bin_offsets + values, weights, num_texts * 256).reshape(
            num_texts, 256
        )
        fingerprints[:, byte_index] = np.packbits(
            histogram @ _SIGNS > 0, bitorder="little"
        )
    return fingerprints.view("<i8").ravel()


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS
