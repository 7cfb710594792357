"""NumPy helpers for flattened batches of texts: words, code points and hashes."""

import sys
import unicodedata
from collections.abc import Sequence, Sized
from functools import cache
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

SPACE = ord(" ")


def lengths(items: Sequence[Sized]) -> np.ndarray:
    """Return the length of each item."""
    return np.fromiter(map(len, items), np.int64, len(items))


def segment_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened array, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` into one array."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(words: Sequence[Sequence[bytes]]) -> np.ndarray:
    """Return a flat array with the 64-bit hash of every word in every text."""
    return np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64)


def hash_windows(
    hashes: np.ndarray, text_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of each sliding window of ``width`` words within a text."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(width):
        combined = (
            combined * np.uint64(0x9E3779B97F4A7C15) + hashes[offset : offset + count]
        )
    starts = np.flatnonzero(text_ids[:count] == text_ids[width - 1 :])
    return mix64(combined[starts]), starts


def compute_minhashes(
    texts: Sequence[bytes], hashes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each text's minimum window hash, shared by exact duplicates and most near-duplicates.

    Texts shorter than one window fall back to the hash of their bytes.
    """
    minhashes = hash_words([texts]).view(np.int64)
    starts, _ = find_runs(text_ids)
    minhashes[text_ids[starts]] = np.minimum.reduceat(hashes.view(np.int64), starts)
    return minhashes


def normalize_code_points(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points of the lowercased words and the count for each text.

    Any character other than a letter or combining mark is a word separator. Each text starts with
    a space, and each word is followed by exactly one space.
    """
    padded = [f" {text.decode(errors='replace')} " for text in texts]
    sizes = lengths(padded)
    starts = np.cumsum(sizes) - sizes
    codes = _case_folding_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    keep_mask = codes != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts] = True
    return codes[keep_mask], np.add.reduceat(keep_mask, starts, dtype=np.int64)


@cache
def _case_folding_table() -> np.ndarray:
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else SPACE
        for char in map(chr, range(sys.maxunicode + 1))
    )
    return np.fromiter(folded, "<u4")
