"""Weighted SimHash fingerprints and near-duplicate search with permuted tables (Manku et al., 2007)."""

from collections.abc import Sequence
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import (
    lengths,
    mix64,
    segment_indices,
    find_runs,
    hash_windows,
    hash_words,
)
from orderlens.llm.components import (
    distinct_fingerprints,
    label_documents,
    find_local_roots,
)
from orderlens.llm.hamming import INDEXED, PROBING, TILE_ROWS, find_verified_matches
from orderlens.llm.runtime import apply_text_udf, prepare_session
from orderlens.llm.simhash import BITS, compute_simhash
from orderlens.sources.scratch import materialize

RADIUS = 3
KEY_BLOCKS = 2


def with_fingerprint(
    docs: DataFrame, text: Column | str = "text", into: str = "fingerprint"
) -> DataFrame:
    """Add the 64-bit SimHash of each document's full text as the column ``into``.

    Terms are ASCII-lowercased word bigrams, padded at the start and end of the text. Each term is
    weighted by its log-scaled frequency and by its length, a proxy for rarity. Weights do not
    depend on the corpus, so identical texts get the same fingerprint in every run. Null texts and
    texts with no words get 0. Rows are not dropped or shuffled.
    """
    prepare_session(docs.sparkSession)
    return docs.withColumn(into, apply_text_udf(_compute_fingerprints, "long", text))


def find_near_fingerprint_pairs(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    key_blocks: int = KEY_BLOCKS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within Hamming distance ``radius`` once.

    The output columns are ``fingerprint``, ``neighbour`` (the larger value) and ``distance``.
    Duplicate fingerprints produce no extra pairs, and a null fingerprint is treated as 0. See
    ``table_masks`` for ``key_blocks``.
    """
    masks = table_masks(radius, key_blocks)
    entries = _build_table_entries(
        fingerprints.select(_fingerprint_or_zero()).distinct(), masks
    )
    schema = "fingerprint long, neighbour long, distance int"
    return find_verified_matches(
        entries, radius, partial(_reduce_to_pairs, masks), schema, tile_rows
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    key_blocks: int = KEY_BLOCKS,
    tile_rows: int = TILE_ROWS,
    into: str = "neighbours",
) -> DataFrame:
    """Cluster rows with a ``doc_id`` and a ``fingerprint``, adding the struct column ``into``.

    ``n_links`` counts all other rows within Hamming distance ``radius``, including identical
    fingerprints and duplicate rows. ``class_id`` is the smallest non-null id in the row's
    connected component. A null fingerprint is treated as 0. This triggers Spark jobs and shuffles
    the rows, so drop text columns first.
    """
    masks = table_masks(radius, key_blocks)
    rows = materialize(
        fingerprints.select(
            "doc_id", _fingerprint_or_zero(), F.struct("*").alias("row")
        )
    )
    nodes = distinct_fingerprints(rows)
    entries = _build_table_entries(nodes.drop("first_id"), masks)
    schema = "node long, root long, others long"
    edges = materialize(
        find_verified_matches(
            entries,
            radius,
            partial(_reduce_to_forest_with_counts, masks),
            schema,
            tile_rows,
        )
    )
    neighbour_counts = edges.groupBy(F.col("node").alias("fingerprint")).agg(
        F.sum("others").alias("others")
    )
    labelled = label_documents(
        rows, nodes.join(neighbour_counts, "fingerprint", "left"), edges
    )
    n_links = F.col("copies") - 1 + F.zeroifnull("others")
    cluster_info = F.struct(
        F.col("component_id").alias("class_id"), n_links.alias("n_links")
    )
    return labelled.select(
        F.col("row").withField(f"`{into}`", cluster_info).alias("row")
    ).select("row.*")


def table_masks(radius: int, key_blocks: int) -> np.ndarray:
    """Return the bit mask that selects the key of each permuted table.

    The bits are split into ``radius + key_blocks`` blocks, with one table per combination of
    ``key_blocks`` blocks. Fingerprints within the radius agree on at least that many blocks, so
    they share a key in some table. The defaults give 10 tables with keys of at least 25 bits,
    enough for a few billion documents; three key blocks give 20 tables with at least 31 bits.
    """
    if radius < 0 or key_blocks < 1 or radius + key_blocks > BITS:
        raise ValueError(
            f"The radius and the key blocks must add up to between 1 and {BITS}"
        )
    blocks = np.array_split(1 << np.arange(BITS, dtype=np.uint64), radius + key_blocks)
    keys = combinations([block.sum() for block in blocks], key_blocks)
    return np.array([*keys], np.uint64).sum(axis=1).view(np.int64)


def _fingerprint_or_zero() -> Column:
    return F.zeroifnull("fingerprint").cast("long").alias("fingerprint")


def _compute_fingerprints(texts: Sequence[bytes]) -> np.ndarray:
    words = [
        [b"", *tokens, b""] if (tokens := text.lower().split()) else []
        for text in texts
    ]
    doc_indices = segment_indices(lengths(words))
    terms, starts = hash_windows(hash_words(words), doc_indices, 2)
    doc_term_keys = terms ^ mix64(doc_indices[starts].astype(np.uint64))
    order = np.argsort(doc_term_keys)
    run_starts, counts = find_runs(doc_term_keys[order])
    terms = terms[order[run_starts]]
    starts = starts[order[run_starts]]
    word_lengths = np.fromiter(
        map(len, chain.from_iterable(words)), np.int64, len(doc_indices)
    )
    weights = np.rint(
        16
        * np.log1p(word_lengths[starts] + word_lengths[starts + 1])
        * (1 + np.log(counts))
    )
    return compute_simhash(terms, doc_indices[starts], len(texts), weights)


def _build_table_entries(nodes: DataFrame, masks: np.ndarray) -> DataFrame:
    prepare_session(nodes.sparkSession)
    keys = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks.tolist()))
    return nodes.select("*", F.posexplode(keys).alias("table", "key")).select(
        F.xxhash64("table", "key").alias("bucket"),
        F.lit(INDEXED + PROBING).cast("byte").alias("role"),
        "table",
        *nodes.columns,
    )


def _flag_first_collisions(
    masks: np.ndarray, probing: pa.RecordBatch, indexed: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's fingerprints and whether this is the first table where they share a key."""
    left = probing["fingerprint"].to_numpy()
    right = indexed["fingerprint"].to_numpy()
    table = probing["table"].to_numpy()
    differing_bits = left ^ right
    is_first = np.ones(len(left), bool)
    for table_index, mask in enumerate(masks):
        is_first &= (table <= table_index) | (differing_bits & mask != 0)
    return left, right, is_first


def _reduce_to_pairs(
    masks: np.ndarray, probing: pa.RecordBatch, indexed: pa.RecordBatch
) -> pa.RecordBatch:
    left, right, keep_mask = _flag_first_collisions(masks, probing, indexed)
    keep_mask &= left < right
    left, right = left[keep_mask], right[keep_mask]
    distance = np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int32)
    return pa.record_batch(
        {"fingerprint": left, "neighbour": right, "distance": distance}
    )


def _reduce_to_forest_with_counts(
    masks: np.ndarray, probing: pa.RecordBatch, indexed: pa.RecordBatch
) -> pa.RecordBatch:
    left, right, keep_mask = _flag_first_collisions(masks, probing, indexed)
    nodes, roots = find_local_roots(left[keep_mask], right[keep_mask])
    neighbour_counts = np.zeros(len(nodes), np.int64)
    np.add.at(
        neighbour_counts,
        np.searchsorted(nodes, left[keep_mask]),
        indexed["copies"].to_numpy()[keep_mask],
    )
    return pa.record_batch({"node": nodes, "root": roots, "others": neighbour_counts})
