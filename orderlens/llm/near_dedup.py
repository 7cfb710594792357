"""Near-duplicate document detection using SimHash over word shingles."""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlens.llm.arrays import lengths, segment_indices
from orderlens.llm.components import (
    distinct_fingerprints,
    label_documents,
    find_local_roots,
    with_component_root,
)
from orderlens.llm.hamming import TILE_ROWS, find_verified_matches
from orderlens.llm.pigeonhole import build_index, index_entries
from orderlens.llm.runtime import column_named, apply_text_udf, prepare_session
from orderlens.llm.simhash import BITS, compute_simhash
from orderlens.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, with
    no false negatives. Each connected component is identified by its smallest ``doc_id``. Null
    texts and texts with no words have fingerprint 0, so they share a component. Duplicate rows are
    preserved. Rows with a null ID are labelled too, but ``component_id`` is null only if every ID
    in the component is null. Triggers Spark jobs; the texts are read once and never shuffled.
    """
    prepare_session(docs.sparkSession)
    fingerprint = shingle_fingerprint("text", shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(docs.select("doc_id", fingerprint))
    nodes = distinct_fingerprints(doc_fingerprints)
    labelled_docs = label_documents(
        doc_fingerprints, nodes, link_fingerprints(nodes, max_distance)
    )
    return labelled_docs.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one full row per component of ``near_duplicate_components``.

    Keeps the row with the smallest ``doc_id``, nulls last. Ties are broken deterministically by
    row contents, and exact duplicates are reduced to one row.
    """
    prepare_session(docs.sparkSession)
    key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash")
    )
    fingerprint = shingle_fingerprint("text", shingle_words).alias("fingerprint")
    doc_fingerprints = docs.select(key.alias("key"), fingerprint)
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    nodes_with_root = with_component_root(nodes, link_fingerprints(nodes, max_distance))
    # A JSON join key has the same type on both sides, so the join reuses the preceding shuffle.
    min_keys = nodes_with_root.groupBy("root").agg(F.to_json(F.min("key")).alias("key"))
    canonical_keys = materialize(min_keys.select("key"))

    tiebreaker = F.to_json(F.struct(*map(column_named, docs.drop("text").columns)))
    keyed_rows = docs.select(F.to_json(key), F.struct("*"), tiebreaker).toDF(
        "key", "row", "details"
    )
    deduplicated_rows = keyed_rows.groupBy("key").agg(
        F.min_by("row", "details").alias("row")
    )
    return deduplicated_rows.join(canonical_keys, "key", "left_semi").select("row.*")


def link_fingerprints(
    nodes: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (``node``, ``root``) edges with the connectivity of all near-duplicate fingerprint pairs."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1} bits")
    prepare_session(nodes.sparkSession)
    entries = index_entries(nodes, build_index(nodes, max_distance, num_partitions))
    return find_verified_matches(
        entries, max_distance, _reduce_to_forest, "node long, root long", tile_rows
    )


def shingle_fingerprint(
    text_col: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the SimHash fingerprint of a text's word shingles.

    A bit is set if it is set in the XXH64 hashes of more than half the shingles, counting
    duplicates. Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text
    with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return apply_text_udf(
        partial(_compute_fingerprints, width=shingle_words), "long", text_col
    )


def _compute_fingerprints(texts: Sequence[bytes], width: int) -> np.ndarray:
    def iter_shingles(words: list[bytes]) -> Iterable[bytes]:
        return map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(width, len(words))))),
        )

    word_lists = [text.lower().split() for text in texts]
    word_counts = lengths(word_lists)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = map(
        xxh64_intdigest,
        chain.from_iterable(map(iter_shingles, word_lists)),
        repeat(HASH_SEED),
    )
    return compute_simhash(
        np.fromiter(hashes, np.uint64, shingle_counts.sum()),
        segment_indices(shingle_counts),
        len(texts),
    )


def _reduce_to_forest(
    probing: pa.RecordBatch, indexed: pa.RecordBatch
) -> pa.RecordBatch:
    nodes, roots = find_local_roots(
        probing["fingerprint"].to_numpy(), indexed["fingerprint"].to_numpy()
    )
    return pa.record_batch({"node": nodes, "root": roots})
