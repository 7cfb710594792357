"""Tests for weighted SimHash and its permuted block tables against reference implementations."""

import math
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.frames import create_local_dataframe
from orderlens.llm import fingerprints
from orderlens.llm.arrays import hash_windows, hash_words
from tests.llm import corpus


def plain_fingerprint(text: str | None) -> int:
    words, votes = (text or "").encode().lower().split(), [0] * 64
    for term, count in Counter(pairwise([b"", *words, b""] if words else [])).items():
        term_hash = int(hash_windows(hash_words([term]), np.zeros(2), 2)[0][0])
        weight = round(16 * math.log1p(len(b"".join(term))) * (1 + math.log(count)))
        votes = [
            v + (weight if term_hash >> bit & 1 else -weight)
            for bit, v in enumerate(votes)
        ]
    return corpus.to_signed_long(
        sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)
    )


def compute_fingerprints(spark, texts) -> list[int]:
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, texts))
    return [row.fingerprint for row in fingerprints.with_fingerprint(docs).collect()]


def test_weighted_simhash_matches_reference(spark):
    texts = [*corpus.EDGE_CASE_TEXTS, corpus.prose(0, 500), corpus.prose(0, 500)]
    assert compute_fingerprints(spark, texts) == [*map(plain_fingerprint, texts)]


def test_truncating_long_text_changes_few_fingerprint_bits(spark):
    text = corpus.make_long_text()
    unrelated_text = corpus.prose(1, 900, "bb")
    original, truncated, unrelated = compute_fingerprints(
        spark, [text, text[:-300_000], unrelated_text]
    )
    assert (
        0
        < corpus.hamming_distance(original, truncated)
        < 16
        < corpus.hamming_distance(original, unrelated)
    )


@pytest.mark.parametrize(("radius", "key_blocks"), [(3, 2), (5, 1), (2, 3)])
def test_finds_each_pair_within_radius_exactly_once(spark, radius, key_blocks):
    values = corpus.make_clustered_fingerprints()
    fingerprints_df = create_local_dataframe(
        spark, zip([*values, *values[:9], None]), "fingerprint long"
    )
    actual = fingerprints.find_near_fingerprint_pairs(
        fingerprints_df, radius, key_blocks, tile_rows=16
    )
    pairs = (
        (*pair, corpus.hamming_distance(*pair)) for pair in combinations(values, 2)
    )
    assert sorted(actual.collect()) == [pair for pair in pairs if pair[2] <= radius]


def test_clusters_and_neighbour_counts_include_duplicate_fingerprints_and_rows(spark):
    values = corpus.make_clustered_fingerprints()
    rows = [*enumerate(values + values[::7]), (0, values[0])]
    fingerprints_df = create_local_dataframe(
        spark, rows, "doc_id long, fingerprint long"
    )
    fingerprints_df = fingerprints_df.withColumns(
        dict.fromkeys(["row", "salt", "copies", "neighbours"], F.lit(0))
    )
    actual = fingerprints.cluster_fingerprints(fingerprints_df, tile_rows=16)
    labels = corpus.brute_force_components(dict(rows), 3)
    assert actual.columns == fingerprints_df.columns
    assert sorted(actual.select("doc_id", "neighbours.*").collect()) == sorted(
        (
            doc_id,
            labels[doc_id],
            sum(corpus.hamming_distance(value, other) <= 3 for _, other in rows) - 1,
        )
        for doc_id, value in rows
    )


def test_empty_table_has_no_clusters(spark):
    fingerprints_df = fingerprints.with_fingerprint(corpus.make_documents(spark, []))
    assert fingerprints.cluster_fingerprints(fingerprints_df).collect() == []
