"""Tests for SimHash near-duplicate detection against a brute-force all-pairs comparison."""

from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from orderlens.frames import create_local_dataframe
from orderlens.llm import near_dedup, pigeonhole
from orderlens.llm.components import find_component_roots, find_local_roots
from orderlens.llm.runtime import prepare_session
from tests.llm import corpus
from tests.support import collect_by_key


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    set_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return corpus.to_signed_long(sum(1 << bit for bit in set_bits))


def test_fingerprints_and_components_match_brute_force(spark):
    originals = [corpus.prose(seed, 900) for seed in range(12)]
    edits = [f"{text} and {n} more" for text in originals[:6] for n in range(3)]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *originals,
        *edits,
        originals[7].upper(),
        corpus.make_long_text(),
    ]
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, texts))
    actual = near_dedup.near_duplicate_components(docs)
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    labels = corpus.brute_force_components(fingerprints, 4)
    assert len(set(labels.values())) <= len(set(fingerprints.values())) - 10
    assert sorted(actual.collect()) == [
        (n, fingerprints[n], labels[n]) for n in fingerprints
    ]


@pytest.mark.parametrize(
    ("radius", "partitions"), [(4, None), (4, 2), (6, 3), (0, None)]
)
def test_partitioning_and_tiling_preserve_connected_components(
    spark, radius, partitions
):
    values = corpus.make_clustered_fingerprints()
    nodes = create_local_dataframe(spark, zip(values), "fingerprint long").coalesce(2)
    edges = near_dedup.link_fingerprints(
        nodes, radius, partitions, tile_rows=16
    ).toArrow()
    linked_nodes, roots = find_local_roots(
        edges["node"].to_numpy(), edges["root"].to_numpy()
    )
    identity = dict(zip(values, values))
    assert identity | dict(
        zip(linked_nodes.tolist(), roots.tolist())
    ) == corpus.brute_force_components(identity, radius)


def test_dense_cluster_members_skip_shared_bit_partitions(spark):
    values = np.random.default_rng(0).integers(0, 2**64, 9000, np.uint64)
    values[:3000] &= np.uint64(2**26 - 1)
    nodes = create_local_dataframe(
        prepare_session(spark), zip(values.view(np.int64).tolist()), "fingerprint long"
    )
    index = pigeonhole.build_index(nodes.coalesce(2), radius=4)
    thresholds = index.thresholds(values)
    assert (thresholds.sum(axis=0) == 4 - len(index.partitions) + 1).all()
    shared = [
        i for i, partition in enumerate(index.partitions) if min(partition.bits) >= 26
    ]
    assert len(shared) == 2
    assert (thresholds[shared, :3000].min(axis=0) == -1).all()
    assert (thresholds[:, 3000:] == 0).mean() > 0.99


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(1).exponential(size=(3, 20, 5)).cumsum(axis=2)
    valid = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 2
    ]

    def compute_cost(query: int, allocation) -> float:
        return sum(
            costs[partition, query, t]
            for partition, t in enumerate(allocation)
            if t >= 0
        )

    for query, actual in enumerate(pigeonhole.allocate_thresholds(list(costs))[0].T):
        assert tuple(actual) == min(
            valid, key=lambda allocation: compute_cost(query, allocation)
        )


def test_finds_component_roots_in_chain_and_star_graphs(spark):
    chain = np.random.default_rng(2).permutation(40).tolist()
    pairs = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 900))]
    edges = create_local_dataframe(
        spark, [(max(p), min(p)) for p in pairs], "node long, root long"
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 900), 100)
    assert collect_by_key(find_component_roots(edges), "node", "root") == expected


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    first, second, third = (corpus.prose(seed) for seed in range(3))
    texts = [first, first, first, second, third, third]
    ids = [5, 5, None, 5, None, None]
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, texts, ids=ids))
    labels = (
        near_dedup.near_duplicate_components(docs)
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(labels, key=str) == [(5, 5)] * 3 + [(None, 5)] + [(None, None)] * 2
    deduplicated = near_dedup.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    rows = docs.collect()
    assert sorted(deduplicated.collect(), key=str) == sorted(
        [rows[0], rows[3], rows[4]], key=str
    )


def test_empty_table_has_no_components(spark):
    assert (
        near_dedup.near_duplicate_components(corpus.make_documents(spark, [])).collect()
        == []
    )
