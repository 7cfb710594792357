"""A Hamming index based on the generalised pigeonhole principle (Qin et al., ICDE 2018).

Split the 64 bits into m partitions, and give partition i a threshold t(i) >= -1 such that the
thresholds sum to radius - m + 1. Two fingerprints within the radius then differ in at most
t(i) bits of some partition i. Any such allocation finds every match, so each fingerprint uses
the one with the fewest estimated candidates; -1 skips a partition where it falls in a hot bucket.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.hamming import INDEXED, PROBING
from orderlens.llm.simhash import BITS

# Shuffling and sorting one probe costs about as much as checking this many candidates.
PROBE_COST = 50

# Candidate counts are estimated from histograms over at most this many bits, a few MB in total.
_PIECE_BITS = 16
_PROBE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Partition:
    """A subset of bit positions and the corpus distribution over them.

    ``shells`` has one table per segment of the bits. Row v, column d holds the fraction of
    fingerprints whose segment is at Hamming distance exactly d from the value v.
    """

    bits: tuple[int, ...]
    shells: tuple[np.ndarray, ...]

    def share_within(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the fraction of the corpus within each threshold of each fingerprint."""
        num_distances = self.shells[0].shape[1]
        pmf = np.eye(1, num_distances)
        for segment, table in zip(_pieces(self.bits), self.shells):
            segment_pmf = table[_extract_bits(fingerprints, segment)]
            prev_pmf = pmf
            pmf = np.zeros((len(fingerprints), num_distances))
            for d in range(num_distances):
                pmf[:, d:] += prev_pmf[:, d, None] * segment_pmf[:, : num_distances - d]
        return pmf.cumsum(axis=1)


@dataclass(frozen=True)
class PigeonholeIndex:
    """The bit partitions for a corpus of ``size`` distinct fingerprints."""

    radius: int
    size: int
    partitions: tuple[Partition, ...]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the cheapest thresholds that find every match, per partition and fingerprint."""
        costs = [
            self.size * partition.share_within(fingerprints)
            + PROBE_COST * _hamming_ball_sizes(len(partition.bits), self.radius)
            for partition in self.partitions
        ]
        return allocate_thresholds(costs)[0]

    def entries(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield the index and probe bucket entries for unsigned fingerprints."""
        for partition, threshold in zip(self.partitions, self.thresholds(fingerprints)):
            mask = _bit_mask(partition.bits)
            yield _build_entry_batch(
                fingerprints & mask, INDEXED + PROBING * (threshold >= 0), fingerprints
            )
            for distance in range(
                1, min(threshold.max(initial=0), len(partition.bits)) + 1
            ):
                flip_masks = np.array(
                    [*map(_bit_mask, combinations(partition.bits, distance))]
                )
                queries = fingerprints[threshold >= distance]
                num_batches = ceil(len(queries) * len(flip_masks) / _PROBE_BATCH_SIZE)
                for batch in np.array_split(queries, num_batches):
                    buckets = ((batch & mask)[:, None] ^ flip_masks).ravel()
                    roles = np.full(len(buckets), PROBING)
                    yield _build_entry_batch(
                        buckets, roles, batch.repeat(len(flip_masks))
                    )


def build_index(
    nodes: DataFrame, radius: int, num_partitions: int | None = None
) -> PigeonholeIndex:
    """Build an index from the distribution of the distinct ``fingerprint`` values.

    ``num_partitions`` defaults to the count with the lowest expected cost: a few wide bit
    partitions for a large corpus. It affects the cost of a search, never its result.
    """
    size = nodes.count()
    groups = group_correlated_bits(
        _bit_correlations(nodes, size),
        num_partitions or choose_partition_count(size, radius),
    )
    histograms = iter(
        _histograms(nodes, [segment for bits in groups for segment in _pieces(bits)])
    )

    def build_partition(bits: tuple[int, ...]) -> Partition:
        pmfs = (next(histograms) / max(size, 1) for _ in _pieces(bits))
        return Partition(bits, tuple(_build_shell_table(pmf, radius) for pmf in pmfs))

    return PigeonholeIndex(radius, size, tuple(map(build_partition, groups)))


def index_entries(nodes: DataFrame, index: PigeonholeIndex) -> DataFrame:
    """Return the ``bucket``, ``role`` and ``fingerprint`` rows for a similarity self-join."""
    broadcast_index = nodes.sparkSession.sparkContext.broadcast(index)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from broadcast_index.value.entries(
                batch["fingerprint"].to_numpy().view(np.uint64)
            )

    schema = "bucket long, role byte, fingerprint long"
    return nodes.select("fingerprint").mapInArrow(generate_entries, schema)


def allocate_thresholds(costs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Find the cheapest valid thresholds and their cost for each query by dynamic programming.

    ``costs[i][q, t]`` is the cost of threshold t for query q in partition i; -1 has zero cost.
    Threshold t uses t + 1 units, and exactly radius + 1 units must be allocated.
    """
    num_queries, budget = costs[0].shape
    min_cost = np.full((num_queries, budget + 1), np.inf)
    min_cost[:, 0] = 0
    choices = []
    for cost in costs:
        option_costs = np.full((budget + 1, num_queries, budget + 1), np.inf)
        option_costs[0] = min_cost
        for units in range(1, budget + 1):
            option_costs[units, :, units:] = (
                min_cost[:, :-units] + cost[:, units - 1, None]
            )
        choices.append(option_costs.argmin(axis=0))
        min_cost = option_costs.min(axis=0)
    remaining = np.full(num_queries, budget)
    thresholds = []
    for choice in reversed(choices):
        units = choice[np.arange(num_queries), remaining]
        thresholds.insert(0, units - 1)
        remaining -= units
    return np.array(thresholds), min_cost[:, budget]


def choose_partition_count(size: int, radius: int) -> int:
    """Return the cheapest partition count for ``size`` uniformly distributed fingerprints."""

    def estimate_cost(num_partitions: int) -> float:
        costs = [
            _hamming_ball_sizes(width, radius)[None] * (PROBE_COST + size / 2**width)
            for width in _partition_widths(num_partitions)
        ]
        return allocate_thresholds(costs)[1][0]

    return min(range(1, radius + 2), key=estimate_cost)


def group_correlated_bits(
    correlations: np.ndarray, num_groups: int
) -> list[tuple[int, ...]]:
    """Greedily split the bits into evenly sized groups of the most strongly correlated bits.

    This confines data skew to a few partitions, which threshold allocation can then avoid.
    """
    affinity = np.abs(correlations) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for width in _partition_widths(num_groups):
        group = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(affinity[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(tuple(group))
    return groups


def _bit_correlations(nodes: DataFrame, size: int) -> np.ndarray:
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((BITS, BITS))
        for batch in batches:
            bits = (
                (batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS)) & 1
            ) * 1.0
            cooccurrences += bits.T @ bits
        yield pa.record_batch(
            {"cell": np.arange(BITS * BITS), "n": cooccurrences.ravel()}
        )

    partial_counts = nodes.select("fingerprint").mapInArrow(
        count_pairs, "cell long, n double"
    )
    cells = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    joint_probs = np.zeros((BITS, BITS))
    joint_probs.put(cells["cell"].to_numpy(), cells["n"].to_numpy() / max(size, 1))
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(min=1e-12))
    return covariance / np.outer(stddev, stddev)


def _histograms(
    nodes: DataFrame, segments: Sequence[Sequence[int]]
) -> list[np.ndarray]:
    masks = (int(_bit_mask(segment).view(np.int64)) for segment in segments)
    masked = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    values = nodes.select(F.posexplode(masked).alias("piece", "value"))
    value_counts = values.groupBy("piece", "value").count().toArrow()
    segment_id, value, count = (column.to_numpy() for column in value_counts.columns)
    return [
        np.bincount(
            _extract_bits(value[segment_id == i], bits),
            count[segment_id == i],
            1 << len(bits),
        )
        for i, bits in enumerate(segments)
    ]


def _build_shell_table(pmf: np.ndarray, radius: int) -> np.ndarray:
    values = np.arange(len(pmf))
    table = np.zeros((len(pmf), radius + 1), np.float32)
    table[:, 0] = pmf
    for bit in range(len(pmf).bit_length() - 1):
        table[:, 1:] += table[values ^ (1 << bit), :-1]
    return table


def _partition_widths(num_partitions: int) -> list[int]:
    return [
        BITS // num_partitions + (i < BITS % num_partitions)
        for i in range(num_partitions)
    ]


def _pieces(bits: Sequence[int]) -> list[Sequence[int]]:
    return [bits[i : i + _PIECE_BITS] for i in range(0, len(bits), _PIECE_BITS)]


def _hamming_ball_sizes(width: int, radius: int) -> np.ndarray:
    return np.cumsum([float(comb(width, distance)) for distance in range(radius + 1)])


def _bit_mask(bits: Sequence[int]) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Pack the selected bits of each fingerprint into the low bits of an integer."""
    signed = fingerprints.view(np.int64)
    return sum(((signed >> bit) & 1) << position for position, bit in enumerate(bits))


def _build_entry_batch(
    buckets: np.ndarray, roles: np.ndarray, fingerprints: np.ndarray
) -> pa.RecordBatch:
    columns = [
        buckets.view(np.int64),
        roles.astype(np.int8),
        fingerprints.view(np.int64),
    ]
    return pa.record_batch(columns, ["bucket", "role", "fingerprint"])
