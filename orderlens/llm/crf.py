"""A linear-chain conditional random field with binary features, vectorized across sequences."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np

from orderlens.llm.arrays import lengths, segment_indices

Features = Sequence[Sequence[Sequence[str]]]


class SequenceBatch:
    """A flattened batch of sequences, where each item lists the names of its active features."""

    def __init__(self, sequences: Features, vocabulary: Mapping[str, int]):
        items = [*chain.from_iterable(sequences)]
        oov_ids = repeat(len(vocabulary))
        self.size = len(items)
        self.item = segment_indices(lengths(items))
        self.feature = np.fromiter(
            map(vocabulary.get, chain.from_iterable(items), oov_ids), int
        )
        sizes = lengths(sequences)
        longest_first = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]
        self.first = (np.cumsum(sizes) - sizes)[longest_first]
        self.last = self.first + sizes[longest_first] - 1
        self._alive = np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max(initial=0))
        )

    def later_items(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """Yield item indices for each time step after the first, skipping finished sequences."""
        for position in range(1, len(self._alive))[:: -1 if backwards else 1]:
            yield self.first[: self._alive[position]] + position

    def item_sums(self, feature_values: np.ndarray) -> np.ndarray:
        """Sum the values of each item's active features, per state."""
        return _sums(self.item, self.feature, feature_values, self.size)

    def feature_sums(self, item_values: np.ndarray, num_features: int) -> np.ndarray:
        """Sum the values of the items in which each feature is active, per state."""
        return _sums(self.feature, self.item, item_values, num_features)


@dataclass(frozen=True)
class Crf:
    """A CRF with emission weights per feature and state, and transition weights between states.

    The last row of ``emissions`` is reserved for out-of-vocabulary features and is zero.
    """

    vocabulary: Mapping[str, int]
    emissions: np.ndarray
    transitions: np.ndarray

    def decode(self, sequences: Features) -> list[np.ndarray]:
        """Return each sequence's most likely states using Viterbi. Ties go to the lower state."""
        batch = SequenceBatch(sequences, self.vocabulary)
        best_scores = batch.item_sums(self.emissions)
        backpointers = np.zeros(best_scores.shape, np.int8)
        for items in batch.later_items():
            path_scores = best_scores[items - 1, :, None] + self.transitions
            backpointers[items] = path_scores.argmax(axis=1)
            best_scores[items] += path_scores.max(axis=1)
        states = best_scores.argmax(axis=1)
        for items in batch.later_items(backwards=True):
            states[items - 1] = backpointers[items, states[items]]
        return np.split(states, np.cumsum(lengths(sequences))[:-1])

    def expectations(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Compute state marginals and expected transition counts using forward-backward."""
        scores = batch.item_sums(self.emissions)
        exp_emit = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_trans = np.exp(self.transitions)
        alpha = _normalize_rows(exp_emit)
        beta = np.ones(exp_emit.shape)
        for items in batch.later_items():
            alpha[items] = _normalize_rows(
                alpha[items - 1] @ exp_trans * exp_emit[items]
            )
        transitions = np.zeros(exp_trans.shape)
        for items in batch.later_items(backwards=True):
            weighted_beta = exp_emit[items] * beta[items]
            prev_beta = weighted_beta @ exp_trans.T
            prev_alpha = alpha[items - 1]
            transitions += prev_alpha.T @ (
                weighted_beta / (prev_alpha * prev_beta).sum(axis=1, keepdims=True)
            )
            beta[items - 1] = _normalize_rows(prev_beta)
        return _normalize_rows(alpha * beta), transitions * exp_trans


def fit_crf(
    sequences: Features,
    labels: Sequence[Sequence[int]],
    num_states: int,
    l2_penalty: float = 1.0,
    epochs: int = 80,
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized conditional likelihood with full-batch Adam."""
    feature_names = sorted(
        {name for items in sequences for item in items for name in item}
    )
    vocabulary = {name: index for index, name in enumerate(feature_names)}
    batch = SequenceBatch(sequences, vocabulary)
    y_true = np.fromiter(chain.from_iterable(labels), int)
    observed_counts = np.zeros((num_states, num_states))
    for items in batch.later_items():
        np.add.at(observed_counts, (y_true[items - 1], y_true[items]), 1)

    weights, moment1, moment2 = np.zeros(
        (3, len(feature_names) + 1 + num_states, num_states)
    )
    model = Crf(vocabulary, weights[:-num_states], weights[-num_states:])
    for step in range(1, epochs + 1):
        marginals, expected_counts = model.expectations(batch)
        emit_grad = batch.feature_sums(
            marginals - np.eye(num_states)[y_true], len(feature_names) + 1
        )
        gradient = (
            np.vstack([emit_grad, expected_counts - observed_counts])
            + l2_penalty * weights
        )
        moment1 = 0.8 * moment1 + 0.2 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        learning_rate = (
            0.3 * (1 - (step - 1) / epochs) * np.sqrt(1 - 0.9**step) / (1 - 0.8**step)
        )
        weights -= learning_rate * moment1 / (np.sqrt(moment2) + 1e-8)
    return model


def _sums(
    targets: np.ndarray, sources: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    columns = [np.bincount(targets, column[sources], size) for column in values.T]
    return np.stack(columns, axis=1, dtype=float)


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
