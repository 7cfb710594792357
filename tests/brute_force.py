"""Brute-force reference implementations used to verify the Spark statistics."""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd

NUMERIC_FEATURES = ["delay_days", "gmv", "items_cnt", "freight_value"]


def logistic(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def newton_logit(
    design: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return coefficients and standard errors for a dense design matrix via damped Newton steps."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(200):
        probabilities = logistic(design @ coefficients)
        covariance = np.linalg.inv(
            design.T * (probabilities * (1 - probabilities)) @ design
        )
        coefficients += covariance @ design.T @ (labels - probabilities) / 2
    return coefficients, np.sqrt(covariance.diagonal())


class ReviewModel(NamedTuple):
    """Logistic regression for bad reviews, with explicitly dummy-encoded payment methods."""

    means: pd.Series
    deviations: pd.Series
    methods: list[str]
    coefficients: np.ndarray | None = None
    errors: np.ndarray | None = None

    @classmethod
    def fit(cls, orders: pd.DataFrame) -> "ReviewModel":
        features = orders[NUMERIC_FEATURES].astype(float)
        train = orders.groupby("payment_method").filter(
            lambda rows: rows.bad_review.nunique() == 2
        )
        model = cls(
            features.mean(), features.std(), sorted(set(train.payment_method))[1:]
        )
        return cls(
            *model[:3], *newton_logit(model.design(train), train.bad_review.to_numpy())
        )

    def design(self, orders: pd.DataFrame) -> np.ndarray:
        z_scores = (
            orders[NUMERIC_FEATURES].astype(float) - self.means
        ) / self.deviations
        indicators = [orders.payment_method == method for method in self.methods]
        return np.column_stack([np.ones(len(orders)), z_scores, *indicators])

    def predict(self, orders: pd.DataFrame) -> np.ndarray:
        return logistic((self.design(orders) * self.coefficients).sum(axis=1))


def pairwise_auc(labels, scores) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(score_diffs) + 1).mean() / 2)


def welch(first, second) -> tuple[float | None, ...]:
    """Return Welch's t, degrees of freedom and the numerically integrated two-sided p-value."""
    if min(len(first), len(second)) < 2 or max(len(set(first)), len(set(second))) < 2:
        return None, None, None
    a, b = (np.var(sample, ddof=1) / len(sample) for sample in (first, second))
    t = (np.mean(first) - np.mean(second)) / math.sqrt(a + b)
    dof = (a + b) ** 2 / (a**2 / (len(first) - 1) + b**2 / (len(second) - 1))
    # Substituting t = sqrt(dof) * tan(angle) turns the density into a power of the cosine.
    angles = np.linspace(0, math.atan(abs(t) / math.sqrt(dof)), 200_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return t, dof, 1 - 2 * scale * np.trapezoid(np.cos(angles) ** (dof - 1), angles)


def isotonic(totals: np.ndarray, weights: np.ndarray) -> list[float]:
    """Fit isotonic regression with the max-min formula over all intervals containing each point."""
    cum_total, cum_weight = (
        np.concatenate([[0], np.cumsum(x)]) for x in (totals, weights)
    )
    return [
        (
            (cum_total[None, i + 1 :] - cum_total[: i + 1, None])
            / (cum_weight[None, i + 1 :] - cum_weight[: i + 1, None])
        )
        .min(axis=1)
        .max()
        for i in range(len(totals))
    ]


def min_kmeans_cost(points: np.ndarray, k: int, restarts: int = 40) -> float:
    """Return the lowest sum of squared distances across random restarts of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(40):
            distances = np.square(points[:, None] - centroids[None]).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [points[assignments == c].mean(axis=0) for c in set(assignments)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)
