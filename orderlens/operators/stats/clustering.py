"""K-means clustering on a small number of standardised features.

A single random initialisation, as in MLlib, can waste clusters on a few outliers, while many
restarts on the full dataset cost hundreds of scans. Rows are therefore pre-aggregated into a
bounded grid, the restarts run on that grid, and only the best result is refined on all rows.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import any_of, varies
from orderlens.operators.stats.inference import DEFAULT_SEED
from orderlens.operators.stats.logistic import FitError

_MAX_CELLS = 20_000


def kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = DEFAULT_SEED,
    n_init: int = 12,
    max_reassigned_ratio: float = 0.01,
    max_iter: int = 100,
) -> tuple[Column, np.ndarray]:
    """Fit ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``.

    Returns a column expression for the zero-based cluster index, and the cluster means. At most
    ``max_reassigned_ratio`` of the rows are closer to another cluster's mean than to their own.
    Features must be non-null. The input is scanned several times, so materialize it first.
    """
    points, weights = _aggregate_to_grid(df, features)
    if not len(points):
        return F.lit(0), points
    rng = np.random.default_rng(seed)
    candidates = (
        _fit_local_kmeans(points, weights, min(k, len(points)), rng)
        for _ in range(n_init)
    )
    _, centroids = min(candidates, key=lambda cost_and_centroids: cost_and_centroids[0])

    cluster = _nearest_cluster(features, centroids)
    means, seeds, _ = _run_lloyd_step(df, features, centroids, cluster, k)
    for _ in range(max_iter):
        next_centroids = np.vstack([means, *seeds])
        next_means, next_seeds, reassigned_ratio = _run_lloyd_step(
            df, features, next_centroids, cluster, k
        )
        if (
            reassigned_ratio <= max_reassigned_ratio
            and len(centroids) == len(means)
            and not seeds
        ):
            return cluster, means
        centroids = next_centroids
        means = next_means
        seeds = next_seeds
        cluster = _nearest_cluster(features, centroids)
    raise FitError(f"The clusters did not settle within {max_iter} iterations")


def _aggregate_to_grid(
    df: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and row count of each non-empty cell of a data-independent grid.

    The arctangent maps each axis to a fixed number of bins, narrow near 0 and wide in the tails.
    """
    num_bins = int(_MAX_CELLS ** (1 / len(features)))
    bin_exprs = (
        F.floor(num_bins * (F.atan(F.col(name) / 2) / np.pi + 0.5)) for name in features
    )
    agg_exprs = F.array(*map(F.avg, features)).alias("mean"), F.count("*").alias("n")
    cells = sorted(df.groupBy(*bin_exprs).agg(*agg_exprs).collect())
    means = np.array([cell.mean for cell in cells]).reshape(-1, len(features))
    return means, np.array([cell.n for cell in cells], dtype=float)


def _fit_local_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ and Lloyd's algorithm on the grid; return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.square(points[:, None, :] - centroids[None, :, :]).sum(axis=2)

    seed_indices, sampling_weights = [], weights
    for _ in range(k):
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(points[seed_indices]).min(axis=1)
    centroids = points[seed_indices]
    cost = np.inf
    distances = squared_distances(centroids)
    while weights @ distances.min(axis=1) < cost * (1 - 1e-6):
        cost = weights @ distances.min(axis=1)
        membership_weights = np.eye(k)[distances.argmin(axis=1)] * weights[:, None]
        if not membership_weights.any(axis=0).all():
            return np.inf, centroids
        centroids = (
            membership_weights.T @ points / membership_weights.sum(axis=0)[:, None]
        )
        distances = squared_distances(centroids)
    return cost, centroids


def _distances(features: Sequence[str], centroids: np.ndarray) -> Column:
    def build_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(`{name}` - ({c!r}D), 2)" for name, c in zip(features, centroid)
        )

    return F.expr(f"array({', '.join(map(build_distance_sql, centroids.tolist()))})")


def _nearest_cluster(features: Sequence[str], centroids: np.ndarray) -> Column:
    distances = _distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _run_lloyd_step(
    df: DataFrame,
    features: Sequence[str],
    centroids: np.ndarray,
    previous_cluster: Column,
    k: int,
) -> tuple[np.ndarray, list[list[float]], float]:
    """Run one Lloyd iteration on all rows; return the means, seeds and fraction reassigned.

    If there are fewer than ``k`` clusters, new ones are seeded from the farthest points of
    clusters that contain more than one distinct point.
    """
    min_distance = F.array_min(_distances(features, centroids)).alias("gap")
    cluster = _nearest_cluster(features, centroids).alias("cluster")
    cluster_stats = sorted(
        df.select(*features, min_distance, cluster, previous_cluster.alias("previous"))
        .groupBy("cluster")
        .agg(
            F.array(*map(F.avg, features)).alias("mean"),
            F.count("*").alias("n"),
            F.expr("count_if(cluster <> previous) AS moved"),
            F.when(any_of(map(varies, features)), F.max("gap")).alias("reach"),
            F.array(*(F.max_by(name, "gap") for name in features)).alias("farthest"),
        )
        .collect()
    )
    candidates = sorted(
        (row.reach, row.farthest) for row in cluster_stats if row.reach is not None
    )
    seeds = [point for _, point in candidates[::-1][: k - len(cluster_stats)]]
    reassigned_ratio = sum(row.moved for row in cluster_stats) / sum(
        row.n for row in cluster_stats
    )
    return np.array([row.mean for row in cluster_stats]), seeds, reassigned_ratio
