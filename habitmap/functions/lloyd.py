"""NumPy routines for k-means (Lloyd's algorithm) on a block of points.

`cluster_totals` computes each task's partial aggregates for a pass over the full dataset. The
fitting functions run within a single task on bounded inputs: a sample, a summary or a small group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np

from habitmap.functions.blocks import (
    argmin_and_min,
    find_nearest_centers,
    silhouettes,
    squared_distances,
)

MAX_ITERATIONS = 300
# Approximate maximum number of distances in the arrays shared by a batch of fits.
MAX_BATCH_DISTANCES = 2**16


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and the `cluster_totals` of the points assigned to them."""

    centers: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(
        cls, points: np.ndarray, centers: np.ndarray, weights: np.ndarray | None = None
    ) -> Clustering:
        return cls(centers, cluster_totals(points, centers, weights))

    @property
    def members(self) -> np.ndarray:
        return self.totals[:, 0]

    @property
    def densities(self) -> list[int]:
        return [round(count) for count in self.members]

    @property
    def costs(self) -> np.ndarray:
        """Sum of squared distances to the centre, per cluster."""
        return self.totals[:, 1]

    @property
    def cost(self) -> float:
        return float(self.costs.sum())

    @cached_property
    def means(self) -> np.ndarray:
        """Cluster means, used as the next iteration's centres. Empty clusters keep their centre."""
        cluster_sizes = self.members[:, None]
        return np.divide(
            self.totals[:, 2:],
            cluster_sizes,
            out=self.centers.copy(),
            where=cluster_sizes > 0,
        )

    @cached_property
    def squared_shifts(self) -> np.ndarray:
        return np.square(self.means - self.centers).sum(axis=1)

    @property
    def spreads(self) -> np.ndarray:
        """Within-cluster variance (mean squared distance to the mean); infinite if empty."""
        mean_costs = np.full(len(self.centers), np.inf)
        np.divide(self.costs, self.members, out=mean_costs, where=self.members > 0)
        return (mean_costs - self.squared_shifts).clip(min=0)

    def is_settled(self, tolerance: float) -> bool:
        """Check convergence: no empty clusters and a relative cost reduction within `tolerance`."""
        return (
            self.members.all()
            and self.members @ self.squared_shifts <= tolerance * self.cost
        )

    def moved_on(self, spares: np.ndarray) -> np.ndarray:
        """Return updated centres, reseeding each empty cluster at the farthest point in `spares`."""
        centers = self.means
        is_initialized = self.members > 0
        for empty_index in np.flatnonzero(~is_initialized):
            centers[empty_index] = spares[
                find_nearest_centers(spares, centers[is_initialized])[1].argmax()
            ]
            is_initialized[empty_index] = True
        return centers


def cluster_totals(
    points: np.ndarray, centers: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Aggregate points into one row per centre: member count, cost, then coordinate sums."""
    labels, distances = find_nearest_centers(points, centers)
    totals = np.empty((len(centers), 2 + points.shape[1]))
    totals[:, 0] = np.bincount(labels, weights, len(centers))
    for index, values in enumerate([distances, *points.T], start=1):
        weighted = values if weights is None else values * weights
        totals[:, index] = np.bincount(labels, weighted, len(centers))
    return totals


def mean_squared_cluster_distances(
    points: np.ndarray, clustering: Clustering
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's label and its mean squared intra-cluster and inter-cluster distances.

    The inter-cluster matrix has one row per cluster and is infinite for the point's own cluster.
    The mean squared distance to a cluster's members equals the squared distance to their mean plus
    their variance, so pairwise distances are not needed.
    """
    labels, _ = find_nearest_centers(points, clustering.centers)
    cluster_dist = (
        squared_distances(points, clustering.means) + clustering.spreads[:, None]
    )
    assigned_indices = labels, np.arange(len(points))
    cluster_sizes = clustering.members[labels]
    intra_dist = (
        cluster_dist[assigned_indices]
        * cluster_sizes
        / np.maximum(cluster_sizes - 1, 1)
    )
    cluster_dist[assigned_indices] = np.inf
    return labels, intra_dist, cluster_dist


def squared_silhouette_sum(points: np.ndarray, clustering: Clustering) -> np.ndarray:
    """Sum the squared-Euclidean silhouette coefficients for a subset of a clustering's points."""
    labels, intra_dist, inter_dist = mean_squared_cluster_distances(points, clustering)
    return silhouettes(
        intra_dist, inter_dist.min(axis=0), clustering.members[labels] == 1
    ).sum()


def sort_lexicographically(vectors: np.ndarray) -> np.ndarray:
    return vectors[np.lexsort(vectors.T[::-1])]


def distinct(
    points: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct points in lexicographic order, with their counts or summed weights."""
    order = np.lexsort(points.T[::-1])
    sorted_points = points[order]
    weights = np.ones(len(points)) if weights is None else weights[order]
    group_starts = np.flatnonzero(
        np.append(True, (sorted_points[1:] != sorted_points[:-1]).any(axis=1))
    )
    return np.asfortranarray(sorted_points[group_starts]), np.add.reduceat(
        weights, group_starts
    )


def argmin_with_tolerance(costs: np.ndarray) -> int:
    """Return the index of the first minimum cost, treating rounding differences as ties."""
    return int((costs <= costs.min() * (1 + 1e-9)).argmax())


def init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select k distinct initial centres by greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    center_indices = []
    sampling_weights = weights
    min_distances = np.full(len(points), np.inf)
    for _ in range(k):
        cum_weights = sampling_weights.cumsum()
        candidates = cum_weights.searchsorted(
            rng.random(3 if center_indices else 1) * cum_weights[-1], side="right"
        )
        candidate_distances = np.minimum(
            min_distances, squared_distances(points, points[candidates])
        )
        best_index = argmin_with_tolerance(candidate_distances @ weights)
        center_indices.append(candidates[best_index])
        min_distances = candidate_distances[best_index]
        sampling_weights = min_distances * weights
    return points[center_indices]


def refine_initial_centers(
    points: np.ndarray,
    weights: np.ndarray,
    initializations: Sequence[np.ndarray],
    tolerance: float,
) -> Iterator[tuple[np.ndarray, float]]:
    """Run Lloyd iterations on each initialization and yield its refined centres and cost.

    Iteration ends when the relative cost reduction is at most `tolerance`. Stopping early is safe
    because the results only initialize a fit that checks its own convergence.
    With a few hundred points, runtime depends on the number of array operations, not their size,
    so initializations are batched into shared arrays with axes (initialization, centre, point).
    """
    batch_size = max(
        MAX_BATCH_DISTANCES
        // (len(points) * max(map(len, initializations), default=1)),
        1,
    )
    for batch in batched(initializations, batch_size):
        k_values = np.array([len(start) for start in batch])
        center_mask = np.arange(k_values.max()) < k_values[:, None]
        centers, costs = np.full(
            (*center_mask.shape, points.shape[1]), np.inf
        ), np.empty(len(batch))
        centers[center_mask] = np.concatenate(batch)
        active_fits = np.arange(len(batch))
        for _ in range(MAX_ITERATIONS):
            means, costs[active_fits], cost_reductions = _batched_lloyd_step(
                points, weights, centers[active_fits]
            )
            not_converged = cost_reductions > tolerance * costs[active_fits]
            active_fits = active_fits[not_converged]
            centers[active_fits] = means[not_converged]
            if not len(active_fits):
                break
        yield from (
            (padded_centers[:k], cost)
            for padded_centers, k, cost in zip(centers, k_values, costs)
        )


def _batched_lloyd_step(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one Lloyd step per set of centres, returning means, current costs and cost reductions."""
    num_sets, max_k, num_features = centers.shape
    flat_centers = centers.swapaxes(0, 1).reshape(-1, num_features)
    labels, min_distances = argmin_and_min(
        squared_distances(points, flat_centers).reshape(max_k, -1)
    )
    flat_labels = (
        labels.reshape(num_sets, -1) * num_sets + np.arange(num_sets)[:, None]
    ).ravel()
    cluster_sizes, *sums = (
        np.bincount(flat_labels, np.tile(weights * values, num_sets), len(flat_centers))
        for values in (1, *points.T)
    )
    non_empty = cluster_sizes[:, None] > 0
    means = np.divide(
        np.transpose(sums),
        cluster_sizes[:, None],
        out=flat_centers.copy(),
        where=non_empty,
    )
    squared_shifts = np.square(
        np.subtract(
            means, flat_centers, out=np.zeros_like(flat_centers), where=non_empty
        )
    ).sum(axis=1)
    costs = min_distances.reshape(num_sets, -1) @ weights
    cost_reductions = (cluster_sizes * squared_shifts).reshape(max_k, -1).sum(0)
    return (
        means.reshape(max_k, num_sets, num_features).swapaxes(0, 1),
        costs,
        cost_reductions,
    )


def run_lloyd_iterations(
    points: np.ndarray,
    weights: np.ndarray | None,
    start: np.ndarray,
    max_iterations: int,
) -> Clustering:
    """Run up to `max_iterations` Lloyd iterations and assign the points to the final centres."""
    clustering = Clustering.of(points, start, weights)
    for _ in range(max_iterations):
        if not clustering.squared_shifts.any():
            break
        clustering = Clustering.of(points, clustering.means, weights)
    return clustering
