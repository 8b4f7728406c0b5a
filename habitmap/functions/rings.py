"""Nearest-neighbour search within a block, with pruning to skip most distance computations.

Points are scanned in concentric rings around their mean, outermost first. A query is pruned once
the remaining rings lie outside its search radius. Within each ring, a matrix product approximates
the distances, and exact distances are computed only for candidates that cannot be ruled out.
"""

import numpy as np

# Batch sizes for points and queries, chosen so that the distance estimates fit in the CPU cache.
_RING_ROWS, _QUERY_ROWS = 256, 256
# Rounding error in an estimated distance is far below this fraction of the vector norms involved.
_MARGIN = 1e-5


def find_nearest_within_radius(
    ids: np.ndarray, points: np.ndarray, queries: np.ndarray, radii: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the `k` nearest points within each query's radius as (query indices, ids, distances).

    Ties go to the lower id. Candidates are not pruned if their distance estimate overflows.
    """
    center = points.mean(axis=0)
    centered_points = points - center
    centered_queries = queries - center
    point_norms, query_norms = (
        np.sqrt(np.einsum("ij,ij->i", x, x))
        for x in (centered_points, centered_queries)
    )
    augmented_queries = np.column_stack(
        [centered_queries, np.ones_like(query_norms), query_norms**2]
    )
    order = _limit_duplicates(points, np.lexsort((ids, -point_norms)), k)
    top_k = _TopKNeighbours(radii, k)
    active_queries = np.arange(len(queries))

    for ring in _split_into_chunks(order, _RING_ROWS):
        outer_radius = point_norms[ring].max()
        margins = _MARGIN * (query_norms + outer_radius)
        bounds = top_k.radii + margins
        active_queries = active_queries[
            ~(query_norms[active_queries] - outer_radius > bounds[active_queries])
        ]
        if not len(active_queries):
            break
        augmented_points = np.column_stack(
            [-2 * centered_points[ring], point_norms[ring] ** 2, np.ones(len(ring))]
        )
        candidates = []
        for query_indices in _split_into_chunks(active_queries, _QUERY_ROWS):
            approx_sq_dist = (
                augmented_points @ augmented_queries.take(query_indices, axis=0).T
            )
            in_range = ~(approx_sq_dist.min(axis=0) > bounds[query_indices] ** 2)
            query_indices = query_indices[in_range]
            approx_sq_dist = approx_sq_dist[:, in_range]
            kth = min(k, len(ring)) - 1
            kth_bound = (
                np.partition(approx_sq_dist, kth, axis=0)[kth]
                + margins[query_indices] ** 2
            )
            point_indices, query_positions = np.nonzero(
                ~(approx_sq_dist > np.minimum(bounds[query_indices] ** 2, kth_bound))
            )
            candidates.append((query_indices[query_positions], ring[point_indices]))
        query_indices, point_indices = map(np.concatenate, zip(*candidates))
        # Sum the dimensions in the same order as `squared_distances`, so that both agree on ties.
        top_k.add(
            query_indices,
            ids[point_indices],
            np.sqrt(sum(np.square(points[point_indices] - queries[query_indices]).T)),
        )

    has_neighbour = ~np.isnan(top_k.distances)
    return (
        has_neighbour.nonzero()[0],
        top_k.ids[has_neighbour],
        top_k.distances[has_neighbour],
    )


class _TopKNeighbours:
    """Track each query's k nearest neighbours so far and the search radius for better candidates."""

    def __init__(self, radii: np.ndarray, k: int):
        self.radii, self.count = radii.copy(), k
        self.ids = np.zeros((len(radii), k), np.int64)
        self.distances = np.full((len(radii), k), np.nan)

    def add(
        self, query_indices: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        in_range = distances <= self.radii[query_indices]
        updated_queries = np.unique(query_indices[in_range])
        query_indices = np.append(
            updated_queries.repeat(self.count), query_indices[in_range]
        )
        ids = np.append(self.ids[updated_queries], ids[in_range])
        distances = np.append(self.distances[updated_queries], distances[in_range])
        order = np.lexsort((ids, distances, query_indices))
        top_k_indices = order[
            query_indices[order].searchsorted(updated_queries)[:, None]
            + np.arange(self.count)
        ]
        self.ids[updated_queries], self.distances[updated_queries] = (
            ids[top_k_indices],
            distances[top_k_indices],
        )
        self.radii[updated_queries] = np.fmin(
            self.radii[updated_queries], self.distances[updated_queries, -1]
        )


def _limit_duplicates(
    points: np.ndarray, order: np.ndarray, max_copies: int
) -> np.ndarray:
    """Filter `order` to the first `max_copies` indices in each run of identical points."""
    sorted_points = points.take(order, axis=0)
    positions = np.arange(len(order))
    is_run_start = np.append(
        True, (sorted_points[1:] != sorted_points[:-1]).any(axis=1)
    )
    return order[
        positions - np.maximum.accumulate(positions * is_run_start) < max_copies
    ]


def _split_into_chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]
