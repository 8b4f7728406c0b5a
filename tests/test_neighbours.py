import numpy as np
import pytest

from habitmap.functions import rings
from habitmap.functions.blocks import squared_distances
from habitmap.operators import neighbours


def brute_force_neighbours(ids, points, queries, radii, k: int) -> list[tuple]:
    return [
        (query_idx, ids[point_idx], distances[point_idx])
        for query_idx, distances in enumerate(
            np.sqrt(squared_distances(points, queries))
        )
        for point_idx in np.lexsort((ids, distances))[:k]
        if distances[point_idx] <= radii[query_idx]
    ]


@pytest.mark.parametrize("size", [3, 3000])
@pytest.mark.parametrize("shift, stray", [(0, 0), (1e9, 0), (0, 1e12), (0, 1e200)])
def test_ring_search_handles_ties_duplicates_and_extreme_values(size, shift, stray):
    rng = np.random.default_rng(3)
    points, queries = (
        rng.normal(0, 2, (n, 4)).round() * 0.1 + shift for n in (size, 600)
    )
    points[size // 2 :] = points[-1]
    points[0, 0] += stray
    queries[:2, 0] += stray, -stray
    search_args = (
        rng.permutation(size),
        points,
        queries,
        np.resize([np.inf, np.inf, 0.2, 0], 600),
        5,
    )
    with np.errstate(over="ignore", invalid="ignore"):
        assert list(
            zip(*rings.find_nearest_within_radius(*search_args))
        ) == brute_force_neighbours(*search_args)


def test_ring_search_prunes_most_candidates_for_distant_queries(monkeypatch):
    candidate_counts = []
    original_add = rings._TopKNeighbours.add

    def spy_add(top_k, query_indices, *args):
        candidate_counts.append(len(query_indices))
        original_add(top_k, query_indices, *args)

    monkeypatch.setattr(rings._TopKNeighbours, "add", spy_add)
    rng = np.random.default_rng(4)
    points = rng.normal(0, 1, (8000, 12))
    queries = rng.normal(0, 4, (100, 12))
    search_args = np.arange(8000), points, queries, np.full(100, np.inf), 5
    assert list(
        zip(*rings.find_nearest_within_radius(*search_args))
    ) == brute_force_neighbours(*search_args)
    assert sum(candidate_counts) < 0.01 * len(points) * len(queries)


def test_cell_count_for_distant_queries_is_bounded_on_large_history(spark, monkeypatch):
    cells, original_boxes = [], neighbours._boxes

    def spy_boxes(*args):
        boxes = original_boxes(*args)
        cells.extend(boxes[0])
        return boxes

    monkeypatch.setattr(neighbours, "_boxes", spy_boxes)
    rng = np.random.default_rng(5)
    points = rng.normal(0, 1, (5000, 12))
    queries = rng.normal(0, 4, (20, 12))
    input_dfs = (
        spark.createDataFrame(
            enumerate(vectors.tolist()), "id bigint, features array<double>"
        )
        for vectors in (queries, points)
    )
    actual = neighbours.nearest_neighbours(*input_dfs, 5, cell_rows=2).orderBy(
        "id", "position"
    )
    expected = brute_force_neighbours(
        np.arange(5000), points, queries, np.full(20, np.inf), 5
    )
    assert actual.drop("position").collect() == expected
    assert len(cells) <= 1024
