import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from habitmap import limits
from habitmap.errors import NoClusteringError, SizeLimitError, TooFewPointsError
from habitmap.frames import create_local_dataframe
from habitmap.operators import kmeans
from habitmap.operators.centers import Centers, assign, with_nearest
from habitmap.operators.departments import with_department
from habitmap.operators.euclidean_silhouette import (
    estimated_silhouettes,
    compute_exact_silhouettes,
)
from habitmap.operators.neighbours import nearest_neighbours
from habitmap.operators.points import Candidate, Points
from habitmap.operators.silhouette import best_scored, compare_center_sets
from habitmap.plans import k_sweep
from habitmap.plans.stages import StageCache
from habitmap.queries import clustering, components, inputs, jobs
from habitmap.session import unless_set
from habitmap.sources.tables import read_table
from tests import brute_force as brute
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_rows,
    crash_on_call,
    make_vector_df,
)


def make_blobs(sizes, spread=1.0, num_features=3) -> np.ndarray:
    rng = np.random.default_rng(5)
    return np.vstack(
        [
            rng.normal(10 * i, spread, (size, num_features))
            for i, size in enumerate(sizes)
        ]
    )


def assert_clusters(
    rows: list[dict], ids: list[int], points: np.ndarray, centers
) -> None:
    rows = sorted(rows, key=lambda row: row["center_id"])
    labels, distances = brute.find_nearest_centers(points, centers)
    assert [row["center_id"] for row in rows] == ids
    assert_allclose([row["center"] for row in rows], centers, atol=1e-8)
    assert [row["density"] for row in rows] == list(
        np.bincount(labels, minlength=len(ids))
    )
    assert_allclose(
        [row["cost"] for row in rows],
        np.bincount(labels, distances, len(ids)),
        atol=1e-6,
    )


def test_kmeans_converges_from_given_centers(spark, tables):
    points, (ids, initial_centers) = brute.history(tables), brute.read_given_centers(
        tables, "k8"
    )
    centers, iterations = brute.lloyd(points, initial_centers, min_shift=1e-4)
    rows = collect_rows(clustering.kmeans_from_centers(spark, tables))
    assert_clusters(rows, ids, points, centers)
    assert {row["rounds"] for row in rows} == {iterations}


@pytest.mark.parametrize("min_shift", [0, 0.02, 100])
def test_refine_centers_stops_at_tolerance_or_max_iterations(spark, min_shift):
    points = np.random.default_rng(2).random((2000, 2))
    initial_centers = points[:6] / 20
    centers, iterations = brute.lloyd(points, initial_centers, min_shift)
    refined_df = kmeans.refine_centers(
        make_vector_df(spark, points), Centers.numbered(initial_centers), 20, min_shift
    )
    assert_clusters(collect_rows(refined_df), list(range(6)), points, centers)
    assert refined_df.first().rounds == iterations


@pytest.mark.parametrize("task_rows", [None, 150, 0])
def test_departments_are_clustered_independently_regardless_of_size(
    spark, tables, task_rows
):
    if task_rows is None:
        clusters_df = clustering.kmeans_per_department(spark, tables)
    else:
        accounts = read_table(spark, tables, "accounts")
        initial_centers = inputs.given_centers(spark, tables, "k6")
        vectors = with_department(inputs.day_vectors(spark, tables), accounts)
        clusters_df = kmeans.refine_per_group(
            vectors, "department", initial_centers, task_rows=task_rows
        )
    rows = collect_rows(clusters_df)
    departments = brute.vectors_by_department(tables)
    ids, initial_centers = brute.read_given_centers(tables, "k6")
    assert len(rows) == len(departments) * len(ids)
    for name, points in departments.items():
        department_rows = [row for row in rows if row["department"] == name]
        assert_clusters(
            department_rows, ids, points, brute.lloyd(points, initial_centers)[0]
        )


def test_all_restarts_converge_and_lowest_cost_is_best(spark, tables):
    points = brute.history(tables)
    rows = collect_rows(clustering.kmeans_restarts(spark, tables))
    assert [row["seed"] for row in rows] == list(range(1, 11))
    for row in rows:
        assert len(row["centers"]) == 6 and row["centers"] == sorted(row["centers"])
        assert row["densities"] == list(
            np.bincount(brute.find_nearest_centers(points, row["centers"])[0])
        )
        assert row["cost"] == pytest.approx(brute.cost(points, row["centers"]))
        brute.assert_converged(points, row["centers"])
    min_cost = min(row["cost"] for row in rows)
    best_seeds = [row["seed"] for row in rows if row["cost"] <= min_cost * (1 + 1e-9)]
    assert [row["seed"] for row in rows if row["is_best"]] == best_seeds[:1]


def test_restarts_are_independent_of_row_order_and_partitioning(spark):
    vectors = make_vector_df(spark, np.random.default_rng(4).random((12_000, 4)))
    shuffled = vectors.repartition(13).sortWithinPartitions(F.rand(1))
    assert_same_rows(
        *(kmeans.fit_with_restarts(df, ["id"], 6, [1, 2]) for df in (vectors, shuffled))
    )


def test_fit_is_unchanged_after_cache_eviction(spark, monkeypatch):
    vectors = make_vector_df(spark, make_blobs([3000, 2000, 1000], spread=6))
    original_assess = kmeans.assess
    expected = kmeans.fit_with_restarts(vectors, ["id"], 4, [1])

    def unpersist_and_assess(points, centers):
        points.frame.unpersist(blocking=True)
        return original_assess(points, centers)

    monkeypatch.setattr(kmeans, "assess", unpersist_and_assess)
    assert_same_rows(kmeans.fit_with_restarts(vectors, ["id"], 4, [1]), expected)


def test_restarts_require_at_least_k_distinct_vectors(spark):
    # The three rare points are so close to the mean that sampling is likely to miss them.
    vectors = make_vector_df(
        spark, [[-9.0], [9.0]] * 30_000 + [[0.0], [0.001], [0.002]]
    )
    fit = kmeans.fit_with_restarts(vectors, ["id"], 5, [1]).first()
    assert fit.densities == [30_000, 1, 1, 1, 30_000] and fit.cost == 0
    with pytest.raises(TooFewPointsError):
        kmeans.fit_with_restarts(vectors, ["id"], 6, [1])


def test_empty_cluster_is_reinitialized(spark):
    points = make_blobs([50, 50, 50])
    init = kmeans.Initialization(
        np.array([points[0], points[50], [1e6] * 3]), spares=points[[1, 51, 101]]
    )
    fits = kmeans.fit_until_converged(
        Points.of(make_vector_df(spark, points)), {Candidate("far"): init}
    )
    assert fits[Candidate("far")].densities == [50, 50, 50]


def test_sampled_fit_cost_is_close_to_full_fit_cost(spark, tables):
    points, (ids, initial_centers) = brute.history(tables), brute.read_given_centers(
        tables, "k6"
    )
    rows = collect_rows(clustering.kmeans_sampled_fit(spark, tables))
    assert_clusters(rows, ids, points, [row["center"] for row in rows])
    assert {row["n"] for row in rows} == {len(points)}
    full_cost = brute.cost(points, brute.lloyd(points, initial_centers)[0])
    assert sum(row["cost"] for row in rows) <= 1.05 * full_cost


def test_small_sample_finds_rare_distant_cluster(spark):
    points = np.vstack([make_blobs([15_000, 15_000]), make_blobs([6]) + 400])
    initial_centers = np.array([[0.0] * 3, [9.0] * 3, [300.0] * 3])
    clusters_df = kmeans.refine_on_sample(
        make_vector_df(spark, points), ["id"], Centers.numbered(initial_centers), 500
    )
    full_cost = brute.cost(points, brute.lloyd(points, initial_centers)[0])
    assert sum(row["cost"] for row in collect_rows(clusters_df)) <= 1.05 * full_cost


def test_sweep_computes_exact_scores_for_every_k(spark, awkward_tables):
    points = brute.history(awkward_tables)
    rows = collect_rows(clustering.k_sweep_resumable(spark, awkward_tables))
    assert [(row["k"], len(row["centers"])) for row in rows] == [
        (k, k) for k in range(2, 10)
    ]
    for row in rows:
        labels, distances = brute.find_nearest_centers(points, row["centers"])
        assert row["centers"] == sorted(row["centers"])
        assert row["cost"] == pytest.approx(distances.sum())
        assert row["silhouette"] == pytest.approx(
            brute.silhouettes(points, labels).mean()
        )
        brute.assert_converged(points, row["centers"])
    assert [row for row in rows if row["is_best"]] == [
        max(rows, key=lambda row: row["silhouette"])
    ]


def test_resumed_sweep_fits_only_unfinished_k_values(spark, tmp_path, monkeypatch):
    vectors = make_vector_df(spark, make_blobs([60, 50, 40]))
    output_dir = str(tmp_path / "stopped")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StageCache, "save", crash_on_call(StageCache.save, 4))
        k_sweep.sweep_k(vectors, ["id"], output_dir)

    fitted_k_values = []
    original_find_starts = kmeans.find_starts

    def find_starts_spy(points, samples, candidates, *args, **kwargs):
        fitted_k_values.append([candidate.k for candidate in candidates])
        return original_find_starts(points, samples, candidates, *args, **kwargs)

    monkeypatch.setattr(kmeans, "find_starts", find_starts_spy)
    resumed_df = k_sweep.sweep_k(vectors, ["id"], output_dir)
    assert fitted_k_values == [[5, 6, 7, 8, 9]]
    assert_same_rows(
        resumed_df, k_sweep.sweep_k(vectors, ["id"], str(tmp_path / "whole"))
    )
    published_centers = [
        row.center for row in sorted(spark.read.parquet(f"{output_dir}/best").collect())
    ]
    assert published_centers == resumed_df.filter("is_best AND k = 3").first().centers

    k_sweep.sweep_k(vectors.filter("id > 0"), ["id"], output_dir)
    assert fitted_k_values[-1] == list(range(2, 10))


def test_sweep_keeps_k_below_distinct_vector_count(spark, tmp_path):
    vectors = make_vector_df(spark, [[0.0], [1.0], [5.0], [9.0]] * 20)
    assert [
        row.k for row in k_sweep.sweep_k(vectors, ["id"], str(tmp_path / "4")).collect()
    ] == [2, 3]
    with pytest.raises(NoClusteringError):
        k_sweep.sweep_k(vectors.filter("id < 2"), ["id"], str(tmp_path / "2"))


@pytest.mark.parametrize(
    ("scores", "best"),
    [({4: 0.7, 2: 0.5, 3: 0.7}, 3), ({2: -0.1, 3: 0.0, 4: None}, None), ({}, None)],
)
def test_best_score_must_be_positive_and_ties_prefer_smaller_k(scores, best):
    assert best_scored(scores) == best


def test_point_silhouettes_match_pairwise_reference(spark, awkward_tables):
    vectors = brute.filter_valid_vectors(
        brute.table(awkward_tables, "day_vectors")
    ).sort_values("vector_id")
    points = brute.to_matrix(vectors)
    labels, _ = brute.find_nearest_centers(
        points, brute.read_given_centers(awkward_tables, "main")[1]
    )
    rows = collect_rows(
        clustering.point_silhouettes(spark, awkward_tables).orderBy("vector_id")
    )
    assert_allclose(
        [row["silhouette"] for row in rows],
        brute.silhouettes(points, labels),
        atol=1e-9,
    )


def test_mean_silhouette_matches_spark_ml(spark):
    vectors = make_vector_df(spark, make_blobs([80, 60, 1], spread=4))
    centers = Centers.numbered([[0] * 3, [10] * 3, [25] * 3])
    assigned_df = assign(vectors, centers).withColumn(
        "features", array_to_vector("features")
    )
    expected = ClusteringEvaluator(predictionCol="center_id").evaluate(assigned_df)
    actual = compare_center_sets(Points.of(vectors), {"three": centers}).first()
    assert actual.silhouette == pytest.approx(expected)


def test_euclidean_silhouette_estimates_are_within_tolerance(spark, tables):
    points = brute.history(tables)
    rows = collect_rows(clustering.silhouette_euclidean_estimate(spark, tables))
    metadata = [(row["center_set"], row["k"], row["n"]) for row in rows]
    assert metadata == [(f"k{k}", k, len(points)) for k in range(2, 6)]
    for row in rows:
        labels, _ = brute.find_nearest_centers(
            points, brute.read_given_centers(tables, row["center_set"])[1]
        )
        exact = brute.silhouettes(points, labels, squared=False).mean()
        assert row["silhouette"] == pytest.approx(exact, abs=0.01)
    assert [row for row in rows if row["is_best"]] == [
        max(rows, key=lambda row: row["silhouette"])
    ]


def test_silhouette_estimate_accounts_for_unsampled_outliers(spark):
    points = np.vstack([make_blobs([14_000, 900, 3], spread=2), [[-1e5] * 3]])
    centers = Centers.numbered([[0] * 3, [10] * 3, [20] * 3])
    keyed_points = Points.of(make_vector_df(spark, points), ["id"])
    actual = compare_center_sets(
        keyed_points, {"three": centers}, estimated_silhouettes
    ).first()
    exact = brute.silhouettes(
        points, brute.find_nearest_centers(points, centers.points)[0], squared=False
    )
    assert actual.silhouette == pytest.approx(exact.mean(), abs=0.01)


@pytest.mark.parametrize(
    "block_rows, wave_steps", [(7, 16), (7, 2), (10, 2), (1000, 16)]
)
def test_exact_silhouettes_are_independent_of_tiling(spark, block_rows, wave_steps):
    points = np.vstack([make_blobs([40, 25, 1], spread=5), [[0.1, 77.7, 3.3]] * 8])
    labels = np.repeat([0, 1, 2, 3, 4], [40, 25, 1, 4, 4])
    rows = [
        {"point": i, "label": label, "features": list(points[i])}
        for i, label in enumerate(labels)
    ]
    labeled_df = create_local_dataframe(
        spark, rows, "point bigint, label int, features array<double>"
    )
    actual = collect_rows(
        compute_exact_silhouettes(labeled_df, block_rows, wave_steps).orderBy("label")
    )
    exact = brute.silhouettes(points, labels, squared=False)
    expected = [exact[labels == label].mean() for label in range(5)]
    assert_allclose([row["silhouette"] for row in actual], expected, atol=1e-9)
    assert_allclose([row["overall"] for row in actual], exact.mean())
    single_cluster_df = compute_exact_silhouettes(
        labeled_df.filter("label = 1"), block_rows
    )
    assert single_cluster_df.collect() == [(1, 25, None, None)]


@pytest.mark.parametrize("count", [1, 3, 200])
def test_assigns_nearest_center_regardless_of_center_count(spark, count):
    points = make_blobs([300], spread=5)
    centers = Centers(range(10, 10 + count), points[:count])
    vectors = make_vector_df(spark, [*points, [1.0], [None, 1.0, 2.0]])
    rows = collect_rows(with_nearest(vectors, centers, runner_up=True).orderBy("id"))
    labels, distances = brute.find_nearest_centers(points, centers.points)
    assert [row["center_id"] for row in rows] == [*(labels + 10), None, None]
    assert_allclose([row["dist"] for row in rows[:-2]], distances)
    assert (rows[0]["second_id"] is None) == (count == 1)


def test_empty_centers_produce_no_assignments(spark):
    vectors = make_vector_df(spark, make_blobs([3]))
    empty_centers = Centers((), np.empty((0, 3)))
    assert (
        with_nearest(vectors, empty_centers).select("center_id", "dist").collect()
        == [(None, None)] * 3
    )
    assert assign(vectors, empty_centers).isEmpty()


@pytest.mark.parametrize(
    "limit, job",
    [
        (limits.CENTERS, inputs.given_centers),
        (limits.DENSE_FEATURES, jobs.reproducible_profile_job),
        (limits.SPARSE_FEATURES, components.pca_sparse_cells),
    ],
)
def test_rejects_input_exceeding_configured_size_limit(spark, small_tables, limit, job):
    raises_limit_error = pytest.raises(SizeLimitError, match=limit.setting)
    with unless_set(spark, {limit.setting: "5"}), raises_limit_error:
        job(spark, small_tables)


@pytest.mark.parametrize("slack", [1, 1.5])
def test_finds_neighbours_across_cells_and_among_duplicates(spark, slack):
    points = np.vstack([make_blobs([900, 600], spread=4), [[3.0, 3.0, 3.0]] * 700])
    queries = np.vstack([points[::40] + 0.3, [[500.0, 0.0, 0.0]]])
    input_dfs = make_vector_df(spark, queries), make_vector_df(spark, points)
    rows = (
        nearest_neighbours(*input_dfs, 5, slack, cell_rows=4)
        .orderBy("id", "position")
        .collect()
    )
    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    actual = np.reshape([row.dist for row in rows], (len(queries), 5))
    assert_allclose(
        actual.ravel(), [distances[row.id, row.neighbour_id] for row in rows]
    )
    assert len({(row.id, row.neighbour_id) for row in rows}) == len(rows)
    assert (actual <= slack * np.sort(distances)[:, :5] + 1e-9).all()


def test_returns_all_neighbours_when_history_has_fewer_than_k_rows(spark):
    input_dfs = make_vector_df(spark, [[0.0]]), make_vector_df(spark, [[2.0], [-1.0]])
    assert sorted(nearest_neighbours(*input_dfs, 5).collect()) == [
        (0, 0, 2, 2),
        (0, 1, 1, 1),
    ]
