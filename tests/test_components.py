import numpy as np
import pytest
from numpy.testing import assert_allclose

from habitmap.errors import EmptyInputError, NoVarianceError
from habitmap.frames import create_local_dataframe
from habitmap.operators.moments import vector_moments
from habitmap.operators.pca import components_needed, fit_components, normalize_signs
from habitmap.operators.sparse_pca import sparse_components
from habitmap.queries import components
from habitmap.queries.shared_sql import latest_cells
from tests import brute_force as brute
from tests.support import assert_components, collect_rows, run_sql, make_vector_df


def test_pca_of_cleaned_measures_matches_brute_force(spark, tables):
    points = brute.impute_with_medians(
        brute.measures(
            brute.filter_complete_rows(brute.table(tables, "login_activity"))
        )
    )
    rows = collect_rows(components.pca_components(spark, tables))
    variances, loadings = brute.components(points)
    assert_allclose([row["variance"] for row in rows], variances, atol=1e-8)
    assert_allclose(
        [row["cumulative"] for row in rows], variances.cumsum() / variances.sum()
    )
    assert_components([row for row in rows if row["kept"]], points)
    assert [row["loadings"] for row in rows[len(loadings) :]] == [None] * (
        10 - len(loadings)
    )


def test_exported_scores_preserve_keys(spark, tables):
    complete_rows = brute.filter_complete_rows(
        brute.table(tables, "login_activity")
    ).sort_values("record_id")
    rows = collect_rows(
        components.pca_scores_export(spark, tables).orderBy("record_id")
    )
    keys = [(row["record_id"], row["login_date"]) for row in rows]
    assert keys == list(zip(complete_rows.record_id, complete_rows.login_date))
    assert_allclose(
        [row["scores"] for row in rows],
        brute.pca_scores(brute.measures(complete_rows)),
        atol=1e-8,
    )


def test_feed_is_projected_onto_history_components(spark, tables):
    history = brute.history(tables)
    feed = brute.filter_valid_vectors(
        brute.table(tables, "vector_feed")
    ).drop_duplicates("vector_id")
    centered = brute.to_matrix(feed.sort_values("vector_id")) - history.mean(axis=0)
    _, loadings = brute.components(history)
    rows = collect_rows(
        components.pca_feed_projection(spark, tables).orderBy("vector_id")
    )
    assert [row["vector_id"] for row in rows] == sorted(feed.vector_id)
    assert_allclose([row["scores"] for row in rows], centered @ loadings.T, atol=1e-7)
    residuals = np.square(centered - centered @ loadings.T @ loadings).sum(axis=1)
    assert_allclose([row["residual"] for row in rows], residuals, atol=1e-7)


def test_pca_is_fitted_per_department(spark, tables):
    rows = collect_rows(components.pca_by_department(spark, tables))
    departments = brute.vectors_by_department(tables)
    assert {row["department"] for row in rows} == set(departments)
    for name, points in departments.items():
        assert_components([row for row in rows if row["department"] == name], points)


def test_pca_of_wide_vectors_matches_brute_force(spark, tables):
    vectors = brute.filter_valid_vectors(
        brute.table(tables, "embeddings"), "embedding", 64
    )
    rows = collect_rows(components.pca_wide_vectors(spark, tables))
    assert_components(rows, brute.to_matrix(vectors, "embedding"))


def assert_leading_components(loadings, dense: np.ndarray, num_components: int) -> None:
    axes = loadings.pivot(
        index="component", columns=loadings.columns[1], values="loading"
    ).to_numpy()
    component_stats = loadings.groupby("component").first()
    assert list(component_stats.index) == list(range(1, num_components + 1))
    assert_allclose(axes @ axes.T, np.eye(num_components), atol=1e-9)
    assert all(max(axis, key=abs) > 0 for axis in axes)
    assert_allclose(
        component_stats.variance, (dense @ axes.T).var(axis=0, ddof=1), rtol=1e-7
    )
    assert_allclose(
        component_stats.variance, brute.components(dense)[0][:num_components], rtol=0.01
    )
    assert_allclose(
        component_stats.ratio,
        component_stats.variance / dense.var(axis=0, ddof=1).sum(),
    )


def test_sparse_pca_of_application_cells_matches_dense_pca(spark, tables):
    sql = f"FROM ({latest_cells('login_cells')}) WHERE value NOT NULL AND qualifier LIKE 'app:%'"
    cells = run_sql(tables, sql).to_pandas()
    dense = (
        cells.pivot(index="row_key", columns="qualifier", values="value")
        .fillna(0)
        .to_numpy()
    )
    assert_leading_components(
        components.pca_sparse_cells(spark, tables).toPandas(), dense, 10
    )


def compute_sparse_loadings(spark, dense: np.ndarray):
    cells = [
        {"point": point, "feature": f"{feature:04}", "value": dense[point, feature]}
        for point, feature in np.argwhere(dense)
    ]
    entries = create_local_dataframe(
        spark, cells, "point bigint, feature string, value double"
    )
    return sparse_components(entries, 10).toPandas()


def make_sparse_counts(points: int, features: int) -> np.ndarray:
    dense = np.random.default_rng(3).poisson(0.05, (points, features)).astype(float)
    dense[:, 0] += 1
    return dense


def test_sparse_pca_handles_flat_spectrum(spark):
    dense = make_sparse_counts(800, 400)
    assert_leading_components(compute_sparse_loadings(spark, dense), dense, 10)


def test_sparse_pca_stays_accurate_with_counter_wraparound_outliers(spark):
    dense = make_sparse_counts(500, 60)
    dense[7, 3], dense[9, 11] = 4294967295, 900000
    assert_leading_components(compute_sparse_loadings(spark, dense), dense, 10)


def test_sparse_pca_omits_zero_variance_components(spark):
    dense = np.tile(make_sparse_counts(4, 200) * np.arange(1, 201), (30, 1))
    dense = dense[:, dense.any(axis=0)]
    assert_leading_components(compute_sparse_loadings(spark, dense), dense, 3)
    assert compute_sparse_loadings(spark, np.tile(dense[0], (5, 1))).empty


@pytest.mark.parametrize(
    ("ratios", "kept"),
    [
        ([0.7, 0.2, 0.1], 1),
        ([0.65, 0.35], 1),
        ([0.35, 0.30, 0.35], 3),
        ([0.5, 0.3, 0.2], 2),
        ([1], 1),
    ],
)
def test_components_are_retained_until_explained_variance_threshold(ratios, kept):
    assert components_needed(ratios) == kept


def test_normalize_signs_makes_first_largest_loading_positive():
    axes = np.array([[-0.5, 0.5], [0.1, -0.9]])
    assert normalize_signs(axes).tolist() == [[0.5, -0.5], [-0.1, 0.9]]


def test_moments_are_numerically_stable_for_large_values(spark):
    points = np.random.default_rng(1).normal(size=(500, 3)) + 1e9
    moments = vector_moments(make_vector_df(spark, points).repartition(70))
    assert moments.n == 500
    assert_allclose(moments.scatter / 499, np.cov(points.T), atol=1e-6)


def test_wide_projections_match_matrix_product(spark):
    points = np.random.default_rng(1).normal(size=(200, 40))
    vectors = make_vector_df(spark, points)
    actual = collect_rows(fit_components(vectors).project(vectors).orderBy("id"))
    expected = (points - points.mean(axis=0)) @ brute.components(points)[1].T
    assert_allclose([row["scores"] for row in actual], expected, atol=1e-8)


@pytest.mark.parametrize(
    ("points", "error"),
    [
        ([], EmptyInputError),
        ([[1, 2]], NoVarianceError),
        ([[0.1, 0.7]] * 30, NoVarianceError),
    ],
)
def test_pca_requires_two_distinct_vectors(spark, points, error):
    with pytest.raises(error):
        fit_components(make_vector_df(spark, points))
