"""Test that queries with no SQL equivalent return a result or raise a specific error on empty input."""

import pytest

from habitmap import errors
from habitmap.queries.catalogue import QUERIES

EXPECTED_ERRORS = {
    "csv_profile_job": errors.EmptyInputError,
    "cell_profile_job": errors.EmptyInputError,
    "events_profile_job": errors.EmptyInputError,
    "train_and_score_job": errors.EmptyInputError,
    "profile_refresh_job": errors.EmptyInputError,
    "pca_components": errors.EmptyInputError,
    "pca_scores_export": errors.EmptyInputError,
    "pca_feed_projection": errors.EmptyInputError,
    "pca_wide_vectors": errors.EmptyInputError,
    "kmeans_restarts": errors.TooFewPointsError,
    "k_sweep_resumable": errors.NoClusteringError,
}
EXPECTED_ROW_COUNTS = {
    "csv_any_columns_job": 0,
    "per_account_profile_job": 0,
    "pca_by_department": 0,
    "pca_sparse_cells": 0,
    "kmeans_from_centers": 8,
    "kmeans_per_department": 0,
    "kmeans_sampled_fit": 6,
    "silhouette_euclidean_estimate": 4,
    "approx_distance_quantiles": 0,
    "stream_approx_quartiles": 0,
}


@pytest.mark.parametrize("name", EXPECTED_ERRORS)
def test_fit_on_empty_input_raises_expected_error(spark, empty_tables, name):
    with pytest.raises(EXPECTED_ERRORS[name]):
        QUERIES[name](spark, empty_tables)


@pytest.mark.parametrize("name", EXPECTED_ROW_COUNTS)
def test_report_on_empty_input_returns_only_center_rows(spark, empty_tables, name):
    assert (
        len(QUERIES[name](spark, empty_tables).collect()) == EXPECTED_ROW_COUNTS[name]
    )


@pytest.mark.parametrize("name", ["stream_score_job", "stream_retrain_on_drift"])
def test_empty_feed_produces_no_scored_rows(
    spark, awkward_tables, empty_tables, tmp_path, name
):
    for folder, table in (awkward_tables, "login_activity"), (
        empty_tables,
        "login_arrivals",
    ):
        (tmp_path / f"{table}.parquet").symlink_to(f"{folder}/{table}.parquet")
    assert QUERIES[name](spark, str(tmp_path)).isEmpty()
