import numpy as np
import pytest

from habitmap.frames import create_local_dataframe
from habitmap.operators import scoring
from habitmap.operators.centers import Centers
from habitmap.operators.profile import ThresholdRule, cluster_profile
from habitmap.queries import profiles
from tests import brute_force as brute
from tests.support import collect_rows

CENTERS = Centers.numbered([[0.5], [20.0]])


def make_assignments_df(spark, distances: dict[int, list[float]]):
    rows = [
        {"center_id": center, "dist": dist}
        for center in distances
        for dist in distances[center]
    ]
    return create_local_dataframe(spark, rows, "center_id bigint, dist double")


@pytest.fixture
def history(spark):
    return make_assignments_df(spark, {0: list(range(10)), 1: list(range(9))})


def test_dense_cluster_requires_at_least_ten_members(history):
    assert cluster_profile(history, CENTERS).collect() == [
        (0, 0, 9, 4.5, 10, [0.5], 15.75)
    ]


def test_profile_without_dense_clusters_preserves_schema(history):
    empty_df = cluster_profile(history, CENTERS, ThresholdRule(min_density=11))
    assert (
        empty_df.isEmpty()
        and empty_df.dtypes == cluster_profile(history, CENTERS).dtypes
    )


def test_anomaly_requires_distance_strictly_above_threshold(spark, history):
    new_df = make_assignments_df(spark, {0: [15.75, 15.76], 1: [0]})
    scored_df = scoring.score(new_df, scoring.cluster_thresholds(history)).select(
        "dist", "status"
    )
    assert dict(scored_df.collect()) == {
        15.75: "normal",
        15.76: "anomaly",
        0: "low_density",
    }


def test_approx_quantiles_and_account_counts_are_within_error_bounds(spark, tables):
    vectors = brute.filter_valid_vectors(brute.table(tables, "day_vectors"))
    ids, centers = brute.read_given_centers(tables, "main")
    labels, distances = brute.find_nearest_centers(brute.to_matrix(vectors), centers)
    rows = collect_rows(
        profiles.approx_distance_quantiles(spark, tables).orderBy("center_id")
    )
    dense_labels = np.flatnonzero(np.bincount(labels) >= 10)
    assert [row["center_id"] for row in rows] == [ids[label] for label in dense_labels]
    for row, label in zip(rows, dense_labels):
        cluster_dists = distances[labels == label]
        assert row["density"] == len(cluster_dists)
        assert row["threshold"] == pytest.approx(
            1.5 * cluster_dists.mean() + cluster_dists.max()
        )
        account_count = vectors.account_id[labels == label].nunique()
        assert row["accounts"] == pytest.approx(account_count, rel=0.05, abs=1)
        for name, q in profiles.DISTANCE_QUANTILES.items():
            brute.assert_within_rank_error(row[name], cluster_dists, q, error=0.002)
