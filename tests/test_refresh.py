import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from habitmap.plans import refresh
from habitmap.plans.model import ProfileModel, ProfileSettings
from habitmap.plans.training import train
from habitmap.queries import jobs, loading_sql
from habitmap.schemas import MEASURES
from habitmap.sources.tables import read_table
from tests import brute_force as brute
from tests.support import (
    SimulatedCrash,
    latest_output_path,
    collect_rows,
    run_sql,
    crash_on_call,
)


def test_refresh_warm_starts_from_previous_centers(spark, tables):
    rows = collect_rows(jobs.profile_refresh_job(spark, tables))
    old_pdf = brute.filter_complete_rows(brute.table(tables, "login_activity"))
    new_pdf = brute.filter_complete_rows(
        run_sql(tables, loading_sql.MERGED_HISTORY).to_pandas()
    )
    old_imputed, new_imputed = (
        brute.impute_with_medians(brute.measures(pdf)) for pdf in (old_pdf, new_pdf)
    )
    old_centers = np.array([row["old_center"] for row in rows])
    brute.assert_converged(brute.pca_scores(brute.measures(old_pdf)), old_centers)
    reconstructed = old_centers @ brute.components(old_imputed)[1] + old_imputed.mean(
        axis=0
    )
    initial_centers = (reconstructed - new_imputed.mean(axis=0)) @ brute.components(
        new_imputed
    )[1].T
    new_centers, _ = brute.lloyd(
        brute.pca_scores(brute.measures(new_pdf)), initial_centers
    )
    assert_allclose([row["center"] for row in rows], new_centers, atol=1e-6)

    assignments = []
    for prefix, pdf, centers in ("old_", old_pdf, old_centers), (
        "",
        new_pdf,
        new_centers,
    ):
        labels, distances = brute.find_nearest_centers(
            brute.pca_scores(brute.measures(pdf)), centers
        )
        assignments.append(
            pd.DataFrame({"record_id": pdf.record_id, "prediction": labels})
        )
        for row in rows:
            cluster_dists = distances[labels == row["prediction"]]
            threshold = (
                pytest.approx(1.5 * cluster_dists.mean() + cluster_dists.max())
                if len(cluster_dists) >= 10
                else None
            )
            assert (row[f"{prefix}density"], row[f"{prefix}threshold"]) == (
                len(cluster_dists),
                threshold,
            )
    unchanged_counts = np.bincount(
        pd.merge(*assignments).prediction, minlength=len(rows)
    )
    assert [row["stayed"] for row in rows] == unchanged_counts.tolist()

    model_dir = latest_output_path(spark, "refresh")
    for folder, expected in (
        ("versions/0", old_centers),
        ("versions/1", new_centers),
        (".", new_centers),
    ):
        saved_model = ProfileModel.load(spark, f"{model_dir}/{folder}/model.json")
        assert_allclose(saved_model.clusters.centers, expected, atol=1e-6)


def test_failed_refresh_keeps_previous_model_active(
    spark, small_tables, tmp_path, monkeypatch
):
    tables = [
        read_table(spark, small_tables, f"login_{name}")
        for name in ("activity", "arrivals")
    ]
    model = train(tables[0], ["record_id"], MEASURES, ProfileSettings(ks=[3]))
    refresh.publish_version(spark, model, str(tmp_path))
    monkeypatch.setattr(ProfileModel, "save", crash_on_call(ProfileModel.save))
    with pytest.raises(SimulatedCrash):
        refresh.refresh_profile(*tables, str(tmp_path))
    assert ProfileModel.load(spark, f"{tmp_path}/model.json") == model
    refresh.refresh_profile(*tables, str(tmp_path))
    active_model = ProfileModel.load(spark, f"{tmp_path}/model.json")
    assert (
        model
        != active_model
        == ProfileModel.load(spark, f"{tmp_path}/versions/1/model.json")
    )
