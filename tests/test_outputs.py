"""Tests for the contents and locations of the side outputs that jobs write."""

import json
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from habitmap.errors import SharedFolderError
from habitmap.plans import exports
from habitmap.plans.scoring_jobs import score_with_published_profile
from habitmap.plans.vector_profiles import quarantine_sparse_clusters, write_profile
from habitmap.queries import inputs
from habitmap.sources.tables import read_table
from habitmap.storage import materialize, get_shared_folder
from tests import brute_force as brute
from tests.support import assert_same_rows


@pytest.fixture
def activity(spark, small_tables):
    return read_table(spark, small_tables, "login_activity")


@pytest.mark.parametrize(
    "export", [exports.export_cleaned, exports.export_scores, exports.export_cells]
)
def test_rerun_overwrites_export_and_preserves_unrelated_files(
    activity, tmp_path, export
):
    (tmp_path / "notes.txt").write_text("not the job's own")
    first_result = export(activity, str(tmp_path)).toArrow()
    assert_same_rows(export(activity, str(tmp_path)), first_result)
    assert (tmp_path / "notes.txt").exists()


def test_cleaning_reports_zero_iqr_measures(activity, tmp_path):
    cleaned = exports.export_cleaned(activity, str(tmp_path))
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "zero_iqr": ["lockouts"]
    }
    assert {row.lockouts for row in cleaned.collect()} == {0.0, None}


def test_cells_are_exported_as_binary(activity, tmp_path):
    assert {
        dtype for _, dtype in exports.export_cells(activity, str(tmp_path)).dtypes
    } == {"binary"}


def test_profile_parquet_and_csv_outputs_match(spark, awkward_tables, tmp_path):
    vectors = read_table(spark, awkward_tables, "day_vectors")
    csv_profile = write_profile(
        vectors, inputs.given_centers(spark, awkward_tables), str(tmp_path)
    )
    assert csv_profile.collect() == spark.read.parquet(f"{tmp_path}/profile").collect()


def test_sparse_cluster_members_are_quarantined_for_review(
    spark, awkward_tables, tmp_path
):
    valid_vectors = brute.filter_valid_vectors(
        brute.table(awkward_tables, "day_vectors")
    )
    labels, _ = brute.find_nearest_centers(
        brute.to_matrix(valid_vectors),
        brute.read_given_centers(awkward_tables, "main")[1],
    )
    expected_ids = valid_vectors.vector_id[np.bincount(labels)[labels] < 10]
    vectors = read_table(spark, awkward_tables, "day_vectors")
    quarantine_sparse_clusters(
        vectors, inputs.given_centers(spark, awkward_tables), str(tmp_path)
    )
    review_rows = spark.read.parquet(f"{tmp_path}/review").collect()
    assert review_rows and sorted(row.vector_id for row in review_rows) == sorted(
        expected_ids
    )


def test_invalid_published_rows_are_reported(spark, awkward_tables, tmp_path):
    feed = read_table(spark, awkward_tables, "vector_feed")
    score_with_published_profile(
        feed, read_table(spark, awkward_tables, "cluster_cells"), 12, str(tmp_path)
    )
    expected = dict.fromkeys(["1", "12", "17"], "no readable threshold")
    expected |= dict.fromkeys(["11", "13", "14", "15"], "no centre of 12 numbers")
    assert dict(spark.read.parquet(f"{tmp_path}/unusable").collect()) == expected


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SharedFolderError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
