import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from habitmap import errors
from habitmap.frames import create_local_dataframe
from habitmap.functions import lloyd
from habitmap.operators import kmeans
from habitmap.plans import training
from habitmap.plans.cell_jobs import CELL_SETTINGS, export_wide, profile_cells
from habitmap.plans.csv_jobs import profile_exports
from habitmap.plans.labelling import label_activity
from habitmap.plans.model import ProfileModel, ProfileSettings
from habitmap.plans.per_account import profile_accounts
from habitmap.plans.scoring_jobs import score_arrivals
from habitmap.queries import inputs, jobs, loading_sql
from habitmap.queries.shared_sql import EXPORT_LINES, MEASURE_LIST, latest_cells
from habitmap.schemas import MEASURES
from habitmap.sources.profile_cells import PUBLISHED_VALUES, read_published
from habitmap.sources.tables import read_csv, read_table
from tests import brute_force as brute
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    assert_scored_deliveries,
    latest_output_path,
    collect_rows,
    run_sql,
    crash_on_call,
)

FAST_SETTINGS = ProfileSettings(ks=[2, 3])


def assert_best_converged_profile(
    rows, points, model: ProfileModel, k_values, squared=True
) -> None:
    centers = model.clusters.centers
    brute.assert_converged(points, centers)
    brute.assert_profile(rows, points, centers, squared)
    exact_score = brute.silhouettes(
        points, brute.find_nearest_centers(points, centers)[0], squared
    ).mean()
    for row in rows:
        assert len(row["silhouettes"]) == len(k_values)
        assert row["k"] == len(centers) == k_values[np.argmax(row["silhouettes"])]
        assert max(row["silhouettes"]) == pytest.approx(
            exact_score, abs=1e-9 if squared else 0.01
        )


def test_csv_exports_are_profiled(spark, tables):
    sql = f"WITH {EXPORT_LINES} SELECT {MEASURE_LIST}, fits FROM data_lines"
    lines = run_sql(tables, sql).to_pandas()
    points = brute.pca_scores(
        brute.measures(brute.filter_complete_rows(lines[lines.fits]))
    )
    profile = jobs.csv_profile_job(spark, tables)
    output_dir = latest_output_path(spark, "csv-profile")
    model = ProfileModel.load(spark, f"{output_dir}/model.json")
    assert_best_converged_profile(collect_rows(profile), points, model, range(2, 10))

    assert_same_rows(read_csv(spark, f"{output_dir}/profile", profile.schema), profile)
    saved_scores = read_csv(spark, f"{output_dir}/scores").toPandas()
    assert list(saved_scores.columns) == [f"PC{i + 1}" for i in range(points.shape[1])]
    assert_allclose(
        np.sort(saved_scores.to_numpy(), axis=0), np.sort(points, axis=0), atol=1e-8
    )
    assert spark.read.parquet(f"{output_dir}/quarantine").count() == len(lines) - len(
        points
    )


def test_csv_job_rerun_overwrites_outputs(spark, awkward_tables, tmp_path):
    source_dir = inputs.export_folder(spark, awkward_tables)
    output_dir = str(tmp_path)
    with pytest.raises(errors.BadInputError, match="lines are unusable"):
        profile_exports(spark, source_dir, output_dir, FAST_SETTINGS, strict=True)
    assert not (tmp_path / "profile").exists()

    first_model = profile_exports(spark, source_dir, output_dir, FAST_SETTINGS)
    second_model = profile_exports(
        spark, source_dir, output_dir, replace(FAST_SETTINGS, min_density=10_000)
    )
    assert read_csv(spark, f"{output_dir}/scores").count() == first_model.components.n
    for empty_df in second_model.profile(spark), read_csv(
        spark, f"{output_dir}/profile"
    ):
        assert (
            empty_df.columns == first_model.profile(spark).columns
            and empty_df.isEmpty()
        )


def test_login_cells_are_profiled_and_published(spark, tables):
    sql = (
        f"FROM ({latest_cells('login_cells')}) WHERE live AND qualifier LIKE 'login:%'"
    )
    cells = run_sql(tables, sql).to_pandas()
    feature_cells = cells[cells.qualifier.isin(cells.dropna(subset="value").qualifier)]
    points = brute.pca_scores(
        feature_cells.pivot(
            index="row_key", columns="qualifier", values="value"
        ).to_numpy()
    )
    profile = jobs.cell_profile_job(spark, tables)
    output_dir = latest_output_path(spark, "cell-profile")
    model = ProfileModel.load(spark, f"{output_dir}/model.json")
    rows = collect_rows(
        profile.withColumnsRenamed(PUBLISHED_VALUES | {"cluster": "prediction"})
    )
    assert profile.columns == [
        "cluster",
        *list(PUBLISHED_VALUES)[1:],
        "k",
        "silhouettes",
    ]
    assert model.features == sorted(set(feature_cells.qualifier))
    assert_best_converged_profile(rows, points, model, range(2, 6), squared=False)

    expected = profile.withColumnRenamed("cluster", "cluster_id")
    assert_same_rows(
        read_csv(spark, f"{output_dir}/profile", expected.schema), expected
    )
    published_df = read_published(spark.read.parquet(f"{output_dir}/store"))
    current_df = published_df.where(
        F.col("row_key").isin([str(i) for i in range(len(rows))])
    )
    assert_same_rows(
        current_df.select(*PUBLISHED_VALUES), expected.select(*PUBLISHED_VALUES)
    )
    assert (
        spark.read.parquet(f"{output_dir}/quarantine").count()
        == cells.value.isna().sum()
    )


def test_strict_cell_jobs_raise_on_invalid_or_missing_cells(
    spark, awkward_tables, tmp_path
):
    cells = read_table(spark, awkward_tables, "login_cells")
    store_path = str(tmp_path / "store")
    with pytest.raises(errors.BadInputError):
        export_wide(cells, str(tmp_path), strict=True)
    quarantined = {
        bytes(row.cell_value)
        for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    }
    assert {b"5.0", b"", b"\x00\x00\x00\x80"} <= quarantined
    with pytest.raises(errors.BadInputError):
        profile_cells(cells, store_path, str(tmp_path), strict=True)
    valid_cells = cells.where(
        F.col("cell_value").cast("string").rlike(r"\A[0-9]{1,3}\z")
    )
    with pytest.raises(errors.MissingValuesError, match="login:badge.swipes"):
        profile_cells(
            valid_cells, store_path, str(tmp_path), CELL_SETTINGS, strict=True
        )
    assert not (tmp_path / "wide").exists() and not Path(store_path).exists()


def test_every_complete_record_is_labelled(spark, tables):
    activity = brute.table(tables, "login_activity")
    complete_rows = brute.filter_complete_rows(activity).sort_values("record_id")
    points = brute.pca_scores(brute.measures(complete_rows))
    actual = jobs.activity_labelling_job(spark, tables).orderBy("record_id").toPandas()
    centers = brute.to_matrix(actual.groupby("prediction").first(), "center")
    labels, distances = brute.find_nearest_centers(points, centers)
    key_columns = ["record_id", "account_id", "login_date"]
    assert actual[key_columns].equals(complete_rows[key_columns].reset_index(drop=True))
    assert_allclose(brute.to_matrix(actual, "scores"), points, atol=1e-8)
    assert_allclose(actual.dist, distances, atol=1e-7)
    assert list(actual.prediction) == list(labels)
    assert list(actual.dense) == list(np.bincount(labels)[labels] >= 10)

    output_dir = latest_output_path(spark, "labelling")
    model = ProfileModel.load(spark, f"{output_dir}/model.json")
    assert_best_converged_profile(
        collect_rows(spark.read.parquet(f"{output_dir}/profile")),
        points,
        model,
        range(2, 10),
    )
    report = json.loads(Path(output_dir, "report.json").read_text())
    num_dropped = len(activity) - len(complete_rows)
    assert report["rows"] == {
        "read": len(activity),
        "quarantined": num_dropped,
        "labelled": len(complete_rows),
    }
    assert len(report["fences"]) == len(report["variance_shares"]) == 10
    assert list(report["silhouette_by_k"]) == list("23456789")


def test_restarted_labelling_reuses_completed_stages(
    spark, awkward_tables, tmp_path, monkeypatch
):
    activity = read_table(spark, awkward_tables, "login_activity")
    output_dir = str(tmp_path / "stopped")
    expected = label_activity(activity, str(tmp_path / "whole"), FAST_SETTINGS)
    monkeypatch.setattr(training, "_cluster", crash_on_call(training._cluster))
    with pytest.raises(SimulatedCrash):
        label_activity(activity, output_dir, FAST_SETTINGS)

    monkeypatch.setattr(training, "fit_fences", crash_on_call(training.fit_fences))
    monkeypatch.setattr(
        training, "fit_components", crash_on_call(training.fit_components)
    )
    assert_same_rows(label_activity(activity, output_dir, FAST_SETTINGS), expected)
    with pytest.raises(SimulatedCrash):
        label_activity(
            activity.withColumn("lockouts", F.lit(1)), output_dir, FAST_SETTINGS
        )


@pytest.mark.parametrize(
    ("spoil", "error"),
    [
        (lambda df: df.drop("lockouts"), errors.SchemaError),
        (lambda df: df.withColumn("login_date", F.lit("today")), errors.SchemaError),
        (lambda df: df.where("false"), errors.EmptyInputError),
        (
            lambda df: df.withColumns(dict.fromkeys(MEASURES, F.lit(0.1))),
            errors.NoVarianceError,
        ),
        (lambda df: df.where("record_id < 4"), errors.NoClusteringError),
    ],
)
def test_labelling_raises_expected_error_on_invalid_input(
    spark, tmp_path, spoil, error
):
    df = spark.range(30).select(
        F.col("id").alias("record_id"),
        F.lit(1).alias("account_id"),
        F.lit("2025-01-01").cast("date").alias("login_date"),
        *[F.col("id").alias(name) for name in MEASURES],
    )
    with pytest.raises(error):
        label_activity(spoil(df), str(tmp_path), ProfileSettings(ks=[4, 5]))


@pytest.mark.parametrize("folder", ["small_tables", "awkward_tables"])
def test_reproducible_profile_matches_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    points = brute.pca_scores(
        brute.measures(
            brute.filter_complete_rows(brute.table(tables, "login_activity"))
        )
    )
    fits = []
    for k in range(2, 10):
        initial_centers = np.zeros((k, points.shape[1]))
        initial_centers[:, 0] = points[:, 0].min() + (np.arange(k) + 0.5) / k * np.ptp(
            points[:, 0]
        )
        centers, _ = brute.lloyd(points, initial_centers)
        fits.append(
            (
                brute.silhouettes(
                    points, brute.find_nearest_centers(points, centers)[0]
                ).mean(),
                centers,
            )
        )
    silhouette, centers = max(fits, key=lambda fit: fit[0])
    rows = collect_rows(jobs.reproducible_profile_job(spark, tables))
    brute.assert_profile(rows, points, centers)
    assert (rows[0]["k"], rows[0]["silhouette"]) == (
        len(centers),
        pytest.approx(silhouette),
    )
    model = ProfileModel.load(
        spark, f"{latest_output_path(spark, 'reproducible-profile')}/model.json"
    )
    assert model.settings == ProfileSettings(start="fixed")


def test_user_days_are_profiled(spark, tables):
    sums = (
        run_sql(tables, loading_sql.USER_DAY_FEATURES).to_pandas().filter(like="_sum")
    )
    rows = collect_rows(jobs.events_profile_job(spark, tables))
    model = ProfileModel.load(
        spark, f"{latest_output_path(spark, 'events-profile')}/model.json"
    )
    assert_best_converged_profile(
        rows, brute.pca_scores(sums.to_numpy()), model, range(2, 10)
    )


def test_profile_is_independent_of_row_order_and_partitioning(spark, sample_tables):
    activity = read_table(spark, sample_tables, "login_activity")
    input_dfs = activity, activity.repartition(7).sortWithinPartitions(F.rand(3))
    assert_same_rows(
        *(
            training.train(df, ["record_id"], MEASURES).profile(spark)
            for df in input_dfs
        )
    )


def test_arbitrary_table_is_profiled_under_each_missing_value_policy(spark):
    rng = np.random.default_rng(1)
    rows = [
        {
            "cohort": i,
            "note": "x",
            "a.b": i % 2 * 9 + rng.random(),
            "features": i % 3,
        }
        for i in range(60)
    ]
    rows[0]["a.b"] = None
    df = create_local_dataframe(
        spark, rows, "cohort int, note string, `a.b` double, features int"
    )
    drop_model = training.train(df, ["cohort"], settings=FAST_SETTINGS)
    impute_model = training.train(
        df, ["cohort"], settings=replace(FAST_SETTINGS, missing="median")
    )
    assert drop_model.features == ["a.b", "features"]
    assert (drop_model.components.n, impute_model.components.n) == (59, 60)
    statuses = [model.score(df).first().status for model in (drop_model, impute_model)]
    assert statuses == ["incomplete", "normal"]
    with pytest.raises(errors.MissingValuesError):
        training.train(df, ["cohort"], settings=replace(FAST_SETTINGS, missing="error"))


def test_wide_table_is_profiled_and_scored(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(300, 60)) + 0.5 * (np.arange(300) % 3)[:, None]
    feature_names = [f"feature {i}" for i in range(60)]
    df = spark.createDataFrame(
        pd.DataFrame(values, columns=feature_names).reset_index()
    ).coalesce(1)
    model = training.train(df, ["index"], settings=FAST_SETTINGS)
    points = brute.pca_scores(values)
    assert_best_converged_profile(
        collect_rows(model.profile(spark)), points, model, FAST_SETTINGS.ks
    )
    distances = [row.dist for row in model.score(df).select("dist").collect()]
    assert_allclose(
        distances, brute.find_nearest_centers(points, model.clusters.centers)[1]
    )


@pytest.mark.parametrize("fields", [{"ks": [1, 2]}, {"ks": []}, {"distance": "cosine"}])
def test_invalid_settings_are_rejected(fields):
    with pytest.raises(ValueError):
        ProfileSettings(**fields)


def assert_account_profiles(spark, profiles, tables: str, output_dir: str) -> None:
    activity = brute.table(tables, "login_activity").dropna(subset="account_id")
    rows = collect_rows(profiles)
    models = {
        row["account_id"]: row
        for row in collect_rows(spark.read.parquet(f"{output_dir}/models"))
    }
    skip_reasons = dict(spark.read.parquet(f"{output_dir}/unprofiled").collect())
    assert set(skip_reasons) == set(activity.account_id) - {
        row["account_id"] for row in rows
    }
    for account_id, records in brute.filter_complete_rows(activity).groupby(
        "account_id"
    ):
        values = brute.measures(records)
        medians = [fence["med"] for fence in models[account_id]["fences"]]
        assert medians == pytest.approx(np.median(values, 0))
        if len(np.unique(values, axis=0)) < 3:
            assert account_id in skip_reasons
            continue
        points, centers = brute.pca_scores(values), [
            c["center"] for c in models[account_id]["clusters"]
        ]
        account_rows = [row for row in rows if row["account_id"] == account_id]
        brute.assert_converged(points, centers)
        brute.assert_profile(account_rows, points, centers)
        exact_score = brute.silhouettes(
            points, brute.find_nearest_centers(points, centers)[0]
        ).mean()
        assert all(
            (r["k"], r["silhouette"]) == (len(centers), pytest.approx(exact_score))
            for r in account_rows
        )
        silhouette_by_k = dict(models[account_id]["silhouettes"])
        assert list(silhouette_by_k) == list(
            range(2, min(10, len(np.unique(points.round(9), axis=0))))
        )
        assert len(centers) == max(silhouette_by_k, key=silhouette_by_k.get)


def test_profiles_are_fitted_per_account(spark, tables):
    profiles = jobs.per_account_profile_job(spark, tables)
    assert_account_profiles(
        spark, profiles, tables, latest_output_path(spark, "per-account")
    )


@pytest.mark.parametrize("task_rows", [100, 0])
def test_accounts_exceeding_task_row_limit_are_profiled(
    spark, awkward_tables, tmp_path, task_rows
):
    activity = read_table(spark, awkward_tables, "login_activity")
    profiles = profile_accounts(activity, str(tmp_path), task_rows=task_rows)
    assert_account_profiles(spark, profiles, awkward_tables, str(tmp_path))
    skip_reasons = dict(spark.read.parquet(f"{tmp_path}/unprofiled").collect())
    assert (skip_reasons[20], skip_reasons[21]) == ("no variance", "no complete rows")
    assert (
        spark.read.parquet(f"{tmp_path}/fences").where("account_id = 1").count() == 10
    )
    assert (
        not spark.read.parquet(f"{tmp_path}/components")
        .where("account_id = 1")
        .isEmpty()
    )


def test_distributed_and_single_task_account_profiles_match(
    spark, sample_tables, tmp_path
):
    activity = read_table(spark, sample_tables, "login_activity")
    single_task_profiles = profile_accounts(activity, f"{tmp_path}/default").toArrow()
    for task_rows in 100, 0:
        distributed_profiles = profile_accounts(
            activity, f"{tmp_path}/{task_rows}", task_rows=task_rows
        )
        assert_same_rows(distributed_profiles, single_task_profiles)


def test_unconverged_account_is_reported_as_unprofiled(
    spark, awkward_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(lloyd, "MAX_ITERATIONS", 2)
    monkeypatch.setattr(kmeans.settle, "__defaults__", (-1,))
    profile_accounts(
        read_table(spark, awkward_tables, "login_activity"),
        str(tmp_path),
        FAST_SETTINGS,
    )
    skip_reasons = dict(spark.read.parquet(f"{tmp_path}/unprofiled").collect())
    assert skip_reasons[1] == "k-means did not settle"
    assert spark.read.parquet(f"{tmp_path}/profiles").where("account_id = 1").isEmpty()


def test_duplicate_rows_without_keys_are_sampled_independently(spark, monkeypatch):
    values = np.random.default_rng(2).normal(size=(9000, 2))
    values[::3] = [0.5, -0.25]
    captured_fits = {}
    original_estimate = training.estimated_silhouettes

    def spy_estimate(points, fits):
        captured_fits.update(fits)
        return original_estimate(points, fits)

    monkeypatch.setattr(training, "estimated_silhouettes", spy_estimate)
    df = spark.createDataFrame(pd.DataFrame(values, columns=["a", "b"]))
    model = training.train(df, [], settings=CELL_SETTINGS)
    points = brute.pca_scores(values)
    for fit, estimated_score in zip(
        captured_fits.values(), model.clusters.silhouettes, strict=True
    ):
        exact_scores = brute.silhouettes(
            points, brute.find_nearest_centers(points, fit.centers)[0], squared=False
        )
        assert estimated_score == pytest.approx(exact_scores.mean(), abs=0.01)


def test_deleted_qualifiers_are_excluded_from_features(spark, small_tables, tmp_path):
    cells = read_table(spark, small_tables, "login_cells")
    deleted_cells = spark.range(4000).selectExpr(
        "binary('old row')",
        "binary(concat('login:gone', id DIV 2))",
        "if(id % 2 = 0, binary('7'), NULL)",
        "timestamp_seconds(id)",
    )
    baseline_model, model_with_tombstones = (
        profile_cells(
            df, f"{tmp_path}/store", str(tmp_path), replace(CELL_SETTINGS, ks=[2])
        )
        for df in (cells, cells.union(deleted_cells))
    )
    assert model_with_tombstones.features == baseline_model.features
    assert_same_rows(
        model_with_tombstones.profile(spark), baseline_model.profile(spark)
    )


def test_arrivals_are_scored_with_saved_model(spark, tables):
    scored = jobs.train_and_score_job(spark, tables)
    model_path = f"{latest_output_path(spark, 'train-and-score')}/model.json"
    assert_scored_deliveries(
        scored, tables, ProfileModel.load(spark, model_path).clusters.centers
    )
    with pytest.raises(errors.SchemaError, match="idle_minutes is missing"):
        score_arrivals(
            read_table(spark, tables, "login_arrivals").drop("idle_minutes"),
            model_path,
            "unused",
        )
