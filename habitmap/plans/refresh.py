"""Refresh a saved model while keeping its cluster ids stable.

A model directory holds the active model in `model.json` and every published model in `versions`.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from habitmap.errors import EmptyInputError
from habitmap.frames import create_local_dataframe
from habitmap.functions import blocks
from habitmap.operators import kmeans
from habitmap.operators.fences import cleaned_feature_vector, fit_fences
from habitmap.operators.pca import fit_components
from habitmap.operators.points import Candidate, Points
from habitmap.operators.profile import candidate_distance_stats
from habitmap.plans.history import merge_arrivals, read_history, initialize_history
from habitmap.plans.model import Clusters, ProfileModel
from habitmap.plans.training import model_path, get_scorer, select_training_rows
from habitmap.sources.tables import write_table
from habitmap.storage import glob_paths

CHANGE_SCHEMA = (
    "prediction int, old_center array<double>, center array<double>, old_density bigint, "
    "density bigint, old_threshold double, threshold double, stayed bigint"
)


def publish_version(spark: SparkSession, model: ProfileModel, model_dir: str) -> None:
    """Save a model and its profile as the next version, and only then activate it atomically."""
    version_dir = f"{model_dir}/versions/{len(glob_paths(spark, model_path(f'{model_dir}/versions/*')))}"
    write_table(model.profile(spark), f"{version_dir}/profile")
    model.save(spark, model_path(version_dir))
    model.save(spark, model_path(model_dir))


def refresh_profile(
    activity_df: DataFrame, arrivals_df: DataFrame, model_dir: str
) -> DataFrame:
    """Merge `arrivals_df` into the history, refit the active model on it, and publish the result.

    The merged history is the table `activity` under `model_dir`. Returns rows of `CHANGE_SCHEMA`,
    where `stayed` counts the records of `activity_df` assigned to that cluster by both models. If
    the refresh is interrupted or fails, the old model remains active.
    """
    spark = activity_df.sparkSession
    history_path = f"{model_dir}/activity"
    old_model = ProfileModel.load(spark, model_path(model_dir))
    if not glob_paths(spark, model_path(f"{model_dir}/versions/*")):
        publish_version(spark, old_model, model_dir)
    initialize_history(activity_df, history_path)
    merge_arrivals(arrivals_df, history_path)
    merged_df = read_history(spark, history_path)
    new_model = refit(old_model, merged_df)

    join_keys = ["record_id", "prediction"]
    same_cluster_df = (
        old_model.score(activity_df)
        .select(join_keys)
        .join(new_model.score(merged_df).select(join_keys), join_keys)
    )
    retained_counts = dict(same_cluster_df.groupBy("prediction").count().collect())
    publish_version(spark, new_model, model_dir)
    changes = [
        {"prediction": cluster_id, "stayed": retained_counts.get(cluster_id, 0)}
        | {
            f"old_{name}": value
            for name, value in _describe_cluster(old_model, cluster_id).items()
        }
        | _describe_cluster(new_model, cluster_id)
        for cluster_id in range(old_model.clusters.k)
    ]
    return create_local_dataframe(spark, changes, CHANGE_SCHEMA)


def refit(model: ProfileModel, df: DataFrame) -> ProfileModel:
    """Refit fences and PCA, then run 20 k-means iterations from the reprojected old centers."""
    settings = model.settings
    old_pca = model.components
    training_df = select_training_rows(df, model.features, settings)
    fences = fit_fences(training_df, model.features, settings.fence_factor)
    if not all(fence.n for fence in fences):
        raise EmptyInputError("there are no usable rows")
    vectors_df = training_df.select(
        "record_id", cleaned_feature_vector(fences).alias("features")
    )
    components = fit_components(vectors_df, settings.variance_share)

    feature_space_centers = (
        np.array(model.clusters.centers) @ np.array(old_pca.loadings) + old_pca.mean
    )
    candidate = Candidate("warm")
    initial_centers = {
        candidate: blocks.project(
            feature_space_centers, components.mean, components.loadings
        )
    }
    scores = Points.of(
        components.project(vectors_df), ["record_id"], "scores", settings.seed
    )
    with scores.cached() as points:
        fit, _ = kmeans.iterate(points, initial_centers)[candidate]
        silhouette = get_scorer(settings)(points, {candidate: fit})[candidate]
        stats = candidate_distance_stats(
            points, {candidate: fit.centers}, settings.squared
        )[candidate]
    stats = [
        cluster | {"threshold": settings.rule.threshold_of(cluster)}
        for cluster in stats
    ]
    clusters = Clusters([model.clusters.k], [silhouette], fit.centers.tolist(), stats)
    return ProfileModel(settings, fences, components, clusters)


def _describe_cluster(model: ProfileModel, cluster_id: int) -> dict:
    stats = next(
        (row for row in model.clusters.stats if row["center_id"] == cluster_id), {}
    )
    summary = {"density": stats.get("density", 0), "threshold": stats.get("threshold")}
    return {"center": model.clusters.centers[cluster_id]} | summary
