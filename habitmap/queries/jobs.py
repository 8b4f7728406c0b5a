"""End-to-end profiling jobs that read a source and write thresholds or scoring results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmap.frames import cached
from habitmap.operators.features import EVENT_TYPES, build_user_day_features
from habitmap.plans import explaining
from habitmap.plans.cell_jobs import profile_cells
from habitmap.plans.csv_jobs import profile_exports
from habitmap.plans.labelling import label_activity
from habitmap.plans.layouts import profile_layouts
from habitmap.plans.model import ProfileSettings
from habitmap.plans.per_account import profile_accounts
from habitmap.plans.refresh import publish_version, refresh_profile
from habitmap.plans.scoring_jobs import score_arrivals
from habitmap.plans.training import model_path, profile_table, train
from habitmap.queries import inputs
from habitmap.schemas import MEASURES
from habitmap.sources.profile_cells import initialize_store, with_published_names
from habitmap.sources.tables import read_with_inferred_schema, read_table
from habitmap.storage import unique_folder_path


def csv_profile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a cluster profile from the CSV exports using squared distances."""
    export_dir = inputs.export_folder(spark, sf_dir)
    return profile_exports(
        spark, export_dir, unique_folder_path(spark, "csv-profile")
    ).profile(spark)


def csv_any_columns_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a cluster profile for each CSV export schema using its numeric columns."""
    export_dir = inputs.export_folder(spark, sf_dir)
    return profile_layouts(spark, export_dir, unique_folder_path(spark, "csv-layouts"))


def cell_profile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a Euclidean profile of the login cells and publish it to a copy of the profile store."""
    output_dir = unique_folder_path(spark, "cell-profile")
    initialize_store(read_table(spark, sf_dir, "cluster_cells"), f"{output_dir}/store")
    model = profile_cells(
        read_table(spark, sf_dir, "login_cells"), f"{output_dir}/store", output_dir
    )
    profile = model.profile(spark).withColumnRenamed("prediction", "center_id")
    return with_published_names(profile).withColumnRenamed("cluster_id", "cluster")


def activity_labelling_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each complete historical record with its PCA scores, cluster and distance."""
    activity = read_with_inferred_schema(spark, sf_dir, "login_activity")
    return label_activity(activity, unique_folder_path(spark, "labelling"))


def reproducible_profile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the activity history with fixed initial centers so auditors can reproduce the result."""
    activity = read_table(spark, sf_dir, "login_activity")
    output_dir = unique_folder_path(spark, "reproducible-profile")
    model = profile_table(
        activity, ["record_id"], MEASURES, output_dir, ProfileSettings(start="fixed")
    )
    profile = model.profile(spark).drop("silhouettes")
    return profile.withColumn("silhouette", F.lit(model.clusters.silhouette))


def events_profile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a cluster profile from the daily sums per user in a raw event log."""
    key_cols = ["user_id", "event_date"]
    sum_cols = [f"{event_type}_sum" for event_type in EVENT_TYPES]
    user_days = build_user_day_features(
        read_with_inferred_schema(spark, sf_dir, "events")
    )
    with cached(user_days.select(*key_cols, *sum_cols)) as features:
        return profile_table(
            features, key_cols, sum_cols, unique_folder_path(spark, "events-profile")
        ).profile(spark)


def per_account_profile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a profile per account, fitting IQR fences, PCA and clusters separately for each."""
    activity = read_table(spark, sf_dir, "login_activity")
    return profile_accounts(activity, unique_folder_path(spark, "per-account"))


def train_and_score_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model on historical data, save it and use it to score incoming records."""
    output_dir = unique_folder_path(spark, "train-and-score")
    profile_table(
        read_with_inferred_schema(spark, sf_dir, "login_activity"),
        ["record_id"],
        MEASURES,
        output_dir,
    )
    arrivals = read_with_inferred_schema(spark, sf_dir, "login_arrivals")
    return score_arrivals(arrivals, model_path(output_dir), output_dir)


def profile_refresh_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain on the history merged with incoming records and report how each cluster changes."""
    activity = read_table(spark, sf_dir, "login_activity")
    models_dir = unique_folder_path(spark, "refresh")
    publish_version(spark, train(activity, ["record_id"], MEASURES), models_dir)
    return refresh_profile(
        activity, read_table(spark, sf_dir, "login_arrivals"), models_dir
    )


def cluster_descriptions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the historical clusters by the ten measures so that an analyst can label them."""
    activity = read_table(spark, sf_dir, "login_activity")
    return explaining.describe_clusters(
        activity, train(activity, ["record_id"], MEASURES)
    )


def masked_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find incoming records that score as normal only because their outliers were replaced."""
    model = train(read_table(spark, sf_dir, "login_activity"), ["record_id"], MEASURES)
    arrivals = read_table(spark, sf_dir, "login_arrivals")
    key_cols = ["delivery_id", "record_id", "account_id", "login_date"]
    masked = explaining.masked_anomalies(arrivals, "delivery_id", model)
    return masked.select(
        *key_cols, "outliers", "cleaned_dist", "dist", "threshold", "status"
    )
