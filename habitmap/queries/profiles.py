"""Queries that build, publish and compare day vector profiles for the current cluster centers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmap.operators import comparison, profile
from habitmap.operators.centers import assign
from habitmap.plans.profile_state import ProfileState
from habitmap.plans.vector_profiles import quarantine_sparse_clusters, write_profile
from habitmap.queries import inputs
from habitmap.sources.profile_cells import (
    PUBLISHED_VALUES,
    initialize_store,
    publish,
    read_published,
)
from habitmap.sources.tables import read_table, write_table
from habitmap.storage import unique_folder_path

DISTANCE_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
RANK_ERROR = 0.002


def cluster_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the historical cluster profile as a table and as CSV, then read the CSV back."""
    centers = inputs.given_centers(spark, sf_dir)
    output_path = unique_folder_path(spark, "profile")
    return write_profile(read_table(spark, sf_dir, "day_vectors"), centers, output_path)


def dense_cluster_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the members of dense clusters and quarantine those of sparse clusters for review."""
    centers = inputs.given_centers(spark, sf_dir)
    output_path = unique_folder_path(spark, "rare-days")
    return quarantine_sparse_clusters(
        read_table(spark, sf_dir, "day_vectors"), centers, output_path
    )


def profile_cells_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the published profile as typed rows, flagging those with missing or malformed values."""
    return read_published(read_table(spark, sf_dir, "cluster_cells")).drop("written_at")


def profile_cells_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the historical Euclidean profile into a copy of the store and return the copy's rows."""
    centers = inputs.given_centers(spark, sf_dir)
    store_path = unique_folder_path(spark, "profile-store")
    initialize_store(read_table(spark, sf_dir, "cluster_cells"), store_path)
    history = assign(read_table(spark, sf_dir, "day_vectors"), centers, squared=False)
    cells, version = publish(profile.cluster_profile(history, centers), store_path)
    is_rewritten = (F.unix_micros("written_at") == version).alias("rewritten")
    return read_published(cells).select("row_key", is_rewritten, *PUBLISHED_VALUES)


def profile_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally merge the feed into the stored historical profile and return the result."""
    state = ProfileState(spark, unique_folder_path(spark, "profile-state"))
    state.start(
        read_table(spark, sf_dir, "day_vectors"), inputs.given_centers(spark, sf_dir)
    )
    state.merge(read_table(spark, sf_dir, "vector_feed"))
    return state.profile()


def account_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and write the frequency and anomaly threshold for each account and cluster."""
    history = assign(
        read_table(spark, sf_dir, "day_vectors"), inputs.given_centers(spark, sf_dir)
    )
    return write_table(
        profile.account_profiles(history), unique_folder_path(spark, "account-profiles")
    )


def approx_distance_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each cluster's threshold with the approximate quantiles of its member distances."""
    history = assign(
        read_table(spark, sf_dir, "day_vectors"), inputs.given_centers(spark, sf_dir)
    )
    return profile.distance_quantiles(history, DISTANCE_QUANTILES, RANK_ERROR)


def cluster_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the overlap between the current clusters and the candidate clusters for k=8."""
    old_centers = inputs.given_centers(spark, sf_dir)
    new_centers = inputs.given_centers(spark, sf_dir, "k8")
    return comparison.compute_cluster_overlap(
        read_table(spark, sf_dir, "day_vectors"), old_centers, new_centers
    )


def cluster_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the weekly drift in each cluster's share and mean between the history and the feed."""
    centers = inputs.given_centers(spark, sf_dir)
    history = assign(read_table(spark, sf_dir, "day_vectors"), centers)
    feed = assign(read_table(spark, sf_dir, "vector_feed"), centers).dropDuplicates(
        ["vector_id"]
    )
    return comparison.compute_weekly_drift(feed, history, centers)


def account_habit_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the shift in each account's cluster distribution between the history and the feed."""
    centers = inputs.given_centers(spark, sf_dir)
    history = assign(read_table(spark, sf_dir, "day_vectors"), centers)
    feed = assign(read_table(spark, sf_dir, "vector_feed"), centers).dropDuplicates(
        ["vector_id"]
    )
    return comparison.compute_habit_shifts(
        feed, history, profile.DEFAULT_RULE.min_density
    )
