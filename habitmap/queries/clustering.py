"""Queries for cluster assignment, k-means fitting and clustering evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmap.operators import kmeans
from habitmap.operators.centers import collect_center_sets, with_nearest
from habitmap.operators.departments import with_department
from habitmap.operators.euclidean_silhouette import (
    estimated_silhouettes,
    compute_exact_silhouettes,
)
from habitmap.operators.points import Points
from habitmap.operators.silhouette import compare_center_sets, with_point_silhouettes
from habitmap.plans.k_sweep import publish_best_centers, sweep_k
from habitmap.queries import inputs
from habitmap.schemas import DAY_SLOTS
from habitmap.sources.tables import read_table
from habitmap.storage import unique_folder_path


def nearest_center_assign(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the nearest and second-nearest center for each day vector."""
    vectors = read_table(spark, sf_dir, "day_vectors")
    return with_nearest(
        vectors, inputs.given_centers(spark, sf_dir), runner_up=True
    ).select(
        "vector_id",
        "center_id",
        F.col("dist").alias("squared_dist"),
        F.sqrt("dist").alias("dist"),
        "second_id",
        F.sqrt("second_dist").alias("second_dist"),
    )


def kmeans_from_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means on the full history, initialized with the eight predefined centers."""
    initial_centers = inputs.given_centers(spark, sf_dir, "k8")
    return kmeans.refine_centers(inputs.day_vectors(spark, sf_dir), initial_centers)


def kmeans_restarts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means (k=6) with ten random initializations and save the lowest-cost centers."""
    fits = kmeans.fit_with_restarts(
        inputs.day_vectors(spark, sf_dir), ["vector_id"], 6, range(1, 11)
    )
    publish_best_centers(fits, unique_folder_path(spark, "best-restart"))
    return fits


def kmeans_per_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means per department, initialized with the six predefined centers."""
    accounts = read_table(spark, sf_dir, "accounts")
    vectors = with_department(inputs.day_vectors(spark, sf_dir), accounts)
    return kmeans.refine_per_group(
        vectors, "department", inputs.given_centers(spark, sf_dir, "k6")
    )


def kmeans_sampled_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine the six predefined centers on a sample and evaluate the cost on the full history."""
    initial_centers = inputs.given_centers(spark, sf_dir, "k6")
    return kmeans.refine_on_sample(
        inputs.day_vectors(spark, sf_dir), ["vector_id"], initial_centers
    )


def k_sweep_resumable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means for k from 2 to 9 and select the best k by silhouette score."""
    return sweep_k(
        inputs.day_vectors(spark, sf_dir),
        ["vector_id"],
        unique_folder_path(spark, "k-sweep"),
    )


def best_center_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cost and exact squared Euclidean silhouette of each predefined center set."""
    center_sets = collect_center_sets(
        read_table(spark, sf_dir, "given_centers"), DAY_SLOTS
    )
    return compare_center_sets(
        Points.of(inputs.day_vectors(spark, sf_dir)), center_sets
    ).drop("n")


def point_silhouettes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each day vector's silhouette score and nearest neighbouring cluster."""
    vectors = read_table(spark, sf_dir, "day_vectors")
    return with_point_silhouettes(vectors, inputs.given_centers(spark, sf_dir)).select(
        "vector_id",
        "center_id",
        "own_dist",
        "neighbour_id",
        "neighbour_dist",
        "silhouette",
    )


def silhouette_euclidean_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact Euclidean silhouette of the labelled embeddings."""
    return compute_exact_silhouettes(
        inputs.embeddings(spark, sf_dir).filter(F.isnotnull("label"))
    )


def silhouette_euclidean_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the Euclidean silhouette of the predefined center sets for k from 2 to 5."""
    centers = read_table(spark, sf_dir, "given_centers")
    center_sets = collect_center_sets(
        centers.filter(F.col("center_set").isin("k2", "k3", "k4", "k5")), DAY_SLOTS
    )
    points = Points.of(inputs.day_vectors(spark, sf_dir), ["vector_id"])
    return compare_center_sets(points, center_sets, estimated_silhouettes).drop(
        "used_centers", "cost"
    )
