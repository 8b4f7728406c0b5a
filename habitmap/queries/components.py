"""Queries for covariance and principal component analysis (PCA)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmap.operators.centers import filter_valid_vectors
from habitmap.operators.departments import with_department
from habitmap.operators.moments import covariance_table, vector_moments
from habitmap.operators.pca import Components, fit_components, group_components
from habitmap.operators.sparse_pca import sparse_components
from habitmap.plans.exports import export_scores
from habitmap.plans.training import cleaned_vectors
from habitmap.queries import inputs
from habitmap.schemas import DAY_SLOTS, MEASURES
from habitmap.sources import cells
from habitmap.sources.tables import read_table
from habitmap.storage import unique_folder_path

APPLICATION_FAMILY = "app:"
APPLICATION_COMPONENTS = 10


def measure_covariance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute means, covariances and correlations of the cleaned measures."""
    vectors = cleaned_vectors(read_table(spark, sf_dir, "login_activity"), MEASURES)
    return covariance_table(spark, vector_moments(vectors), MEASURES)


def pca_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit PCA on the cleaned measures and return all component variances and the retained loadings."""
    vectors = cleaned_vectors(read_table(spark, sf_dir, "login_activity"), MEASURES)
    return fit_components(vectors).table(spark).drop("n")


def pca_scores_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each complete record's PCA scores to CSV and read them back."""
    return export_scores(
        read_table(spark, sf_dir, "login_activity"), unique_folder_path(spark, "scores")
    )


def pca_feed_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project feed vectors onto saved components fitted on historical data, and compute residuals."""
    path = f"{unique_folder_path(spark, 'components')}/components.json"
    fit_components(inputs.day_vectors(spark, sf_dir)).save(spark, path)
    components = Components.load(spark, path)
    feed = filter_valid_vectors(read_table(spark, sf_dir, "vector_feed"), DAY_SLOTS)
    projected = components.project(feed)
    residual = components.residual().alias("residual")
    return projected.select("vector_id", "scores", residual).dropDuplicates(
        ["vector_id"]
    )


def pca_by_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the top principal components of each department's day vectors."""
    accounts = read_table(spark, sf_dir, "accounts")
    vectors = with_department(inputs.day_vectors(spark, sf_dir), accounts)
    return group_components(vectors, "department").drop("cumulative", "kept")


def pca_wide_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the top principal components of dense, high-dimensional embeddings."""
    components = fit_components(inputs.embeddings(spark, sf_dir))
    return components.table(spark).filter("kept").drop("n", "kept")


def pca_sparse_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the top ten principal components of the sparse per-application login counts."""
    app_cells = cells.filter_by_family(
        read_table(spark, sf_dir, "login_cells"), APPLICATION_FAMILY
    )
    entries = cells.latest_integers(app_cells).select(
        F.col("row_key").alias("point"),
        cells.text("qualifier").alias("feature"),
        "value",
    )
    loadings = sparse_components(
        entries.filter(F.isnotnull("value")), APPLICATION_COMPONENTS
    )
    return loadings.withColumnRenamed("feature", "qualifier")
