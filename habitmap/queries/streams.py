"""Queries that run a streaming job over its entire input and return the job's final table."""

from pyspark.sql import DataFrame, SparkSession

from habitmap.operators.centers import assign
from habitmap.operators.fences import fit_fences
from habitmap.operators.scoring import cluster_thresholds
from habitmap.plans.training import model_path, train
from habitmap.queries import inputs
from habitmap.schemas import DAY_SLOTS, MEASURES
from habitmap.sources.tables import read_table
from habitmap.storage import unique_folder_path
from habitmap.streaming import alerts, ingest, learning, monitors, retraining
from habitmap.streaming.runner import stream_table


def stream_score_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each incoming delivery with a saved model trained on the historical data."""
    output_path = unique_folder_path(spark, "stream-scoring")
    model = train(read_table(spark, sf_dir, "login_activity"), ["record_id"], MEASURES)
    model.save(spark, model_path(output_path))
    arrivals = stream_table(spark, sf_dir, "login_arrivals")
    alerts.start_delivery_scoring(
        arrivals, model_path(output_path), output_path
    ).awaitTermination()
    return alerts.read_scored_deliveries(spark, output_path)


def stream_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest CSV exports from a landing directory and return their daily totals."""
    exports_path = inputs.export_folder(spark, sf_dir)
    output_path = unique_folder_path(spark, "stream-exports")
    ingest.start_export_ingest(spark, exports_path, output_path).awaitTermination()
    return ingest.read_daily_totals(spark, output_path)


def stream_cells_to_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally maintain a wide table from the cell store's write log."""
    output_path = unique_folder_path(spark, "stream-cells")
    ingest.start_wide_table(
        stream_table(spark, sf_dir, "login_cells"), output_path
    ).awaitTermination()
    return ingest.read_wide_table(spark, output_path)


def stream_fence_breaches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count incoming missing values and outliers per day and measure, using historical IQR fences."""
    output_path = unique_folder_path(spark, "stream-breaches")
    fences = fit_fences(read_table(spark, sf_dir, "login_activity"), MEASURES)
    arrivals = stream_table(spark, sf_dir, "login_arrivals")
    monitors.start_breach_counts(arrivals, fences, output_path).awaitTermination()
    return monitors.breach_counts_table(spark, output_path).read()


def stream_approx_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate weekly quartiles and IQR fences for the incoming measures."""
    output_path = unique_folder_path(spark, "stream-quartiles")
    arrivals = stream_table(spark, sf_dir, "login_arrivals")
    monitors.start_weekly_fences(arrivals, output_path).awaitTermination()
    return monitors.weekly_fences_table(spark, output_path).read()


def stream_pca_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the leading principal components of all vectors received."""
    output_path = unique_folder_path(spark, "stream-components")
    feed = stream_table(spark, sf_dir, "vector_feed")
    learning.start_component_refresh(feed, DAY_SLOTS, output_path).awaitTermination()
    return learning.read_components(spark, output_path).drop("cumulative", "kept")


def stream_threshold_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one alert per anomalous incoming vector, enriched with account name and department."""
    centers = inputs.given_centers(spark, sf_dir)
    output_path = unique_folder_path(spark, "stream-alerts")
    thresholds = cluster_thresholds(
        assign(read_table(spark, sf_dir, "day_vectors"), centers)
    )
    feed = stream_table(spark, sf_dir, "vector_feed")
    accounts = read_table(spark, sf_dir, "accounts")
    alerts.start_alerts(
        feed, centers, thresholds, accounts, output_path
    ).awaitTermination()
    return alerts.alerts_table(spark, output_path).read().drop("load")


def stream_window_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cluster profiles of the incoming vectors over sliding seven-day windows."""
    centers = inputs.given_centers(spark, sf_dir)
    output_path = unique_folder_path(spark, "stream-windows")
    feed = stream_table(spark, sf_dir, "vector_feed")
    monitors.start_window_profiles(feed, centers, output_path).awaitTermination()
    return monitors.window_profiles_table(spark, output_path).read()


def stream_kmeans_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the six initial k-means centers with each micro-batch and return the final centers."""
    initial_centers = inputs.given_centers(spark, sf_dir, "k6")
    output_path = unique_folder_path(spark, "stream-centers")
    feed = stream_table(spark, sf_dir, "vector_feed")
    learning.start_center_updates(feed, initial_centers, output_path).awaitTermination()
    return learning.read_centers(spark, initial_centers, output_path)


def stream_retrain_on_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each delivery with the active model, retraining it when drift is detected."""
    output_path = unique_folder_path(spark, "stream-retraining")
    history = read_table(spark, sf_dir, "login_activity")
    initial_model_path = model_path(output_path)
    train(history, ["record_id"], MEASURES).save(spark, initial_model_path)
    # A retrained model only applies from the next micro-batch, so process one file per batch.
    arrivals = stream_table(spark, sf_dir, "login_arrivals", batch_files=1)
    retraining.start_retraining(
        arrivals, history, initial_model_path, output_path
    ).awaitTermination()
    return retraining.read_scored_records(spark, output_path)
