"""Queries for threshold-based scoring of the vector feed and anomaly reporting."""

from pyspark.sql import DataFrame, SparkSession

from habitmap.operators import alerts, scoring
from habitmap.operators.centers import Centers, assign
from habitmap.plans.scoring_jobs import score_with_published_profile, score_feed
from habitmap.queries import inputs
from habitmap.schemas import DAY_SLOTS
from habitmap.sources.tables import read_table
from habitmap.storage import unique_folder_path

ALPHAS = (0, 0.5, 1, 1.5, 2, 3)
MIN_DENSITIES = (1, 10, 100, 1000)
BACKTEST_DAYS = 28
TOP_ANOMALIES_PER_DAY = 10
NUM_PRECEDENTS = 5


def threshold_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each feed vector against cluster thresholds computed from historical data."""
    centers = inputs.given_centers(spark, sf_dir)
    thresholds = scoring.cluster_thresholds(_assigned_history(spark, sf_dir, centers))
    table_path = f"{unique_folder_path(spark, 'scored-feed')}/verdicts"
    return score_feed(
        read_table(spark, sf_dir, "vector_feed"), centers, thresholds, table_path
    )


def published_profile_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the feed using only the published profile, and report invalid profile rows."""
    feed = read_table(spark, sf_dir, "vector_feed")
    store = read_table(spark, sf_dir, "cluster_cells")
    return score_with_published_profile(
        feed, store, DAY_SLOTS, unique_folder_path(spark, "published-scoring")
    )


def account_threshold_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the feed using per-account thresholds for accounts with enough history."""
    centers = inputs.given_centers(spark, sf_dir)
    feed = _assigned_feed(spark, sf_dir, centers)
    history = _assigned_history(spark, sf_dir, centers)
    return scoring.score_by_account(feed, history).select(
        "vector_id", "account_id", "center_id", "dist", "basis", "threshold", "status"
    )


def threshold_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the alert volume for a grid of alphas and minimum densities."""
    centers = inputs.given_centers(spark, sf_dir)
    feed = _assigned_feed(spark, sf_dir, centers)
    history = _assigned_history(spark, sf_dir, centers)
    return scoring.sensitivity(feed, history, ALPHAS, MIN_DENSITIES)


def walk_forward_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest anomaly detection with thresholds recomputed daily."""
    centers = inputs.given_centers(spark, sf_dir)
    feed = _assigned_feed(spark, sf_dir, centers)
    history = _assigned_history(spark, sf_dir, centers)
    return scoring.walk_forward(
        history.unionByName(feed.drop("sent_at")), BACKTEST_DAYS
    )


def daily_top_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten anomalies per day, each with the time slot that deviates most."""
    centers = inputs.given_centers(spark, sf_dir)
    return alerts.top_anomalies_per_day(
        _feed_anomalies(spark, sf_dir, centers), centers, TOP_ANOMALIES_PER_DAY
    )


def department_alert_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate weekly alert counts, rates and affected accounts per department."""
    centers = inputs.given_centers(spark, sf_dir)
    thresholds = scoring.cluster_thresholds(_assigned_history(spark, sf_dir, centers))
    scored = scoring.score(_assigned_feed(spark, sf_dir, centers), thresholds)
    return alerts.compute_department_rates(
        scored, read_table(spark, sf_dir, "accounts")
    )


def alert_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each account's consecutive days with anomalies into episodes."""
    return alerts.merge_into_episodes(
        _feed_anomalies(spark, sf_dir, inputs.given_centers(spark, sf_dir))
    )


def alert_precedents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each alert's five nearest neighbours among all historical day vectors."""
    centers = inputs.given_centers(spark, sf_dir)
    thresholds = scoring.cluster_thresholds(_assigned_history(spark, sf_dir, centers))
    scored = scoring.score(
        assign(read_table(spark, sf_dir, "vector_feed"), centers), thresholds
    )
    alert_vectors = scored.filter(scored.status != scoring.NORMAL).select(
        "vector_id", "features"
    )
    return alerts.find_similar_days(
        alert_vectors.distinct(), inputs.day_vectors(spark, sf_dir), NUM_PRECEDENTS
    )


def _assigned_history(spark: SparkSession, folder: str, centers: Centers) -> DataFrame:
    return assign(read_table(spark, folder, "day_vectors"), centers)


def _assigned_feed(spark: SparkSession, folder: str, centers: Centers) -> DataFrame:
    # Assign before deduplicating to shuffle a center ID and distance instead of the full vector.
    return assign(read_table(spark, folder, "vector_feed"), centers).dropDuplicates(
        ["vector_id"]
    )


def _feed_anomalies(spark: SparkSession, folder: str, centers: Centers) -> DataFrame:
    # Deduplicate after filtering so that only anomalies are shuffled.
    thresholds = scoring.cluster_thresholds(_assigned_history(spark, folder, centers))
    scored = scoring.score(
        assign(read_table(spark, folder, "vector_feed"), centers), thresholds
    )
    return alerts.filter_anomalies(scored).dropDuplicates(["vector_id"])
