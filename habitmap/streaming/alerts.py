"""Streaming jobs that score records and daily vectors. Incoming data never updates the model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from habitmap.frames import pinned
from habitmap.operators.centers import Centers
from habitmap.operators.scoring import NORMAL
from habitmap.operators.skew import broadcast_if_small, without_copies
from habitmap.plans.model import ProfileModel
from habitmap.plans.scoring_jobs import (
    INVALID,
    SCORED_DELIVERY_SCHEMA,
    score_vectors,
    score_deliveries,
)
from habitmap.schemas import FEED_SCHEMA
from habitmap.sources.incremental import BatchAppendTable
from habitmap.streaming.runner import start, start_foreach_batch

ALERT_SCHEMA = (
    "vector_id bigint, reason string, account_id bigint, login_date date, sent_at timestamp, "
    "account_name string, department string, center_id bigint, dist double, threshold double"
)


def start_delivery_scoring(
    deliveries: DataFrame,
    model_path: str,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score deliveries with a saved model and append them exactly once via Spark's file sink."""
    spark = deliveries.sparkSession
    scored_df = score_deliveries(deliveries, ProfileModel.load(spark, model_path))
    writer = scored_df.writeStream.format("parquet").option(
        "path", f"{output_path}/scored"
    )
    return start(spark, writer, output_path, trigger_interval)


def read_scored_deliveries(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema(SCORED_DELIVERY_SCHEMA).parquet(f"{output_path}/scored")


def alerts_table(spark: SparkSession, output_path: str) -> BatchAppendTable:
    return BatchAppendTable(spark, f"{output_path}/alerts", ALERT_SCHEMA)


def quarantine_table(spark: SparkSession, output_path: str) -> BatchAppendTable:
    return BatchAppendTable(spark, f"{output_path}/quarantine", FEED_SCHEMA)


def start_alerts(
    feed: DataFrame,
    centers: Centers,
    thresholds: DataFrame,
    accounts: DataFrame,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Emit one alert per anomalous vector, with account details, and quarantine invalid vectors."""
    spark = feed.sparkSession
    account_lookup = broadcast_if_small(accounts)
    # Filter out normal vectors before deduplicating, so only the rare ones are kept in state.
    flagged_df = (
        score_vectors(feed, centers, pinned(thresholds))
        .filter(F.col("status") != NORMAL)
        .transform(without_copies, "vector_id")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_invalid = F.col("status") == INVALID
        quarantine_table(spark, output_path).write(
            batch_id, batch.filter(is_invalid).select(feed.columns)
        )
        alerts_df = (
            batch.filter(~is_invalid)
            .withColumnRenamed("status", "reason")
            .drop("features")
        )
        alerts_table(spark, output_path).write(
            batch_id, alerts_df.join(account_lookup, "account_id", "left")
        )

    return start_foreach_batch(flagged_df, process_batch, output_path, trigger_interval)
