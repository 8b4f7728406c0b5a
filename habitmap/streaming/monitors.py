"""Streaming aggregations over the feeds. Each micro-batch upserts only the groups it updated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from habitmap.functions.dates import explode_date_range, utc_date, week_start
from habitmap.functions.numbers import named
from habitmap.operators.centers import Centers, assign
from habitmap.operators.fences import (
    FENCE_SCHEMA,
    Fence,
    approximate_fences,
    count_outliers,
)
from habitmap.operators.profile import (
    DEFAULT_RULE,
    STATS_SCHEMA,
    ThresholdRule,
    distance_stats,
)
from habitmap.operators.skew import without_copies
from habitmap.schemas import MEASURES
from habitmap.sources.incremental import KeyedTable, month_partition
from habitmap.streaming.runner import start

WEEKLY_RANK_ERROR = 0.01
WINDOW_DAYS = 7


def breach_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = (
        "sent_date date, feature string, deliveries bigint, missing bigint, below bigint, "
        "above bigint"
    )
    return _month_partitioned_table(
        spark, f"{output}/breaches", schema, "sent_date", "feature"
    )


def start_breach_counts(
    arrivals: DataFrame,
    fences: Sequence[Fence],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count missing values and values outside fixed fences, per UTC sent date and feature."""
    feature_cols = [named(fence.feature) for fence in fences]
    sent_date = utc_date(F.col("sent_at")).alias("sent_date")
    deliveries = without_copies(
        arrivals.select("delivery_id", sent_date, *feature_cols), "delivery_id"
    )
    counts = count_outliers(deliveries, fences, ["sent_date"]).withColumnRenamed(
        "rows", "deliveries"
    )
    return _start_upsert_stream(
        breach_counts_table(arrivals.sparkSession, output), counts, output, interval
    )


def weekly_fences_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = f"week_start date, {FENCE_SCHEMA}"
    return _month_partitioned_table(
        spark, f"{output}/fences", schema, "week_start", "feature"
    )


def start_weekly_fences(
    arrivals: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain approximate fences per login week and measure. State holds one sketch per pair."""
    deliveries = (
        arrivals.filter(F.col("login_date").isNotNull())
        .select(
            "delivery_id",
            week_start(F.col("login_date")).alias("week_start"),
            *MEASURES,
        )
        .transform(without_copies, "delivery_id")
    )
    fences = approximate_fences(deliveries, MEASURES, WEEKLY_RANK_ERROR, ["week_start"])
    table = weekly_fences_table(arrivals.sparkSession, output)
    return _start_upsert_stream(table, fences.filter(F.col("n") > 0), output, interval)


def window_profiles_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = f"window_start date, center_id bigint, {STATS_SCHEMA}, threshold double"
    return _month_partitioned_table(
        spark, f"{output}/profiles", schema, "window_start", "center_id"
    )


def start_window_profiles(
    feed: DataFrame,
    centers: Centers,
    output: str,
    interval: str | None = None,
    window_days: int = WINDOW_DAYS,
    rule: ThresholdRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Maintain a cluster profile per window of `window_days` login dates, sliding by one day."""
    assignments = (
        assign(feed.filter(F.col("login_date").isNotNull()), centers)
        .select("vector_id", "login_date", "center_id", "dist")
        .transform(without_copies, "vector_id")
        .withColumn(
            "window_start", explode_date_range(F.col("login_date"), 1 - window_days, 0)
        )
    )
    # Windows only gain members, so a row that meets the minimum density never needs deleting.
    profiles = rule.apply(distance_stats(assignments, ["window_start", "center_id"]))
    return _start_upsert_stream(
        window_profiles_table(feed.sparkSession, output), profiles, output, interval
    )


def _month_partitioned_table(
    spark: SparkSession, path: str, schema: str, date_key: str, other_key: str
) -> KeyedTable:
    return KeyedTable(
        spark, path, schema, [date_key, other_key], month_partition(date_key)
    )


def _start_upsert_stream(
    table: KeyedTable, aggregates: DataFrame, output: str, interval: str | None
) -> StreamingQuery:
    """Upsert updated groups. Rows hold full aggregates, not deltas, so replays are idempotent."""
    writer = aggregates.writeStream.foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return start(table.spark, writer.outputMode("update"), output, interval)
