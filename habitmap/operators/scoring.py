"""Score new rows against historical thresholds. Both must be assigned to the same centres."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitmap.frames import pinned, create_local_dataframe
from habitmap.operators.profile import (
    DEFAULT_RULE,
    ThresholdRule,
    distance_stats,
    merge_stats,
)
from habitmap.operators.skew import join_lookup
from habitmap.storage import materialize

NORMAL = "normal"
ANOMALY = "anomaly"
LOW_DENSITY = "low_density"


def exceeds_threshold() -> Column:
    return F.col("dist") > F.col("threshold")


def status() -> Column:
    """Classify a row from its `dist` and `threshold`. Sparse clusters have a null threshold."""
    return (
        F.when(F.col("threshold").isNull(), LOW_DENSITY)
        .when(exceeds_threshold(), ANOMALY)
        .otherwise(NORMAL)
    )


def cluster_thresholds(
    history_df: DataFrame, rule: ThresholdRule = DEFAULT_RULE
) -> DataFrame:
    """Return `center_id` and `threshold` for each dense cluster in the historical data."""
    return rule.apply(distance_stats(history_df)).select("center_id", "threshold")


def score(assigned_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add `threshold` and `status`. `thresholds_df` must have at most one row per centre."""
    joined_df = assigned_df.join(F.broadcast(thresholds_df), "center_id", "left")
    return joined_df.withColumn("status", status())


def score_by_account(
    assigned_df: DataFrame, history_df: DataFrame, rule: ThresholdRule = DEFAULT_RULE
) -> DataFrame:
    """Score by account threshold, falling back to the cluster's. `basis` records which was used."""
    keys = ["account_id", "center_id"]
    stats_df = materialize(distance_stats(history_df, keys))
    account_df = rule.apply(stats_df).select(*keys, F.col("threshold").alias("own"))
    cluster_df = rule.apply(merge_stats(stats_df)).select(
        "center_id", F.col("threshold").alias("common")
    )
    basis = (
        F.when(F.col("own").isNotNull(), "account")
        .when(F.col("common").isNotNull(), "cluster")
        .otherwise("none")
    )
    return (
        join_lookup(assigned_df, account_df, keys, "left")
        .join(F.broadcast(cluster_df), "center_id", "left")
        .withColumns({"basis": basis, "threshold": F.coalesce("own", "common")})
        .withColumn("status", status())
        .drop("own", "common")
    )


def sensitivity(
    assigned_df: DataFrame,
    history_df: DataFrame,
    alphas: Sequence[float],
    densities: Sequence[int],
) -> DataFrame:
    """Count rows by status for every combination of `alpha` and `valid_density`.

    Each input is scanned once. The parameter grid is applied to per-cluster counts, not to rows.
    """
    stats_df = pinned(distance_stats(history_df))
    anomaly_flags = [
        F.col("dist") > ThresholdRule(1, alpha).threshold() for alpha in alphas
    ]
    counts_df = (
        assigned_df.join(F.broadcast(stats_df), "center_id", "left")
        .groupBy("center_id")
        .agg(
            F.count("*").alias("arrived"),
            F.array(*map(F.count_if, anomaly_flags)).alias("beyond"),
        )
    )
    # An empty placeholder cluster ensures the full grid is returned when both inputs are empty.
    placeholder_df = create_local_dataframe(
        assigned_df.sparkSession, [{"arrived": 0}], "arrived bigint"
    )
    clusters_df = stats_df.join(counts_df, "center_id", "full").unionByName(
        placeholder_df, True
    )
    param_grid = [
        F.struct(
            F.lit(index).alias("alpha_index"),
            F.lit(float(alpha)).alias("alpha"),
            F.lit(density).alias("valid_density"),
        )
        for (index, alpha), density in product(enumerate(alphas), densities)
    ]
    is_dense = F.col("density") >= F.col("valid_density")
    row_count = F.zeroifnull("arrived")
    anomaly_count = F.zeroifnull(F.get("beyond", F.col("alpha_index")))
    return (
        clusters_df.select("*", F.inline(F.array(*param_grid)))
        .groupBy("alpha", "valid_density")
        .agg(
            F.count_if(is_dense).alias("dense_clusters"),
            F.sum(F.when(is_dense, 0).otherwise(row_count)).alias("low_density"),
            F.sum(F.when(is_dense, anomaly_count).otherwise(0)).alias("anomalies"),
            F.sum(F.when(is_dense, row_count - anomaly_count).otherwise(0)).alias(
                "normal"
            ),
        )
    )


def walk_forward(
    assigned_df: DataFrame, days: int, rule: ThresholdRule = DEFAULT_RULE
) -> DataFrame:
    """Score each `login_date` and cluster against the preceding `days` days.

    The rolling window runs over statistics pre-aggregated by date and cluster, not raw vectors.
    """
    keys = ["login_date", "center_id"]
    dated_df = materialize(
        assigned_df.filter(F.col("login_date").isNotNull()).select(*keys, "dist")
    )
    lookback = (
        Window.partitionBy("center_id")
        .orderBy(F.unix_date("login_date"))
        .rangeBetween(-days, -1)
    )
    lookback_count = F.sum("density").over(lookback)
    rolling_df = distance_stats(dated_df, keys).select(
        *keys,
        F.max("max").over(lookback).alias("max"),
        (F.sum(F.col("mean") * F.col("density")).over(lookback) / lookback_count).alias(
            "mean"
        ),
        F.zeroifnull(lookback_count).alias("density"),
    )
    thresholds_df = materialize(
        rolling_df.select(*keys, "density", rule.threshold().alias("threshold"))
    )
    return (
        join_lookup(dated_df, thresholds_df, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("members"),
            F.first("density").alias("window_members"),
            F.first("threshold").alias("threshold"),
            F.sum(exceeds_threshold().cast("int")).alias("anomalies"),
        )
    )
