"""Cluster profiles: distance-to-centre statistics and the alert thresholds derived from them.

These functions take *assigned* rows, which have a `center_id` and a `dist` to that centre.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitmap.frames import pinned
from habitmap.functions.blocks import find_nearest_centers
from habitmap.operators.centers import Centers
from habitmap.operators.points import Candidate, Points
from habitmap.operators.skew import limit_partitions

STATS = ("min", "max", "mean", "density")
STATS_SCHEMA = "min double, max double, mean double, density bigint"

# HyperLogLog with 2^14 registers counts distinct accounts with a standard error under 1%.
_ACCOUNT_SKETCH_BITS = 14


@dataclass(frozen=True)
class ThresholdRule:
    """Alert threshold of alpha * mean + max for clusters with at least `min_density` members."""

    min_density: int = 10
    alpha: float = 1.5

    def is_dense(self) -> Column:
        return F.col("density") >= self.min_density

    def threshold(self) -> Column:
        """Return the threshold for a row of `STATS`, or null if the cluster is not dense."""
        return F.when(self.is_dense(), F.col("mean") * self.alpha + F.col("max"))

    def threshold_of(self, stats: Mapping[str, float]) -> float | None:
        """Return the threshold for a model's in-memory `STATS`, or None for a sparse cluster."""
        is_dense = stats["density"] >= self.min_density
        return stats["mean"] * self.alpha + stats["max"] if is_dense else None

    def apply(self, stats_df: DataFrame) -> DataFrame:
        """Filter to dense clusters and add a `threshold` column."""
        return stats_df.filter(self.is_dense()).withColumn(
            "threshold", self.threshold()
        )


DEFAULT_RULE = ThresholdRule()


def distance_stats(
    assigned_df: DataFrame,
    keys: Sequence[str] = ("center_id",),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute `STATS` over `dist` for each group, along with any `extra` aggregates."""
    return assigned_df.groupBy(*keys).agg(
        F.min("dist").alias("min"),
        F.max("dist").alias("max"),
        F.avg("dist").alias("mean"),
        F.count("*").alias("density"),
        *extra,
    )


def candidate_distance_stats(
    points: Points, centers: Mapping[Candidate, np.ndarray], squared: bool = True
) -> dict[Candidate, list[dict]]:
    """Compute `distance_stats` for each candidate's centres over the cached training points."""

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        min_max = np.minimum(left[0], right[0]), np.maximum(left[1], right[1])
        return np.vstack([*min_max, left[2:] + right[2:]])

    results = points.evaluate(
        lambda x, model: _distance_totals(x, model, squared), centers, merge
    )
    return {
        candidate: _totals_to_stats(totals) for candidate, totals in results.items()
    }


def merge_stats(
    stats_df: DataFrame,
    keys: Sequence[str] = ("center_id",),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Merge partial `STATS` computed over disjoint sets of rows."""
    return stats_df.groupBy(*keys).agg(
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        (F.sum(F.col("mean") * F.col("density")) / F.sum("density")).alias("mean"),
        F.sum("density").alias("density"),
        *extra,
    )


def profile_from_stats(
    stats_df: DataFrame, centers: Centers, rule: ThresholdRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per dense cluster with `center_id`, `STATS`, `center` and `threshold`."""
    center = centers.vector().alias("center")
    return rule.apply(stats_df).select("center_id", *STATS, center, "threshold")


def cluster_profile(
    assigned_df: DataFrame, centers: Centers, rule: ThresholdRule = DEFAULT_RULE
) -> DataFrame:
    """Build the cluster profile from assigned rows in a single aggregation by `center_id`."""
    return profile_from_stats(distance_stats(assigned_df), centers, rule)


def with_density(assigned_df: DataFrame) -> DataFrame:
    """Add a `density` column with the row count of each row's cluster."""
    density_df = pinned(
        assigned_df.groupBy("center_id").agg(F.count("*").alias("density"))
    )
    return assigned_df.join(F.broadcast(density_df), "center_id")


def account_profiles(
    assigned_df: DataFrame, rule: ThresholdRule = DEFAULT_RULE
) -> DataFrame:
    """Profile each account over shared centres, with `share` and `last_date` per cluster."""
    stats_df = distance_stats(
        assigned_df.filter(F.col("account_id").isNotNull()),
        ["account_id", "center_id"],
        [F.max("login_date").alias("last_date")],
    )
    total_days = F.sum("density").over(Window.partitionBy("account_id"))
    return rule.apply(
        stats_df.withColumn("share", F.col("density") / total_days)
    ).select("account_id", "center_id", *STATS, "threshold", "share", "last_date")


def distance_quantiles(
    assigned_df: DataFrame,
    quantiles: Mapping[str, float],
    rank_error: float,
    rule: ThresholdRule = DEFAULT_RULE,
) -> DataFrame:
    """Return each dense cluster's exact threshold with approximate quantiles and account count."""
    sketches = [
        F.percentile_approx(
            "dist", list(quantiles.values()), round(2 / rank_error)
        ).alias("found"),
        F.hll_sketch_agg("account_id", _ACCOUNT_SKETCH_BITS).alias("account_sketch"),
    ]
    stats_df = distance_stats(limit_partitions(assigned_df), extra=sketches)
    return rule.apply(stats_df).select(
        "center_id",
        "density",
        "threshold",
        *[F.get("found", index).alias(name) for index, name in enumerate(quantiles)],
        F.hll_sketch_estimate("account_sketch").alias("accounts"),
    )


def _distance_totals(
    points: np.ndarray, centers: np.ndarray, squared: bool
) -> np.ndarray:
    """Return a (4, k) array with the min, max, sum and count of distances per centre."""
    labels, distances = find_nearest_centers(points, centers)
    distances = distances if squared else np.sqrt(distances)
    k = len(centers)
    mins, maxes = np.full(k, np.inf), np.zeros(k)
    np.minimum.at(mins, labels, distances)
    np.maximum.at(maxes, labels, distances)
    return np.array(
        [mins, maxes, np.bincount(labels, distances, k), np.bincount(labels, None, k)]
    )


def _totals_to_stats(totals: np.ndarray) -> list[dict]:
    return [
        {"center_id": index}
        | dict(zip(STATS, (min_dist, max_dist, total / count, round(count))))
        for index, (min_dist, max_dist, total, count) in enumerate(totals.T.tolist())
        if count
    ]
