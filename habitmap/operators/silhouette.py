"""Exact squared-Euclidean silhouette scores in linear time, and model selection by score.

For each point, a is the mean distance to the other members of its cluster and b is the minimum
mean distance to the members of another cluster. Its silhouette is (b - a) / max(a, b), or 0 if it
is in a singleton cluster or both distances are 0.
"""

from collections.abc import Callable, Hashable, Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitmap.frames import create_local_dataframe
from habitmap.functions import blocks
from habitmap.functions.lloyd import (
    Clustering,
    mean_squared_cluster_distances,
    squared_silhouette_sum,
)
from habitmap.operators.centers import Centers, filter_valid_vectors
from habitmap.operators.kmeans import assess
from habitmap.operators.points import Candidate, Points

Name = TypeVar("Name", bound=Hashable)
Scorer = Callable[
    [Points, Mapping[Candidate, Clustering]], dict[Candidate, float | None]
]

CENTER_SET_SCHEMA = (
    "center_set string, k int, used_centers int, n bigint, cost double, silhouette double, "
    "is_best boolean"
)
POINT_SCHEMA = (
    "center_id bigint, own_dist double, neighbour_id bigint, neighbour_dist double, "
    "silhouette double"
)


def silhouette(intra_dist: Column, neighbour_dist: Column) -> Column:
    """Compute a point's silhouette coefficient.

    `intra_dist` is null for a singleton cluster; `neighbour_dist` is null if there is no other
    cluster.
    """
    score = F.try_divide(
        neighbour_dist - intra_dist, F.greatest(intra_dist, neighbour_dist)
    )
    return F.when(neighbour_dist.isNotNull(), F.coalesce(score, F.lit(0.0)))


def is_scorable(clustering: Clustering) -> bool:
    """Return whether there are at least two non-empty clusters, as a silhouette requires."""
    return np.count_nonzero(clustering.members) >= 2


def best_scored(scores: Mapping[Name, float | None]) -> Name | None:
    """Return the name with the highest positive score, or None. Ties go to the smallest name."""
    positive = sorted(
        name for name, score in scores.items() if score is not None and score > 0
    )
    return max(positive, key=scores.get, default=None)


def squared_silhouettes(
    points: Points, fits: Mapping[Candidate, Clustering]
) -> dict[Candidate, float | None]:
    """Compute the exact mean silhouette of every fit in a single pass.

    The score is None for fits with fewer than two non-empty clusters.
    """
    scorable = {candidate: fit for candidate, fit in fits.items() if is_scorable(fit)}
    sums = points.evaluate(squared_silhouette_sum, scorable)
    return {
        candidate: (
            float(sums[candidate] / fit.members.sum()) if candidate in sums else None
        )
        for candidate, fit in fits.items()
    }


def compare_center_sets(
    points: Points,
    center_sets: Mapping[str, Centers],
    scorer: Scorer = squared_silhouettes,
) -> DataFrame:
    """Score named centre sets on the same points, breaking ties by smallest k, then by name."""
    centers = {Candidate((len(c), name)): c.points for name, c in center_sets.items()}
    fits = assess(points, centers)
    scores = scorer(points, fits)
    best = best_scored(scores)
    rows = [
        {
            "center_set": candidate.name[1],
            "k": len(fit.centers),
            "used_centers": np.count_nonzero(fit.members),
            "n": sum(fit.densities),
            "cost": fit.cost,
            "silhouette": scores[candidate],
            "is_best": candidate == best,
        }
        for candidate, fit in fits.items()
    ]
    return create_local_dataframe(points.frame.sparkSession, rows, CENTER_SET_SCHEMA)


def with_point_silhouettes(df: DataFrame, centers: Centers) -> DataFrame:
    """Filter to rows with valid `features` and add the `POINT_SCHEMA` columns.

    The first pass aggregates cluster statistics; the result is a projection over a second pass.
    """
    valid_df = (
        filter_valid_vectors(df, centers.width) if centers else df.filter("false")
    )
    (fit,) = assess(Points.of(valid_df), {Candidate("given"): centers.points}).values()
    center_ids = np.array(centers.ids)

    @F.arrow_udf(POINT_SCHEMA)
    def score_points(features: pa.Array) -> pa.Array:
        labels, intra_dist, inter_dists = mean_squared_cluster_distances(
            blocks.to_matrix(features), fit
        )
        neighbour_labels, neighbour_dist = blocks.argmin_and_min(inter_dists)
        is_singleton = fit.members[labels] == 1
        columns = {
            "center_id": center_ids[labels],
            "own_dist": pa.array(intra_dist, mask=is_singleton),
        }
        if is_scorable(fit):
            columns["neighbour_id"] = center_ids[neighbour_labels]
            columns["neighbour_dist"] = neighbour_dist
            columns["silhouette"] = blocks.silhouettes(
                intra_dist, neighbour_dist, is_singleton
            )
        else:
            columns["neighbour_id"] = pa.nulls(len(intra_dist), pa.int64())
            columns["neighbour_dist"] = columns["silhouette"] = pa.nulls(
                len(intra_dist), pa.float64()
            )
        return pa.record_batch(columns).to_struct_array()

    return (
        valid_df.withColumn("_fit", score_points("features"))
        .select("*", "_fit.*")
        .drop("_fit")
    )
