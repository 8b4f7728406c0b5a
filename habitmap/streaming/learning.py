"""Incremental PCA and k-means over the vector feed, without reprocessing earlier batches."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from habitmap.frames import create_local_dataframe
from habitmap.functions import lloyd
from habitmap.functions.lloyd import Clustering
from habitmap.operators import kmeans
from habitmap.operators.centers import Centers, filter_valid_vectors
from habitmap.operators.moments import Moments, vector_moments
from habitmap.operators.pca import (
    COMPONENT_SCHEMA,
    VARIANCE_SHARE,
    retained_component_rows,
)
from habitmap.operators.points import Candidate, Points
from habitmap.operators.sampling import Cloud, build_coreset, weighted_points
from habitmap.operators.skew import without_copies
from habitmap.streaming.runner import start_foreach_batch
from habitmap.streaming.snapshots import SnapshotStore

# Maximum number of micro-clusters used to summarize all vectors seen so far.
MICRO_CLUSTERS = 256

CENTER_SCHEMA = "center_id bigint, center array<double>, absorbed bigint, n bigint"


def start_component_refresh(
    feed: DataFrame,
    width: int,
    output_path: str,
    trigger_interval: str | None = None,
    variance_ratio: float = VARIANCE_SHARE,
) -> StreamingQuery:
    """Merge each batch into the running moments and publish the updated principal components."""
    snapshots = SnapshotStore(feed.sparkSession, f"{output_path}/components")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        moments = vector_moments(batch)
        if (state := snapshots.before(batch_id)) and state["moments"]:
            previous_moments = Moments.from_document(state["moments"])
            moments = previous_moments.merge(moments) if moments else previous_moments
        components = retained_component_rows(moments, variance_ratio)
        moments_doc = moments and moments.to_document()
        snapshots.save(batch_id, {"components": components, "moments": moments_doc})

    return start_foreach_batch(
        _deduplicate_valid_vectors(feed, width),
        process_batch,
        output_path,
        trigger_interval,
    )


def read_components(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the retained principal components from the latest snapshot."""
    state = SnapshotStore(spark, f"{output_path}/components").latest()
    return create_local_dataframe(
        spark, state["components"] if state else [], COMPONENT_SCHEMA
    )


def start_center_updates(
    feed: DataFrame,
    initial_centers: Centers,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """After each batch, save cluster centers fitted to all vectors seen so far.

    Updating the centers directly lets a small or skewed early batch trap them in a poor local
    optimum. Instead, each batch is merged into a bounded set of micro-clusters (Aggarwal, Han, Wang
    and Yu, 2003), on which the centers are refitted from `initial_centers`.
    """
    snapshots = SnapshotStore(feed.sparkSession, f"{output_path}/centers")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state = snapshots.before(batch_id) or _initial_state(initial_centers)
        points = Points.of(batch, ["vector_id"])
        if (summaries := kmeans.summarize_cohorts(points)) and initial_centers:
            state = _update_state(points, summaries[0], initial_centers, state)
        snapshots.save(batch_id, state)

    return start_foreach_batch(
        _deduplicate_valid_vectors(feed, initial_centers.width),
        process_batch,
        output_path,
        trigger_interval,
    )


def read_centers(
    spark: SparkSession, initial_centers: Centers, output_path: str
) -> DataFrame:
    """Read the latest centers. `absorbed` counts the vectors assigned to each one on arrival."""
    state = SnapshotStore(spark, f"{output_path}/centers").latest() or _initial_state(
        initial_centers
    )
    rows = [
        {
            "center_id": center_id,
            "center": center,
            "absorbed": count,
            "n": sum(state["absorbed"]),
        }
        for center_id, center, count in zip(
            initial_centers.ids, state["centers"], state["absorbed"]
        )
    ]
    return create_local_dataframe(spark, rows, CENTER_SCHEMA)


def _deduplicate_valid_vectors(feed: DataFrame, width: int) -> DataFrame:
    return without_copies(
        filter_valid_vectors(feed, width).select("vector_id", "features"), "vector_id"
    )


def _initial_state(initial_centers: Centers) -> dict:
    centers = initial_centers.points.tolist()
    return {
        "centers": centers,
        "absorbed": [0] * len(centers),
        "means": [],
        "sizes": [],
    }


def _update_state(
    points: Points, summary: Cloud, initial_centers: Centers, state: dict
) -> dict:
    """Return the state updated with a batch, using a sample of it and one full pass over it."""
    seeds = _select_micro_cluster_seeds(points, summary)
    current_clustering, micro_clustering = kmeans.assess(
        points,
        {Candidate("current"): np.array(state["centers"]), Candidate("fine"): seeds},
    ).values()
    means, sizes = _get_micro_clusters(micro_clustering)
    means = np.array([*state["means"], *means])
    sizes = np.array([*state["sizes"], *sizes])
    centers = lloyd.run_lloyd_iterations(
        means, sizes, initial_centers.points, lloyd.MAX_ITERATIONS
    ).centers
    if len(means) > MICRO_CLUSTERS:
        means, sizes = _get_micro_clusters(
            Clustering.of(means, _select_spread_seeds(means, sizes), sizes)
        )
    return {
        "centers": centers.tolist(),
        "absorbed": np.add(state["absorbed"], current_clustering.densities).tolist(),
        "means": means.tolist(),
        "sizes": sizes.tolist(),
    }


def _select_micro_cluster_seeds(points: Points, summary: Cloud) -> np.ndarray:
    """Select seeds for a batch's micro-clusters by running k-means++ on a coreset of the batch."""

    def select_seeds(coreset: pa.Table) -> pa.Table:
        return pa.table(
            {"anchor": _select_spread_seeds(*weighted_points(coreset)).tolist()}
        )

    grouped_coreset = build_coreset(points, {0: summary}).groupBy("cohort")
    seed_rows = grouped_coreset.applyInArrow(
        select_seeds, "anchor array<double>"
    ).collect()
    return np.array([row.anchor for row in seed_rows] or [summary.mean])


def _select_spread_seeds(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    k = min(MICRO_CLUSTERS, len(np.unique(vectors, axis=0)))
    return lloyd.init_kmeans_plus_plus(vectors, weights, k, np.random.default_rng(k))


def _get_micro_clusters(clustering: Clustering) -> tuple[np.ndarray, np.ndarray]:
    non_empty = clustering.members > 0
    return clustering.means[non_empty], clustering.members[non_empty]
