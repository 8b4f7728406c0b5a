"""Silhouette scores for plain Euclidean distance, which cannot be derived from cluster aggregates.

The exact score takes quadratic time in the number of points, though pairs are never materialized
as rows. The estimate takes linear time and is recommended for long histories.
"""

from collections.abc import Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitmap.frames import spread
from habitmap.functions import blocks
from habitmap.functions.lloyd import Clustering
from habitmap.operators.points import Block, Candidate, Points
from habitmap.operators.silhouette import is_scorable, silhouette
from habitmap.storage import materialize, scratch_tables

# Approximate number of points per block. Each tile of the distance matrix compares two blocks.
BLOCK_ROWS = 8192
# Minimum number of blocks, so that even a small input is processed on several cores.
MIN_BLOCKS = 4
# Each wave (batch of tiles) pairs a block with this many others on either side to bound its shuffle.
WAVE_STEPS = 16
# Distances are computed for this many points at a time.
STRIP_ROWS = 128

# The estimate averages NUM_SAMPLES stratified samples of about SAMPLE_MEMBERS points per cluster.
NUM_SAMPLES = 24
SAMPLE_MEMBERS = 400


def compute_exact_silhouettes(
    labelled: DataFrame, block_rows: int = BLOCK_ROWS, wave_steps: int = WAVE_STEPS
) -> DataFrame:
    """Return `members` and mean `silhouette` per label, plus the `overall` mean of all points.

    `labelled` must have a unique bigint `point`, an int `label` and valid `features`. Points are
    hashed into blocks regardless of label, so large clusters cause no skew. Each tile (pair of
    blocks) reduces its distances to one sum per point and label. Blocks are paired by cyclic offset
    and processed in waves, keeping only the running sums between waves.
    """
    num_blocks = max(-(-labelled.count() // block_rows), MIN_BLOCKS)
    points = labelled.select("point", "label", "features")
    first_wave, *remaining_waves = batched(range(num_blocks // 2 + 1), wave_steps)
    sums = _merge_distance_sums(_wave_sums(points, num_blocks, first_wave))
    with scratch_tables(labelled.sparkSession) as store:
        points = store(points) if remaining_waves else points
        for offsets in remaining_waves:
            sums = _merge_distance_sums(
                store(sums).union(_wave_sums(points, num_blocks, offsets))
            )
        per_label = materialize(_silhouette_per_label(sums))
    overall = per_label.agg(
        F.sum(F.col("silhouette") * F.col("members")) / F.sum("members")
    )
    return per_label.withColumn("overall", overall.scalar())


def estimated_silhouettes(
    points: Points, fits: Mapping[Candidate, Clustering]
) -> dict[Candidate, float | None]:
    """Estimate each fit's mean silhouette for one cohort, typically within 0.005 of the true value.

    Each sample (`panel`) is stratified by cluster and scored independently in its own task.
    Clusters below the per-cluster sample size are included in full, so small inputs give exact
    results.
    """
    scorable = {candidate: fit for candidate, fit in fits.items() if is_scorable(fit)}
    if not scorable:
        return dict.fromkeys(fits)
    clusterings = list(scorable.values())
    radius_sums = list(points.evaluate(_radius_sums, scorable).values())

    def sample_block(block: Block) -> dict:
        assignments = [
            _assign_samples(block.points, block.draws, clustering)
            for clustering in clusterings
        ]
        sample_ids = [
            fit_index * NUM_SAMPLES + local_ids
            for fit_index, (_, local_ids) in enumerate(assignments)
        ]
        sampled_points = block.points[
            np.concatenate([row_indices for row_indices, _ in assignments])
        ]
        return {
            "panel": np.concatenate(sample_ids),
            "features": blocks.to_list_array(sampled_points),
        }

    def score_sample(sample: pa.Table) -> pa.Table:
        fit_index = sample["panel"][0].as_py() // NUM_SAMPLES
        sampled_points = blocks.to_matrix(sample["features"])
        score = _sample_silhouette(
            sampled_points, clusterings[fit_index], radius_sums[fit_index]
        )
        return pa.table({"fit": [fit_index], "score": pa.array([score], pa.float64())})

    sample_scores = (
        points.map(sample_block, "panel bigint, features array<double>")
        .transform(spread, "panel")
        .groupBy("panel")
        .applyInArrow(score_sample, "fit bigint, score double")
    )
    scores = dict(sample_scores.groupBy("fit").avg("score").collect())
    return dict.fromkeys(fits) | {
        c: scores.get(fit_index) for fit_index, c in enumerate(scorable)
    }


def _wave_sums(points: DataFrame, num_blocks: int, offsets: Sequence[int]) -> DataFrame:
    """Compute `_tile_sums` for all block pairs at the given offsets, modulo `num_blocks`."""
    block = F.col("block")
    paired_block = F.col("partner")
    shifts = sorted(
        {step % num_blocks for offset in offsets for step in (offset, -offset)}
    )
    return (
        points.withColumn("block", F.pmod(F.xxhash64("point"), F.lit(num_blocks)))
        .withColumn(
            "partner",
            F.explode(F.array(*((block + shift) % num_blocks for shift in shifts))),
        )
        .withColumn(
            "tile",
            F.least(block, paired_block) * num_blocks + F.greatest(block, paired_block),
        )
        .transform(spread, "tile")
        .groupBy("tile")
        .applyInArrow(
            _tile_sums, "point bigint, label int, other int, total double, size bigint"
        )
    )


def _merge_distance_sums(sums: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("total", "size"))
    return sums.groupBy("point", "label", "other").agg(*totals)


def _silhouette_per_label(sums: DataFrame) -> DataFrame:
    is_same_cluster = F.col("label") == F.col("other")
    total = F.col("total")
    size = F.col("size")
    per_point = sums.groupBy("point", "label").agg(
        F.max(F.when(is_same_cluster, F.try_divide(total, size - 1))).alias("own"),
        F.min(F.when(~is_same_cluster, total / size)).alias("neighbour"),
    )
    return per_point.groupBy("label").agg(
        F.count("*").alias("members"),
        F.avg(silhouette(F.col("own"), F.col("neighbour"))).alias("silhouette"),
    )


def _distance_sums(
    points: np.ndarray, targets: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Sum each point's distances to `targets` by label, with columns in ascending label order."""
    order = np.argsort(labels, kind="stable")
    _, label_starts = np.unique(labels[order], return_index=True)
    origin = np.median(targets, axis=0)
    points, targets = points - origin, targets[order] - origin
    # Shrink the norms slightly to absorb rounding error, so identical points are exactly 0 apart.
    point_norms, target_norms = (
        np.square(x).sum(axis=1) * (1 - 4e-15) for x in (points, targets)
    )
    left = np.column_stack([-2 * points, point_norms, np.ones(len(points))])
    right = np.column_stack([targets, np.ones(len(targets)), target_norms])
    sums = np.empty((len(points), len(label_starts)))
    for start in range(0, len(points), STRIP_ROWS):
        distances = left[start : start + STRIP_ROWS] @ right.T
        np.sqrt(np.maximum(distances, 0, out=distances), out=distances)
        sums[start : start + STRIP_ROWS] = np.add.reduceat(
            distances, label_starts, axis=1
        )
    return sums


def _tile_sums(tile: pa.Table) -> pa.Table:
    """Return the distance sum and count per point in a tile and label in its paired block."""
    vectors = blocks.to_matrix(tile["features"])
    ids, labels, block = (tile[name].to_numpy() for name in ("point", "label", "block"))
    results = []
    for source_block, target_block in {
        (block.min(), block.max()),
        (block.max(), block.min()),
    }:
        source_mask = block == source_block
        target_mask = block == target_block
        target_labels, sizes = np.unique(labels[target_mask], return_counts=True)
        sums = _distance_sums(
            vectors[source_mask], vectors[target_mask], labels[target_mask]
        )
        columns = {
            "point": ids[source_mask].repeat(len(target_labels)),
            "label": labels[source_mask].repeat(len(target_labels)),
            "other": np.tile(target_labels, len(sums)),
            "total": sums.ravel(),
            "size": np.tile(sizes, len(sums)),
        }
        results.append(pa.table(columns))
    return pa.concat_tables(results)


def _radius_sums(points: np.ndarray, clustering: Clustering) -> np.ndarray:
    labels, squared_distances = blocks.find_nearest_centers(points, clustering.centers)
    return np.bincount(labels, np.sqrt(squared_distances), len(clustering.centers))


def _assign_samples(
    points: np.ndarray, draws: np.ndarray, clustering: Clustering
) -> tuple[np.ndarray, np.ndarray]:
    """Assign rows to samples, returning parallel arrays of row indices and sample ids.

    Sample p takes rows whose random draw falls in a cyclic interval starting at p / NUM_SAMPLES.
    """
    labels, _ = blocks.find_nearest_centers(points, clustering.centers)
    interval_widths = NUM_SAMPLES * SAMPLE_MEMBERS / clustering.members[labels]
    offsets, last_sample = np.modf(draws * NUM_SAMPLES)
    samples_per_row = (
        np.ceil(interval_widths - offsets).clip(0, NUM_SAMPLES).astype(np.int64)
    )
    row_indices = np.repeat(np.arange(len(points)), samples_per_row)
    sample_offsets = (
        np.arange(len(row_indices))
        - (samples_per_row.cumsum() - samples_per_row)[row_indices]
    )
    return (
        row_indices,
        (last_sample[row_indices].astype(np.int64) - sample_offsets) % NUM_SAMPLES,
    )


def _sample_silhouette(
    points: np.ndarray, clustering: Clustering, radius_sums: np.ndarray
) -> float | None:
    """Estimate the mean silhouette from one sample, weighting each cluster by its true size."""
    nearest, squared_distances = blocks.find_nearest_centers(points, clustering.centers)
    sampled_clusters, labels, sample_sizes = np.unique(
        nearest, return_inverse=True, return_counts=True
    )
    if len(sampled_clusters) < 2:
        return None
    cluster_sizes = clustering.members[sampled_clusters]
    # Distant outliers are rarely sampled, but add roughly their radius to each distance to them.
    # The true mean radius is known, so subtract its sampling error from the mean distances.
    bias = (
        np.bincount(labels, np.sqrt(squared_distances)) / sample_sizes
        - radius_sums[sampled_clusters] / cluster_sizes
    )
    sums = _distance_sums(points, points, labels)
    own_cluster_index = np.arange(len(points)), labels
    intra_dist = (
        sums[own_cluster_index] / np.maximum(sample_sizes[labels] - 1, 1) - bias[labels]
    )
    sums[own_cluster_index] = np.inf
    neighbour_dist = (sums / sample_sizes - bias).min(axis=1)
    scores = blocks.silhouettes(
        intra_dist.clip(min=0), neighbour_dist.clip(min=0), cluster_sizes[labels] == 1
    )
    return float(np.average(scores, weights=(cluster_sizes / sample_sizes)[labels]))
