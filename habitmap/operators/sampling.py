"""Small weighted samples (coresets) for cheap initialization of cluster centres."""

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitmap.frames import spread
from habitmap.functions.blocks import to_list_array, to_matrix
from habitmap.operators.moments import Moments
from habitmap.operators.points import Block, Points
from habitmap.operators.skew import TASK_ROWS

SAMPLE_SIZE = 4096


class Cloud(NamedTuple):
    """Cohort summary statistics: point count, mean and sum of squared distances to the mean."""

    n: int
    mean: Sequence[float]
    scatter: float

    @classmethod
    def from_moments(cls, moments: Moments) -> "Cloud":
        return cls(moments.n, moments.mean.tolist(), float(moments.scatter.trace()))


def build_coreset(
    points: Points, stats: Mapping[int, Cloud], size: int = SAMPLE_SIZE
) -> DataFrame:
    """Sample about `size` distinct `features` per cohort, each with an importance `weight`.

    The sampling probability is half uniform and half proportional to squared distance from the
    mean, so small outlying clusters are not missed (Bachem, Lucic and Krause, 2018).
    """
    return _aggregate_weights(
        points, lambda block: coreset_weights(block, stats[block.cohort], size)
    )


def coreset_weights(block: Block, stats: Cloud, size: int = SAMPLE_SIZE) -> np.ndarray:
    """Return each point's inverse-probability weight for `build_coreset`, or 0 if not sampled."""
    distances = np.square(block.points - stats.mean).sum(axis=1)
    probabilities = (
        (1 / stats.n + distances / (stats.scatter or 1)) * (size / 2)
    ).clip(max=1)
    return (block.draws < probabilities) / probabilities


def number_duplicates(df: DataFrame, chunk_size: int = TASK_ROWS) -> DataFrame:
    """Add a `copy` index that distinguishes duplicate rows, independent of row order.

    Duplicates are counted and then exploded in repartitioned chunks, so heavily duplicated rows
    do not skew a single task.
    """
    counts_df = df.groupBy(*df.columns).count()
    chunks_df = counts_df.withColumn(
        "first", F.expr(f"explode(sequence(0, count - 1, {chunk_size}))")
    )
    copy_index = F.expr(
        f"explode(sequence(first, least(first + {chunk_size}, count) - 1))"
    )
    return spread(chunks_df, *df.columns, "first").select(
        *df.columns, copy_index.alias("copy")
    )


def most_frequent_points(
    points: Points, cohorts: Collection[int], top_n: int
) -> DataFrame:
    """Return the `top_n` most frequent `features` in each given cohort, weighted by frequency."""
    counts_df = _aggregate_weights(
        points, lambda block: np.full_like(block.draws, block.cohort in cohorts)
    )
    rank = F.row_number().over(
        Window.partitionBy("cohort").orderBy(F.desc("weight"), "features")
    )
    return (
        counts_df.withColumn("rank", rank).filter(F.col("rank") <= top_n).drop("rank")
    )


def weighted_points(sample: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a cohort's sampled points and weights, sorted to be independent of shuffle order."""
    points = to_matrix(sample["features"])
    order = np.lexsort(points.T[::-1])
    return np.asfortranarray(points[order]), sample["weight"].to_numpy()[order]


def _aggregate_weights(
    points: Points, weight_func: Callable[[Block], np.ndarray]
) -> DataFrame:
    """Drop zero-weight points and deduplicate the rest per cohort, summing their weights."""

    def select_weighted_rows(block: Block) -> dict:
        weights = weight_func(block)
        rows = np.flatnonzero(weights)
        cohorts = np.full(len(rows), block.cohort)
        features = to_list_array(block.points[rows])
        return {"cohort": cohorts, "features": features, "weight": weights[rows]}

    weighted_df = points.map(
        select_weighted_rows, "cohort int, features array<double>, weight double"
    )
    return weighted_df.groupBy("cohort", "features").agg(
        F.sum("weight").alias("weight")
    )
