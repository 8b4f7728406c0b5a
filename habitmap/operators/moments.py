"""Single-pass means and covariances of vectors, mergeable across tasks, loads and batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from habitmap.frames import ddl_to_arrow_schema, create_local_dataframe
from habitmap.functions.blocks import group_features_by_key
from habitmap.operators.points import Candidate, Points
from habitmap.operators.skew import limit_partitions

# A task flushes its partial aggregates once they cover this many groups.
GROUPS_IN_MEMORY = 4096

COVARIANCE_SCHEMA = (
    "feature_a string, feature_b string, n bigint, mean_a double, mean_b double, "
    "covariance double, correlation double"
)


class Moments(NamedTuple):
    """Count, mean, scatter matrix (centred sums of products) and range of a set of vectors.

    Keeping the sums centred avoids catastrophic cancellation in the variance of large values.
    """

    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Moments:
        low, high = points.min(axis=0), points.max(axis=0)
        mean = np.where(
            low == high, low, points.mean(axis=0)
        )  # Exactly 0 scatter for constants
        centered = points - mean
        return cls(len(points), mean, centered.T @ centered, low, high)

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both sets (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def to_document(self) -> dict[str, Any]:
        return {
            name: np.asarray(value).tolist() for name, value in self._asdict().items()
        }

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Moments:
        return cls(
            document["n"], *(np.array(document[name]) for name in cls._fields[1:])
        )


def cohort_moments(points: Points, cohorts: Iterable[int] = (0,)) -> dict[int, Moments]:
    """Compute the moments of the given cohorts in one pass, omitting empty cohorts."""
    totals = points.evaluate(
        lambda block, _: tuple(Moments.of(block)),
        dict.fromkeys(Candidate("moments", cohort) for cohort in cohorts),
        lambda left, right: tuple(Moments(*left).merge(Moments(*right))),
    )
    return {candidate.cohort: Moments(*total) for candidate, total in totals.items()}


def vector_moments(vectors: DataFrame) -> Moments | None:
    """Return the moments of `features` (finite, equal-length arrays), or None for empty input."""
    return cohort_moments(Points.of(vectors)).get(0)


def map_group_moments(
    vectors: DataFrame,
    key: str,
    build_rows: Callable[[Moments], list[dict]],
    schema: str,
) -> DataFrame:
    """Compute the moments of `features` per key and convert them to rows with `build_rows`.

    Each task pre-aggregates its groups, so only partial aggregates are shuffled, regardless of
    group size.
    """
    key_field = f"{key} {vectors.schema[key].dataType.simpleString()}"
    partial_ddl = f"{key_field}, moments binary"
    result_ddl = f"{key_field}, {schema}"
    partial_arrow_schema = ddl_to_arrow_schema(partial_ddl)
    result_arrow_schema = ddl_to_arrow_schema(result_ddl)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups: dict[Any, Moments] = {}

        def flush() -> pa.RecordBatch:
            columns = [
                list(groups),
                [pickle.dumps(tuple(moments)) for moments in groups.values()],
            ]
            groups.clear()
            return pa.record_batch(columns, schema=partial_arrow_schema)

        for batch in batches:
            for group, points in group_features_by_key(batch, key):
                moments = Moments.of(points)
                groups[group] = (
                    groups[group].merge(moments) if group in groups else moments
                )
            if len(groups) >= GROUPS_IN_MEMORY:
                yield flush()
        yield flush()

    def merge_partials(partials: pa.Table) -> pa.Table:
        partial_moments = (
            Moments(*pickle.loads(blob.as_py())) for blob in partials["moments"]
        )
        key_row = {key: partials[key][0].as_py()}
        rows = [
            key_row | row for row in build_rows(reduce(Moments.merge, partial_moments))
        ]
        return pa.Table.from_pylist(rows, result_arrow_schema)

    input_df = limit_partitions(vectors.select(key, "features"))
    partials = input_df.mapInArrow(aggregate_partition, partial_ddl)
    return partials.groupBy(key).applyInArrow(merge_partials, result_ddl)


def covariance_table(
    spark: SparkSession, moments: Moments | None, features: Sequence[str]
) -> DataFrame:
    """Return the upper triangle of the covariance and correlation matrices, one row per entry."""

    def build_row(a: int, b: int) -> dict[str, Any]:
        row = {"feature_a": features[a], "feature_b": features[b], "n": 0}
        if moments is None:
            return row
        scatter = moments.scatter
        scale = np.sqrt(scatter[a, a]) * np.sqrt(scatter[b, b])
        return row | {
            "n": moments.n,
            "mean_a": moments.mean[a],
            "mean_b": moments.mean[b],
            "covariance": scatter[a, b] / (moments.n - 1) if moments.n > 1 else None,
            "correlation": np.clip(scatter[a, b] / scale, -1, 1) if scale else None,
        }

    return create_local_dataframe(
        spark, map(build_row, *np.triu_indices(len(features))), COVARIANCE_SCHEMA
    )
