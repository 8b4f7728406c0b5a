"""Principal component analysis (mean-centred, unscaled) from moments aggregated in Spark."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from itertools import accumulate
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmap.errors import EmptyInputError, NoVarianceError
from habitmap.frames import create_local_dataframe
from habitmap.functions.vectors import squared_distance, with_projection
from habitmap.operators.moments import Moments, map_group_moments, vector_moments
from habitmap.storage import read_json, write_json

# Minimum cumulative explained variance ratio of the retained components.
VARIANCE_SHARE = 0.65

COMPONENT_SCHEMA = (
    "component int, n bigint, variance double, ratio double, cumulative double, kept boolean, "
    "loadings array<double>"
)


@dataclass(frozen=True)
class Components:
    """A fitted PCA model: all variances (descending) and unit loadings of retained components."""

    n: int
    mean: list[float]
    variances: list[float]
    loadings: list[list[float]]

    @classmethod
    def from_moments(
        cls, moments: Moments | None, share: float = VARIANCE_SHARE
    ) -> Components:
        """Fit PCA, retaining the fewest leading components that explain `share` of the variance."""
        if moments is None:
            raise EmptyInputError("there are no usable rows")
        if not moments.scatter.any():
            raise NoVarianceError("all usable rows are equal")
        variances, eigenvectors = np.linalg.eigh(moments.scatter / (moments.n - 1))
        variances = variances[::-1].clip(min=0)
        num_components = components_needed(
            (variances / variances.sum()).tolist(), share
        )
        loadings = normalize_signs(eigenvectors.T[::-1][:num_components])
        return cls(
            moments.n, moments.mean.tolist(), variances.tolist(), loadings.tolist()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Components:
        return cls(**read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))

    @property
    def kept(self) -> int:
        return len(self.loadings)

    @property
    def ratios(self) -> list[float]:
        total = sum(self.variances)
        return [variance / total for variance in self.variances]

    @property
    def score_names(self) -> list[str]:
        return [f"PC{number}" for number in range(1, self.kept + 1)]

    def score_columns(self) -> list[Column]:
        """Expand the `scores` array into one column per component."""
        return [
            F.get("scores", index).alias(name)
            for index, name in enumerate(self.score_names)
        ]

    def project(self, vectors: DataFrame, column: str = "features") -> DataFrame:
        """Add a `scores` column with each vector's projection onto the retained components."""
        mean = np.array(self.mean)
        loadings = np.array(self.loadings)
        return with_projection(vectors, column, mean, loadings, "scores")

    def residual(self, column: str = "features") -> Column:
        """Return the squared error of reconstructing a vector from its `scores`."""
        total = squared_distance(column, self.mean)
        explained = squared_distance("scores", [0] * self.kept)
        return F.greatest(total - explained, F.lit(0.0))

    def rows(self) -> list[dict[str, Any]]:
        """Return one `COMPONENT_SCHEMA` row per component. Loadings are null unless retained."""
        variance_stats = zip(self.variances, self.ratios, accumulate(self.ratios))
        return [
            {
                "component": index + 1,
                "n": self.n,
                "variance": variance,
                "ratio": ratio,
                "cumulative": cumulative,
                "kept": index < self.kept,
                "loadings": self.loadings[index] if index < self.kept else None,
            }
            for index, (variance, ratio, cumulative) in enumerate(variance_stats)
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(spark, self.rows(), COMPONENT_SCHEMA)


def components_needed(ratios: list[float], share: float = VARIANCE_SHARE) -> int:
    """Return the number of components needed to explain `share` of the variance (at least 1)."""
    return 1 + sum(explained < share for explained in accumulate(ratios[:-1]))


def normalize_signs(loadings: np.ndarray) -> np.ndarray:
    """Flip row signs so the largest-magnitude entry is positive, using the first on a tie."""
    magnitudes = np.abs(loadings)
    max_indices = (magnitudes >= magnitudes.max(axis=1, keepdims=True) - 1e-12).argmax(
        axis=1
    )
    return loadings * np.sign(loadings[np.arange(len(loadings)), max_indices])[:, None]


def fit_components(vectors: DataFrame, share: float = VARIANCE_SHARE) -> Components:
    """Fit PCA on the `features` column in a single pass."""
    return Components.from_moments(vector_moments(vectors), share)


def retained_component_rows(
    moments: Moments | None, share: float = VARIANCE_SHARE
) -> list[dict]:
    """Return the retained component rows, or no rows given fewer than two distinct vectors."""
    try:
        return [
            row for row in Components.from_moments(moments, share).rows() if row["kept"]
        ]
    except (EmptyInputError, NoVarianceError):
        return []


def group_components(
    vectors: DataFrame, key: str, share: float = VARIANCE_SHARE
) -> DataFrame:
    """Fit PCA on `features` per group and return retained components as `COMPONENT_SCHEMA` rows."""
    return map_group_moments(
        vectors,
        key,
        lambda moments: retained_component_rows(moments, share),
        COMPONENT_SCHEMA,
    )
