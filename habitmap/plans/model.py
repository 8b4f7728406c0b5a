"""The trained profile model, stored as one small JSON document for labelling and scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from habitmap.frames import require_columns, create_local_dataframe
from habitmap.functions.vectors import constant_array
from habitmap.operators.centers import Centers, with_nearest
from habitmap.operators.fences import FENCE_FACTOR, Fence, cleaned_feature_vector
from habitmap.operators.missing import is_complete
from habitmap.operators.pca import VARIANCE_SHARE, Components
from habitmap.operators.profile import STATS_SCHEMA, ThresholdRule, profile_from_stats
from habitmap.operators.scoring import status
from habitmap.storage import read_json, write_json

INCOMPLETE = "incomplete"

Distance = Literal["squared", "euclidean"]
MissingPolicy = Literal["error", "drop", "median"]
InitStrategy = Literal["random", "fixed"]


@dataclass(frozen=True)
class ProfileSettings:
    """The parameters of a profile run.

    Attributes:
        ks: the candidate numbers of clusters.
        seed: the random seed for sampling and center initialization.
        min_density: the minimum cluster size required to get a threshold.
        alpha: the weight in a cluster's threshold, alpha * mean distance + max distance.
        fence_factor: the IQR multiplier that sets the outlier fences beyond the quartiles.
        variance_share: the minimum explained variance ratio of the retained components.
        distance: the distance measure for silhouettes, distances and thresholds.
        missing: how to handle a null, NaN or infinite value: fail the run, drop the row or
            impute the feature's median.
        start: the initialization strategy. "fixed" spaces the initial centers evenly along the
            first component and runs 20 iterations, so the fit can be reproduced by hand.
        spare_points: with random initialization, a k is tried only if there are at least
            k + spare_points distinct points.
    """

    ks: Sequence[int] = tuple(range(2, 10))
    seed: int = 1
    min_density: int = ThresholdRule.min_density
    alpha: float = ThresholdRule.alpha
    fence_factor: float = FENCE_FACTOR
    variance_share: float = VARIANCE_SHARE
    distance: Distance = "squared"
    missing: MissingPolicy = "drop"
    start: InitStrategy = "random"
    spare_points: int = 0

    def __post_init__(self) -> None:
        object.__setattr__(self, "ks", tuple(sorted(set(self.ks))))
        if min(self.ks, default=0) < 2:
            raise ValueError(
                "ks must name one or more numbers of clusters, each at least 2"
            )
        choices = (
            (self.distance, Distance),
            (self.missing, MissingPolicy),
            (self.start, InitStrategy),
        )
        for value, literal_type in choices:
            if value not in get_args(literal_type):
                raise ValueError(f"{value!r} is not one of {get_args(literal_type)}")

    @property
    def rule(self) -> ThresholdRule:
        return ThresholdRule(self.min_density, self.alpha)

    @property
    def squared(self) -> bool:
        return self.distance == "squared"


DEFAULT_SETTINGS = ProfileSettings()


@dataclass(frozen=True)
class Clusters:
    """The best fit's centers and distance statistics, plus the silhouette of every k tried."""

    ks: list[int]
    silhouettes: list[float | None]
    centers: list[list[float]]
    stats: list[dict[str, Any]]

    @property
    def k(self) -> int:
        return len(self.centers)

    @property
    def silhouette(self) -> float:
        return self.silhouettes[self.ks.index(self.k)]


@dataclass(frozen=True)
class ProfileModel:
    """Fitted outlier fences and medians, PCA means and components, centers and thresholds."""

    settings: ProfileSettings
    fences: list[Fence]
    components: Components
    clusters: Clusters

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ProfileModel:
        saved = read_json(spark, path)
        return cls(
            ProfileSettings(**saved["settings"]),
            [Fence(**fence) for fence in saved["fences"]],
            Components(**saved["components"]),
            Clusters(**saved["clusters"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))

    @property
    def features(self) -> list[str]:
        return [fence.feature for fence in self.fences]

    @property
    def centers(self) -> Centers:
        return Centers.numbered(self.clusters.centers)

    def renamed(self, features: Sequence[str]) -> ProfileModel:
        """Return a copy of the model with its features renamed by position."""
        fences = [
            replace(fence, feature=name) for fence, name in zip(self.fences, features)
        ]
        return replace(self, fences=fences)

    def profile(self, spark: SparkSession) -> DataFrame:
        """Return one row per dense cluster, with the best `k` and `silhouettes` ordered by k."""
        stats_df = create_local_dataframe(
            spark, self.clusters.stats, f"center_id int, {STATS_SCHEMA}"
        )
        silhouettes = constant_array(self.clusters.silhouettes).cast("array<double>")
        return (
            profile_from_stats(stats_df, self.centers, self.settings.rule)
            .withColumnRenamed("center_id", "prediction")
            .withColumns({"k": F.lit(self.clusters.k), "silhouettes": silhouettes})
            .coalesce(1)
        )

    def require_features(self, df: DataFrame) -> None:
        """Validate that the input has a numeric column for every model feature."""
        require_columns(df, dict.fromkeys(self.features, NumericType))

    def project(self, df: DataFrame) -> DataFrame:
        """Add PCA `scores`, imputing outliers and missing values with the feature's median."""
        self.require_features(df)
        vectors_df = df.withColumn("_vector", cleaned_feature_vector(self.fences))
        return self.components.project(vectors_df, "_vector").drop("_vector")

    def score(self, df: DataFrame) -> DataFrame:
        """Add `scores`, `prediction`, `center`, `dist`, `threshold` and `status`.

        A row with missing values is marked 'incomplete' and gets nulls, unless the model was
        trained with median imputation. This is a plain projection, so it works on both batch and
        streaming DataFrames.
        """
        is_usable = (
            F.lit(True)
            if self.settings.missing == "median"
            else is_complete(self.features)
        )
        centers = self.centers
        nearest_id = F.col("center_id").cast("int")
        thresholds = {
            cluster["center_id"]: cluster["threshold"]
            for cluster in self.clusters.stats
        }
        scoring_columns = {
            "scores": F.when(nearest_id.isNotNull(), F.col("scores")),
            "prediction": nearest_id,
            "center": centers.vector(),
            "threshold": F.get(
                constant_array([thresholds.get(id) for id in centers.ids]), nearest_id
            ),
        }
        return (
            self.project(df)
            .transform(
                with_nearest, centers, "scores", self.settings.squared, usable=is_usable
            )
            .withColumns(scoring_columns)
            .withColumn(
                "status", F.when(nearest_id.isNull(), INCOMPLETE).otherwise(status())
            )
            .drop("center_id")
        )
