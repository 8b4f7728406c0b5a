"""Train a profile on a wide numeric table: outlier fences, PCA, k-means and thresholds."""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from habitmap import limits
from habitmap.errors import EmptyInputError, NoClusteringError, SchemaError
from habitmap.frames import require_columns
from habitmap.functions.lloyd import Clustering
from habitmap.functions.numbers import finite_or_null, named
from habitmap.operators import kmeans
from habitmap.operators.euclidean_silhouette import estimated_silhouettes
from habitmap.operators.features import get_feature_columns
from habitmap.operators.fences import Fence, cleaned_feature_vector, fit_fences
from habitmap.operators.missing import is_complete, require_complete
from habitmap.operators.moments import cohort_moments
from habitmap.operators.pca import Components, fit_components
from habitmap.operators.points import Candidate, Points
from habitmap.operators.profile import candidate_distance_stats
from habitmap.operators.sampling import Cloud, number_duplicates
from habitmap.operators.silhouette import Scorer, best_scored, squared_silhouettes
from habitmap.plans.model import (
    DEFAULT_SETTINGS,
    Clusters,
    ProfileModel,
    ProfileSettings,
)
from habitmap.sources.tables import write_table

# Random initializations tried on the sample per k; the lowest-cost one is fitted on all points.
INIT_ATTEMPTS = 3

StageRunner = Callable[[str, Callable[[], Any]], Any]


def train(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str] | None = None,
    settings: ProfileSettings = DEFAULT_SETTINGS,
    run_stage: StageRunner = lambda name, compute: compute(),
) -> ProfileModel:
    """Train a profile on any table.

    Args:
        df: the input, which is scanned about four times; cache it if it is expensive to compute.
        keys: the columns that uniquely identify a row. They determine which rows are sampled.
        features: the numeric columns to profile; defaults to all numeric non-key columns.
        run_stage: runs each named stage, and may return a cached result instead.
    """
    features = get_feature_columns(df, keys) if features is None else list(features)
    if not features:
        raise SchemaError("there are no numeric feature columns")
    require_columns(
        df, dict.fromkeys(keys, DataType) | dict.fromkeys(features, NumericType)
    )
    limits.DENSE_FEATURES.require(df.sparkSession, len(features))
    training_df = select_training_rows(df, features, settings)

    def compute_fences() -> list[dict]:
        return [
            asdict(fence)
            for fence in fit_fences(training_df, features, settings.fence_factor)
        ]

    fences = [Fence(**fence) for fence in run_stage("fences", compute_fences)]
    if empty_features := [fence.feature for fence in fences if not fence.n]:
        raise EmptyInputError(
            f"there are no usable values of {', '.join(empty_features)}"
        )

    row_key = F.xxhash64(*map(named, keys or features)).alias("identity")
    vectors_df = training_df.select(
        row_key, cleaned_feature_vector(fences).alias("features")
    )
    components = Components(
        **run_stage(
            "components",
            lambda: asdict(fit_components(vectors_df, settings.variance_share)),
        )
    )
    scores_df = components.project(vectors_df)
    row_key = ["identity"]
    if not keys and not settings.squared:
        # Euclidean silhouettes are estimated on samples, so duplicates need distinct sampling keys.
        scores_df = number_duplicates(scores_df.select("identity", "scores"))
        row_key.append("copy")
    points = Points.of(scores_df, row_key, "scores", settings.seed)
    clusters = run_stage(
        "clusters", lambda: asdict(_cluster(points, components, settings))
    )
    return ProfileModel(settings, fences, components, Clusters(**clusters))


def profile_table(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str] | None,
    output: str,
    settings: ProfileSettings = DEFAULT_SETTINGS,
) -> ProfileModel:
    """Train on any table, write `profile`, and save all model parameters to `model.json`."""
    spark = df.sparkSession
    model = train(df, keys, features, settings)
    write_table(model.profile(spark), f"{output}/profile")
    model.save(spark, model_path(output))
    return model


def model_path(output: str) -> str:
    return f"{output}/model.json"


def cleaned_vectors(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the complete rows with a `features` vector, cleaned using fences fitted on them."""
    complete_df = df.filter(is_complete(features))
    return complete_df.withColumn(
        "features", cleaned_feature_vector(fit_fences(complete_df, features))
    )


def summarize_scores(components: Components) -> Cloud:
    """Summarize PCA scores without a scan, since they are centered and have known variances."""
    scatter = sum(components.variances[: components.kept]) * (components.n - 1)
    return Cloud(components.n, [0.0] * components.kept, scatter)


def get_scorer(settings: ProfileSettings) -> Scorer:
    return squared_silhouettes if settings.squared else estimated_silhouettes


def select_training_rows(
    df: DataFrame, features: Sequence[str], settings: ProfileSettings
) -> DataFrame:
    """Return the training rows according to the configured missing-value policy."""
    if settings.missing == "median":
        return df.withColumns({name: finite_or_null(named(name)) for name in features})
    if settings.missing == "error":
        require_complete(df, features)
    return df.filter(is_complete(features))


def _cluster(
    points: Points, components: Components, settings: ProfileSettings
) -> Clusters:
    """Fit every k in shared passes, and summarize the best fit without refitting it."""
    fit = _fit_with_fixed_init if settings.start == "fixed" else _fit_with_random_init
    with points.cached() as cached_points:
        fits = fit(cached_points, components, settings)
        silhouettes = get_scorer(settings)(cached_points, fits)
        best = best_scored(silhouettes)
        if best is None:
            raise NoClusteringError(f"no k of {settings.ks} has a positive silhouette")
        stats = candidate_distance_stats(
            cached_points, {best: fits[best].centers}, settings.squared
        )
    return Clusters(
        ks=[len(clustering.centers) for clustering in fits.values()],
        silhouettes=[silhouettes[candidate] for candidate in fits],
        centers=fits[best].centers.tolist(),
        stats=[
            cluster | {"threshold": settings.rule.threshold_of(cluster)}
            for cluster in stats[best]
        ],
    )


def _fit_with_random_init(
    points: Points, components: Components, settings: ProfileSettings
) -> dict[Candidate, Clustering]:
    trials = [kmeans.TrialSpec(k, settings.seed) for k in settings.ks]
    summaries = {0: summarize_scores(components)}
    inits = kmeans.find_starts(
        points, summaries, trials, INIT_ATTEMPTS, settings.spare_points
    )
    return kmeans.fit_until_converged(points, inits)


def _fit_with_fixed_init(
    points: Points, components: Components, settings: ProfileSettings
) -> dict[Candidate, Clustering]:
    (moments,) = cohort_moments(points).values()
    pc1_min, pc1_max = moments.low[0], moments.high[0]
    initial_centers = {
        Candidate(k): np.zeros((k, components.kept)) for k in settings.ks
    }
    for centers in initial_centers.values():
        centers[:, 0] = pc1_min + (np.arange(len(centers)) + 0.5) / len(centers) * (
            pc1_max - pc1_min
        )
    return {
        candidate: fit
        for candidate, (fit, _) in kmeans.iterate(points, initial_centers).items()
    }
