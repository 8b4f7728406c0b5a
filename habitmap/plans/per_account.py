"""Train a separate profile for each account, using only that account's history.

A typical account has at most a few thousand rows and is trained in a single task. Shared accounts
can hold a large part of the table and are trained in distributed passes. Size only determines where
the work runs: both paths use the same sampling, initialization, attempts and tolerances, and
produce the same result.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitmap.errors import ConvergenceError
from habitmap.functions import blocks
from habitmap.functions.numbers import measure
from habitmap.operators import kmeans
from habitmap.operators.fences import FENCE_SCHEMA, Fence
from habitmap.operators.groups import fit_groups
from habitmap.operators.missing import is_complete
from habitmap.operators.moments import Moments, cohort_moments
from habitmap.operators.pca import COMPONENT_SCHEMA, Components
from habitmap.operators.points import Block, Candidate, Points, sampling_hash_sql
from habitmap.operators.profile import STATS, STATS_SCHEMA, candidate_distance_stats
from habitmap.operators.quantiles import QUARTILES, group_quantiles, sorted_quantile
from habitmap.operators.silhouette import best_scored, squared_silhouettes
from habitmap.operators.skew import TASK_ROWS
from habitmap.plans.model import DEFAULT_SETTINGS, ProfileSettings
from habitmap.plans.training import INIT_ATTEMPTS, summarize_scores
from habitmap.schemas import MEASURES
from habitmap.sources.tables import write_table

_MODEL_SCHEMA = (
    f"fences array<struct<{FENCE_SCHEMA}>>, mean array<double>, "
    f"components array<struct<{COMPONENT_SCHEMA}>>, settled boolean, "
    "silhouettes map<int, double>, silhouette double, "
    f"clusters array<struct<center_id int, {STATS_SCHEMA}, center array<double>>>"
)


class _Sweep(NamedTuple):
    """An account's sweep over k: whether all fits converged, silhouettes and the best clusters."""

    settled: bool
    silhouettes: dict[int, float] | None = None
    silhouette: float | None = None
    clusters: list[dict] | None = None


@dataclass(frozen=True)
class _AccountModel:
    """An account's model, with None for any stage that could not be fitted on its rows."""

    fences: list[Fence]
    components: Components | None = None
    sweep: _Sweep | None = None

    def as_rows(self) -> list[dict]:
        row = {"fences": [vars(fence) for fence in self.fences]}
        if self.components:
            retained_components = self.components.rows()[: self.components.kept]
            row |= {"mean": self.components.mean, "components": retained_components}
        return [row | self.sweep._asdict() if self.sweep else row]


def profile_accounts(
    activity_df: DataFrame,
    output_dir: str,
    settings: ProfileSettings = DEFAULT_SETTINGS,
    features: Sequence[str] = MEASURES,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Train on each account's complete rows, and return one row per account and dense cluster.

    Writes the tables `models`, `fences`, `components` and `profiles` under `output_dir`, plus
    `unprofiled`, which lists each account without a profile and the reason.
    """
    if (settings.distance, settings.missing, settings.start) != (
        "squared",
        "drop",
        "random",
    ):
        raise ValueError(
            "accounts are profiled with the default distance, missing and start only"
        )
    account_activity_df = activity_df.filter(F.col("account_id").isNotNull())
    training_df = account_activity_df.filter(is_complete(features)).select(
        "account_id",
        "record_id",
        F.array(*map(measure, features)).alias("features"),
        F.expr(sampling_hash_sql(["record_id"], settings.seed)).alias("draw"),
    )
    fit_local = partial(_train_in_task, features=features, settings=settings)
    fit_distributed = partial(_train_across_tasks, features=features, settings=settings)
    fitted_df = fit_groups(
        training_df, "account_id", fit_local, fit_distributed, _MODEL_SCHEMA, task_rows
    )
    models_df = write_table(fitted_df, f"{output_dir}/models")

    write_table(
        models_df.select("account_id", F.inline("fences")), f"{output_dir}/fences"
    )
    components_df = models_df.select("account_id", F.inline("components"), "mean").drop(
        "kept"
    )
    write_table(components_df, f"{output_dir}/components")
    write_table(
        _unprofiled_accounts(account_activity_df, models_df, settings),
        f"{output_dir}/unprofiled",
    )
    clusters_df = models_df.select(
        "account_id",
        F.inline("clusters"),
        F.array_size("clusters").alias("k"),
        "silhouette",
    )
    prediction = F.col("center_id").alias("prediction")
    profiles_df = settings.rule.apply(clusters_df).select(
        "account_id", prediction, *STATS, "center", "threshold", "k", "silhouette"
    )
    return write_table(profiles_df, f"{output_dir}/profiles")


def _unprofiled_accounts(
    activity_df: DataFrame, models_df: DataFrame, settings: ProfileSettings
) -> DataFrame:
    reason = (
        F.when(F.col("fences").isNull(), "no complete rows")
        .when(F.col("mean").isNull(), "no variance")
        .when(~F.col("settled"), "k-means did not settle")
        .when(F.col("silhouette").isNull(), "no positive silhouette")
        .when(
            F.array_max("clusters.density") < settings.min_density, "no dense cluster"
        )
    )
    accounts_df = (
        activity_df.select("account_id")
        .distinct()
        .join(models_df, "account_id", "left")
    )
    return accounts_df.select("account_id", reason.alias("reason")).dropna()


def _train_in_task(
    account: pa.Table, features: Sequence[str], settings: ProfileSettings
) -> list[dict]:
    account = account.sort_by("record_id")
    values = blocks.to_matrix(account["features"])
    sorted_values = np.sort(values, axis=0)
    quartiles = [sorted_quantile(sorted_values, q).tolist() for q in QUARTILES.values()]
    fences = [
        Fence.around(name, len(values), *feature_quartiles, settings.fence_factor)
        for name, *feature_quartiles in zip(features, *quartiles)
    ]
    cleaned = _replace_outliers(values, fences)
    moments = Moments.of(cleaned)
    if not moments.scatter.any():
        return _AccountModel(fences).as_rows()
    components = Components.from_moments(moments, settings.variance_share)
    scores = Block(
        0,
        np.asfortranarray(_project_scores(cleaned, components)),
        account["draw"].to_numpy(),
    )
    inits = kmeans.initialize_centers_in_block(
        scores, summarize_scores(components), *_init_params(settings)
    )
    return _AccountModel(
        fences, components, _run_sweeps(scores, inits).get(0)
    ).as_rows()


def _train_across_tasks(
    rows: DataFrame, cohorts: int, features: Sequence[str], settings: ProfileSettings
) -> list[list[dict]]:
    values_df = rows.select("cohort", F.posexplode("features").alias("index", "value"))
    fences = [[] for _ in range(cohorts)]
    for cohort, index, *stats in sorted(
        group_quantiles(values_df, ["cohort", "index"]).collect()
    ):
        fences[cohort].append(
            Fence.around(features[index], *stats, settings.fence_factor)
        )

    def to_cleaned_points(rows: DataFrame) -> Points:
        points = Points.of(rows, ["record_id"], seed=settings.seed, by_cohort=True)
        return points.transformed(
            lambda block: _replace_outliers(block.points, fences[block.cohort])
        )

    components = {
        cohort: Components.from_moments(moments, settings.variance_share)
        for cohort, moments in cohort_moments(
            to_cleaned_points(rows), range(cohorts)
        ).items()
        if moments.scatter.any()
    }
    nonconstant_points = to_cleaned_points(
        rows.filter(F.col("cohort").isin(list(components)))
    )
    scores = nonconstant_points.transformed(
        lambda block: _project_scores(block.points, components[block.cohort])
    )
    sweeps = _run_sweeps_across_tasks(scores, components, settings)
    return [
        _AccountModel(
            fences[cohort], components.get(cohort), sweeps.get(cohort)
        ).as_rows()
        for cohort in range(cohorts)
    ]


def _run_sweeps_across_tasks(
    scores: Points, components: dict[int, Components], settings: ProfileSettings
) -> dict[int, _Sweep]:
    summaries = {cohort: summarize_scores(pca) for cohort, pca in components.items()}
    with scores.cached() as points:
        return _run_sweeps(
            points, kmeans.find_starts(points, summaries, *_init_params(settings))
        )


def _init_params(settings: ProfileSettings) -> tuple[list[kmeans.TrialSpec], int, int]:
    """Return the trials, attempts per trial and number of distinct points required beyond k."""
    trials = [kmeans.TrialSpec(k, settings.seed) for k in settings.ks]
    return trials, INIT_ATTEMPTS, max(settings.spare_points, 1)


def _run_sweeps(
    points: Points | Block, inits: Mapping[Candidate, kmeans.Initialization]
) -> dict[int, _Sweep]:
    """Run all fits to convergence, score them, and summarize the best fit for each cohort."""
    fits = {}
    with suppress(ConvergenceError):
        for converged_fits in kmeans.settle(points, inits):
            fits |= converged_fits
    unconverged_cohorts = {candidate.cohort for candidate in inits.keys() - fits.keys()}
    scores_by_cohort = defaultdict(dict)
    for candidate, silhouette in sorted(squared_silhouettes(points, fits).items()):
        scores_by_cohort[candidate.cohort][candidate] = silhouette
    best_centers = {
        c: fits[c].centers
        for c in map(best_scored, scores_by_cohort.values())
        if c is not None
    }

    sweeps = {}
    for best, stats in candidate_distance_stats(points, best_centers).items():
        scores, centers = scores_by_cohort[best.cohort], best_centers[best].tolist()
        clusters = [
            cluster | {"center": centers[cluster["center_id"]]} for cluster in stats
        ]
        scores_by_k = {candidate.name.k: score for candidate, score in scores.items()}
        sweeps[best.cohort] = _Sweep(True, scores_by_k, scores[best], clusters)
    return sweeps | dict.fromkeys(unconverged_cohorts, _Sweep(settled=False))


def _replace_outliers(values: np.ndarray, fences: Sequence[Fence]) -> np.ndarray:
    lo, med, hi = np.array([(fence.lo, fence.med, fence.hi) for fence in fences]).T
    return np.where((values < lo) | (values > hi), med, values)


def _project_scores(cleaned: np.ndarray, components: Components) -> np.ndarray:
    return blocks.project(cleaned, components.mean, components.loadings)
