"""Resumable sweep that selects the number of clusters by silhouette score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitmap.errors import NoClusteringError
from habitmap.frames import create_local_dataframe
from habitmap.operators import kmeans
from habitmap.operators.points import Points
from habitmap.operators.silhouette import best_scored, squared_silhouettes
from habitmap.plans.model import DEFAULT_SETTINGS
from habitmap.plans.stages import StageCache
from habitmap.plans.training import INIT_ATTEMPTS
from habitmap.sources.tables import write_table

SWEEP_SCHEMA = "k int, centers array<array<double>>, cost double, silhouette double, is_best boolean"


def sweep_k(
    vectors: DataFrame,
    keys: Sequence[str],
    output: str,
    ks: Sequence[int] = DEFAULT_SETTINGS.ks,
    seed: int = DEFAULT_SETTINGS.seed,
) -> DataFrame:
    """Fit and score each k below the number of distinct feature vectors. Return one row per k.

    Each fit is checkpointed under `output` once it is scored, so a restart on the same vectors
    fits only the remaining values of k. The best fit's centres are written to the `best` table.
    """
    stages = StageCache(f"{output}/fits", vectors.select(*keys, "features"), seed)
    fits = {k: fit for k in ks if (fit := stages.load(f"k{k}"))}
    if trials := [kmeans.TrialSpec(k, seed) for k in ks if k not in fits]:
        with Points.of(vectors, keys, seed=seed).cached() as points:
            cohort_summaries = kmeans.summarize_cohorts(points)
            initializations = kmeans.find_starts(
                points, cohort_summaries, trials, INIT_ATTEMPTS, surplus=1
            )
            for completed_fits in kmeans.settle(points, initializations):
                for candidate, score in squared_silhouettes(
                    points, completed_fits
                ).items():
                    k, fit = candidate.name.k, completed_fits[candidate]
                    result = {
                        "centers": fit.centers.tolist(),
                        "cost": fit.cost,
                        "silhouette": score,
                    }
                    fits[k] = stages.save(f"k{k}", result)

    best_k = best_scored({k: fit["silhouette"] for k, fit in fits.items()})
    if best_k is None:
        raise NoClusteringError(f"no k of {tuple(ks)} has a positive silhouette")
    rows = [{"k": k, "is_best": k == best_k} | fits[k] for k in sorted(fits)]
    sweep = create_local_dataframe(vectors.sparkSession, rows, SWEEP_SCHEMA)
    publish_best_centers(sweep, f"{output}/best")
    return sweep


def publish_best_centers(fits: DataFrame, path: str) -> None:
    """Write the `centers` of the fit marked `is_best` as a table of `center_id` and `center`."""
    centers = fits.filter("is_best").select(
        F.posexplode("centers").alias("center_id", "center")
    )
    write_table(centers.coalesce(1), path)
