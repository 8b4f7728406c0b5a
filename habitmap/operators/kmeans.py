"""Distributed k-means, with any number of fits sharing each pass over the points.

Spark ML fits one k at a time, does not accept initial centres, and gives results that depend on
the partitioning. Here a sweep over eight values of k, ten restarts or hundreds of large groups
share a single pass per iteration. Initial centres are first run to convergence on a small sample,
after which a fit usually needs only one or two passes over all points.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitmap.errors import ConvergenceError, TooFewPointsError
from habitmap.frames import ddl_to_arrow_schema, create_local_dataframe
from habitmap.functions import lloyd
from habitmap.functions.blocks import to_matrix
from habitmap.functions.lloyd import Clustering
from habitmap.operators.centers import Centers
from habitmap.operators.groups import fit_groups
from habitmap.operators.moments import cohort_moments
from habitmap.operators.points import Block, Candidate, Points
from habitmap.operators.sampling import (
    SAMPLE_SIZE,
    Cloud,
    most_frequent_points,
    build_coreset,
    coreset_weights,
    weighted_points,
)
from habitmap.operators.skew import TASK_ROWS

ITERATIONS = 20
# A fit has converged once another iteration would reduce its cost by less than this fraction.
TOLERANCE = 0.002
# Samples are cheap to iterate on, so they use a much tighter tolerance.
SAMPLE_TOLERANCE = 2e-5

CLUSTER_SCHEMA = "center_id bigint, center array<double>, density bigint, cost double"
RESTART_SCHEMA = "seed int, centers array<array<double>>, densities array<bigint>, cost double, is_best boolean"
_START_SCHEMA = "cohort int, k int, seed bigint, centers array<array<double>>, picks array<array<double>>"


class TrialSpec(NamedTuple):
    """The cluster count and seed for one randomly initialized fit."""

    k: int
    seed: int

    def random(self) -> np.random.Generator:
        return np.random.default_rng([self.k, self.seed % 2**64])


class Initialization(NamedTuple):
    """Initial centres, plus the same number of distinct points for reseeding empty clusters."""

    centers: np.ndarray
    spares: np.ndarray


def assess(
    points: Points | Block, centers: Mapping[Candidate, np.ndarray]
) -> dict[Candidate, Clustering]:
    """Assign all points to each candidate's centres and aggregate per cluster, in one pass."""
    totals = points.evaluate(lloyd.cluster_totals, centers)
    return {
        candidate: Clustering(
            coords, totals.get(candidate, np.zeros((len(coords), coords.shape[1] + 2)))
        )
        for candidate, coords in centers.items()
    }


def iterate(
    points: Points,
    starts: Mapping[Candidate, np.ndarray],
    max_iterations: int = ITERATIONS,
    min_shift: float = 0.0,
) -> dict[Candidate, tuple[Clustering, int]]:
    """Run Lloyd's algorithm from `starts` and return each candidate's fit and iteration count.

    A candidate stops after the first iteration in which no centre moves farther than
    `min_shift`. Centres of empty clusters are left unchanged.
    """
    results, converged = {}, set()
    centers = dict(starts)
    for iteration in range(max_iterations + 1):
        for candidate, clustering in assess(points, centers).items():
            shift = np.sqrt(clustering.squared_shifts.max())
            if candidate in converged or iteration == max_iterations:
                results[candidate] = clustering, iteration
            elif shift == 0:
                results[candidate] = clustering, iteration + 1
            elif shift <= min_shift:
                converged.add(candidate)
            centers[candidate] = clustering.means
        centers = {
            candidate: coords
            for candidate, coords in centers.items()
            if candidate not in results
        }
    return {candidate: results[candidate] for candidate in starts}


def find_starts(
    points: Points,
    clouds: Mapping[int, Cloud],
    trials: Sequence[TrialSpec],
    attempts: int = 1,
    surplus: int = 0,
) -> dict[Candidate, Initialization]:
    """Choose initial centres per cohort and trial: the lowest-cost of `attempts` fits on a sample.

    A trial is skipped for any cohort with fewer than k + `surplus` distinct points.
    """
    arrow_schema = ddl_to_arrow_schema(_START_SCHEMA)

    def initialize_cohort(sample: pa.Table) -> pa.Table:
        rows = [
            {"cohort": sample["cohort"][0].as_py(), **trial._asdict()}
            | {"centers": start.centers.tolist(), "picks": start.spares.tolist()}
            for trial, start in _initialize_from_sample(
                *weighted_points(sample), trials, attempts, surplus
            ).items()
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    def collect_initializations(sample: DataFrame) -> dict[Candidate, Initialization]:
        return {
            Candidate(TrialSpec(row.k, row.seed), row.cohort): Initialization(
                np.array(row.centers), np.array(row.picks)
            )
            for row in sample.groupBy("cohort")
            .applyInArrow(initialize_cohort, _START_SCHEMA)
            .collect()
        }

    if not trials or not clouds:
        return {}
    starts = collect_initializations(build_coreset(points, clouds))
    # A sample can miss rare points, so only a full scan can confirm that a cohort has too few.
    largest_trial = max(trials)
    if retry_cohorts := {
        cohort for cohort in clouds if Candidate(largest_trial, cohort) not in starts
    }:
        starts = (
            collect_initializations(
                most_frequent_points(points, retry_cohorts, largest_trial.k + surplus)
            )
            | starts
        )
    return dict(sorted(starts.items()))


def initialize_centers_in_block(
    block: Block,
    cohort_stats: Cloud,
    trials: Sequence[TrialSpec],
    attempts: int = 1,
    surplus: int = 0,
) -> dict[Candidate, Initialization]:
    """Compute the same initial centres as `find_starts` for a cohort held in a single task."""
    weights = coreset_weights(block, cohort_stats)
    sample = lloyd.distinct(block.points[weights > 0], weights[weights > 0])
    starts = _initialize_from_sample(*sample, trials, attempts, surplus)
    if max(trials) not in starts:
        vectors, counts = lloyd.distinct(block.points)
        top_indices = np.sort(
            np.argsort(-counts, kind="stable")[: max(trials).k + surplus]
        )
        starts = (
            _initialize_from_sample(
                vectors[top_indices], counts[top_indices], trials, attempts, surplus
            )
            | starts
        )
    return {Candidate(trial, block.cohort): starts[trial] for trial in sorted(starts)}


def _initialize_from_sample(
    vectors: np.ndarray,
    weights: np.ndarray,
    trials: Sequence[TrialSpec],
    attempts: int,
    surplus: int,
) -> dict[TrialSpec, Initialization]:
    """Return each trial's lowest-cost initialization, if the weighted sample has enough points."""
    seed_points = {}
    for trial in (trial for trial in trials if trial.k + surplus <= len(vectors)):
        rng = trial.random()
        seed_points[trial] = [
            lloyd.init_kmeans_plus_plus(vectors, weights, k, rng)
            for k in [trial.k] * attempts
        ]
    refined = lloyd.refine_initial_centers(
        vectors, weights, [*chain(*seed_points.values())], SAMPLE_TOLERANCE
    )
    starts = {}
    for trial, trial_results in zip(seed_points, batched(refined, attempts)):
        centers, costs = zip(*trial_results)
        starts[trial] = Initialization(
            centers[lloyd.argmin_with_tolerance(np.array(costs))], seed_points[trial][0]
        )
    return starts


def settle(
    points: Points | Block,
    starts: Mapping[Candidate, Initialization],
    tolerance: float = TOLERANCE,
) -> Iterator[dict[Candidate, Clustering]]:
    """Run k-means over all points, yielding the newly converged fits after each pass.

    A converged fit has no empty clusters, and its centres are in lexicographic order.
    """
    centers = {candidate: start.centers for candidate, start in starts.items()}
    for _ in range(lloyd.MAX_ITERATIONS):
        if not centers:
            return
        fits = assess(
            points,
            {c: lloyd.sort_lexicographically(coords) for c, coords in centers.items()},
        )
        converged = {c: fit for c, fit in fits.items() if fit.is_settled(tolerance)}
        centers = {
            c: fit.moved_on(starts[c].spares)
            for c, fit in fits.items()
            if c not in converged
        }
        yield converged
    raise ConvergenceError(
        f"k-means did not settle within {lloyd.MAX_ITERATIONS} iterations"
    )


def fit_until_converged(
    points: Points, starts: Mapping[Candidate, Initialization]
) -> dict[Candidate, Clustering]:
    fits = {
        c: fit for converged in settle(points, starts) for c, fit in converged.items()
    }
    return {candidate: fits[candidate] for candidate in starts}


def summarize_cohorts(points: Points) -> dict[int, Cloud]:
    """Return the size, mean and scatter of a single cohort of points, or an empty dict if none."""
    return {
        cohort: Cloud.from_moments(moments)
        for cohort, moments in cohort_moments(points).items()
    }


def refine_centers(
    vectors: DataFrame,
    start: Centers,
    max_iterations: int = ITERATIONS,
    min_shift: float = 1e-4,
) -> DataFrame:
    """Run k-means over all `features` from the given centres.

    Returns one row per centre, with the iteration count in `rounds`.
    """
    rows = []
    if start:
        with Points.of(vectors).cached() as points:
            fits = iterate(
                points, {Candidate("given"): start.points}, max_iterations, min_shift
            )
        clustering, num_iterations = fits[Candidate("given")]
        rows = [
            row | {"rounds": num_iterations} for row in _cluster_rows(start, clustering)
        ]
    return create_local_dataframe(
        vectors.sparkSession, rows, f"{CLUSTER_SCHEMA}, rounds int"
    )


def refine_on_sample(
    vectors: DataFrame,
    keys: Sequence[str],
    start: Centers,
    sample_size: int = 4 * SAMPLE_SIZE,
) -> DataFrame:
    """Run k-means on a sample from `start`, then compute density and cost over all `n` rows.

    Scans the vectors three times regardless of the iteration count, and caches nothing.
    """
    spark = vectors.sparkSession
    schema = f"{CLUSTER_SCHEMA}, n bigint"
    if not start:
        return create_local_dataframe(spark, [], schema)

    def fit_sample(sample: pa.Table) -> pa.Table:
        fit = lloyd.run_lloyd_iterations(
            *weighted_points(sample), start.points, lloyd.MAX_ITERATIONS
        )
        return pa.table({"centers": [fit.centers.tolist()]})

    points = Points.of(vectors, keys)
    centers = start.points
    if cohort_stats := summarize_cohorts(points):
        sample = build_coreset(points, cohort_stats, sample_size).groupBy("cohort")
        for fit_row in sample.applyInArrow(
            fit_sample, "centers array<array<double>>"
        ).collect():
            centers = np.array(fit_row.centers)
    (clustering,) = assess(points, {Candidate("fitted"): centers}).values()
    rows = [
        row | {"n": sum(clustering.densities)}
        for row in _cluster_rows(start, clustering)
    ]
    return create_local_dataframe(spark, rows, schema)


def fit_with_restarts(
    vectors: DataFrame, keys: Sequence[str], k: int, seeds: Sequence[int]
) -> DataFrame:
    """Fit k clusters once per seed. `is_best` marks the lowest cost; ties go to the lowest seed."""
    with Points.of(vectors, keys).cached() as points:
        starts = find_starts(
            points, summarize_cohorts(points), [TrialSpec(k, seed) for seed in seeds]
        )
        if not starts:
            raise TooFewPointsError(f"fewer than {k} distinct vectors")
        fits = {
            candidate.name.seed: fit
            for candidate, fit in fit_until_converged(points, starts).items()
        }
    min_cost = min(fit.cost for fit in fits.values())
    best_seed = min(
        seed for seed, fit in fits.items() if fit.cost <= min_cost * (1 + 1e-9)
    )
    rows = [
        {
            "seed": seed,
            "centers": fit.centers.tolist(),
            "densities": fit.densities,
            "cost": fit.cost,
            "is_best": seed == best_seed,
        }
        for seed, fit in fits.items()
    ]
    return create_local_dataframe(vectors.sparkSession, rows, RESTART_SCHEMA)


def refine_per_group(
    vectors: DataFrame,
    key: str,
    start: Centers,
    max_iterations: int = ITERATIONS,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Run k-means per group from shared initial centres. Returns one row per group and centre."""

    def fit_local(group: pa.Table) -> list[dict]:
        fit = lloyd.run_lloyd_iterations(
            to_matrix(group["features"]), None, start.points, max_iterations
        )
        return _cluster_rows(start, fit)

    def fit_distributed(df: DataFrame, num_cohorts: int) -> list[list[dict]]:
        starts = {
            Candidate("given", cohort): start.points for cohort in range(num_cohorts)
        }
        with Points.of(df, by_cohort=True).cached() as points:
            fits = iterate(points, starts, max_iterations)
        return [_cluster_rows(start, fit) for fit, _ in fits.values()]

    input_df = vectors.select(key, "features").filter(F.lit(len(start) > 0))
    return fit_groups(
        input_df, key, fit_local, fit_distributed, CLUSTER_SCHEMA, task_rows
    )


def _cluster_rows(start: Centers, clustering: Clustering) -> list[dict]:
    columns = (
        start.ids,
        clustering.centers.tolist(),
        clustering.densities,
        clustering.costs,
    )
    return [
        dict(zip(("center_id", "center", "density", "cost"), row))
        for row in zip(*columns)
    ]
