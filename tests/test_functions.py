import math

import numpy as np
from numpy.testing import assert_array_equal

from habitmap.functions import blocks, lloyd, sql
from habitmap.operators import kmeans
from habitmap.operators.points import Block, Candidate
from habitmap.operators.silhouette import squared_silhouettes
from tests import brute_force as brute


def test_strings_round_trip_as_sql_literals(spark):
    strings = [
        "",
        "login:badge.swipes",
        "it's",
        "\\n",
        "a\nb",
        "${env:HOME}",
        "é 五",
        "`--",
    ]
    assert list(spark.range(1).selectExpr(*map(sql.string, strings)).first()) == strings


def test_numbers_round_trip_as_sql_literals(spark):
    numbers = [0.1, -1 / 3, 5e-324, 1e308, 7, math.inf, -math.inf, math.nan]
    actual, null_value = (
        spark.range(1).selectExpr(sql.doubles(numbers), sql.double(None)).first()
    )
    assert_array_equal(actual, numbers)
    assert null_value is None


def test_empty_and_long_sum_expressions_parse(spark):
    sum_exprs = [sql.total(["id"] * count) for count in (0, 160, 1024)]
    assert spark.range(1, 2).selectExpr(*sum_exprs).first() == (0, 160, 1024)


def test_distance_ties_resolve_to_first_center():
    distances = np.random.default_rng(1).integers(0, 200, (300, 500)).astype(float)
    indices, min_distances = blocks.argmin_and_min(distances)
    assert_array_equal(indices, distances.argmin(axis=0))
    assert_array_equal(min_distances, distances.min(axis=0))


def test_batched_kmeans_fits_converge_when_a_cluster_becomes_empty():
    # With these initial centers and k=3, the middle cluster loses both members in the second iteration.
    rows = np.array([0, *[4.9] * 50, 10, 29, *[31] * 50, 50])[:, None]
    points, weights = lloyd.distinct(rows)
    initializations = [points[[0, 2, 5, 3][:k]] for k in (2, 3, 4)]
    batched_fits = list(
        lloyd.refine_initial_centers(points, weights, initializations, 1e-3)
    )
    block = Block(0, rows, np.zeros(len(rows)))
    for initial_centers, (centers, cost) in zip(
        initializations, batched_fits, strict=True
    ):
        assert_array_equal(
            centers,
            next(
                lloyd.refine_initial_centers(points, weights, [initial_centers], 1e-3)
            )[0],
        )
        assert math.isclose(cost, brute.cost(rows, centers))
        fits = kmeans.fit_until_converged(
            block, {Candidate("fit"): kmeans.Initialization(centers, initial_centers)}
        )
        (fit,), (score,) = fits.values(), squared_silhouettes(block, fits).values()
        assert len(fit.centers) == len(initial_centers)
        brute.assert_converged(rows, fit.centers)
        labels, _ = brute.find_nearest_centers(rows, fit.centers)
        assert math.isclose(score, brute.silhouettes(rows, labels).mean())
