"""DuckDB SQL equivalents of the `components` queries that do not require eigenvectors."""

from itertools import combinations_with_replacement

from habitmap.queries.shared_sql import (
    CLEANED_MEASURES,
    for_each_measure,
    fences,
    unpivot_measures,
)
from habitmap.schemas import MEASURES

_PAIRWISE_STATS = " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n,
        avg({a}) AS mean_a, avg({b}) AS mean_b, covar_samp({a}, {b}) AS covariance,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM cleaned""" for a, b in combinations_with_replacement(MEASURES, 2)
)
MEASURE_COVARIANCES = f"""
    WITH complete AS (
        SELECT * FROM login_activity WHERE {for_each_measure("isfinite({m}::DOUBLE)", " AND ")}
    ),
    fences AS MATERIALIZED ({fences(f"({unpivot_measures('complete')})")}),
    cleaned AS MATERIALIZED (SELECT {CLEANED_MEASURES} FROM complete r)
    {_PAIRWISE_STATS}"""
