"""DuckDB SQL equivalents of the `cleaning` queries."""

from habitmap.queries.shared_sql import (
    CLEANED_MEASURES,
    FEATURES,
    HISTORY_FENCES,
    for_each_measure,
    fences,
    known,
    latest_cells,
    outside,
    unpivot_measures,
)

_MISSING_COUNT = for_each_measure(
    "(NOT coalesce(isfinite({m}::DOUBLE), false))::INT", " + "
)
_MEASURE_AUDIT = """
    SELECT '{m}' AS feature, count(*) AS total_rows,
        count(*) FILTER ({m} IS NULL) AS nulls,
        count(*) FILTER (isnan({m}::DOUBLE)) AS nans,
        count(*) FILTER (isinf({m}::DOUBLE)) AS infinities,
        count(*) FILTER (gaps = 1 AND NOT coalesce(isfinite({m}::DOUBLE), false)) AS sole_gap_rows,
        count(*) FILTER (gaps = 0) AS complete_rows,
        min({m}::DOUBLE) FILTER (isfinite({m}::DOUBLE)) AS min_value,
        max({m}::DOUBLE) FILTER (isfinite({m}::DOUBLE)) AS max_value,
        count(DISTINCT {m}) FILTER (isfinite({m}::DOUBLE)) < 2 AS is_constant
    FROM counted"""
MISSING_VALUE_AUDIT = f"""
    WITH counted AS (SELECT *, {_MISSING_COUNT} AS gaps FROM login_activity)
    {for_each_measure(_MEASURE_AUDIT, " UNION ALL ")}"""

_MEDIAN = "(SELECT med FROM fences WHERE feature = '{m}')"
_VALUE_OR_NULL = known("r.{m}")
MEDIAN_FILLED = f"""
    WITH {HISTORY_FENCES}
    SELECT record_id, {for_each_measure(f"coalesce({_VALUE_OR_NULL}, {_MEDIAN}) AS {{m}}")},
        {for_each_measure(f"({_VALUE_OR_NULL} IS NULL AND {_MEDIAN} IS NOT NULL)::INT", " + ")} AS filled
    FROM login_activity r"""

MEASURE_FENCES = f"""
    WITH {HISTORY_FENCES}
    SELECT feature, coalesce(n, 0) AS n, q1, med, q3, lo, hi,
        count(*) FILTER (value < lo) AS below, count(*) FILTER (value > hi) AS above
    FROM {FEATURES} LEFT JOIN fences USING (feature) LEFT JOIN history_values USING (feature)
    GROUP BY ALL"""

_IS_OUTLIER = outside("r.{m}", "{m}")
CLEANED_HISTORY = f"""
    WITH {HISTORY_FENCES}
    SELECT record_id, account_id, login_date, {CLEANED_MEASURES},
        {for_each_measure(f"{_IS_OUTLIER}::INT", " + ")} AS replaced
    FROM login_activity r"""

_OUTLIER_NAMES = for_each_measure(f"CASE WHEN {_IS_OUTLIER} THEN '{{m}}' END")
CLEANED_ARRIVALS = f"""
    WITH {HISTORY_FENCES}
    SELECT delivery_id, record_id, * EXCLUDE (delivery_id, record_id, names),
        list_filter(names, lambda name: name IS NOT NULL) AS replaced_features
    FROM (
        SELECT delivery_id, record_id, {CLEANED_MEASURES}, [{_OUTLIER_NAMES}] AS names
        FROM (SELECT DISTINCT * FROM login_arrivals) r
    )"""

CLEANED_CELLS = f"""
    WITH integers AS (SELECT * FROM ({latest_cells("login_cells")}) WHERE value IS NOT NULL)
    SELECT row_key, qualifier, value AS raw_value, value < lo OR value > hi AS replaced,
        if(replaced, med, value::DOUBLE) AS clean_value
    FROM integers JOIN ({fences("integers", ["qualifier"])}) USING (qualifier)"""

_OUTLIER_COUNT = "count(*) FILTER (value < lo AND NOT isnan(lo) OR value > hi)"
ACCOUNT_FENCES = f"""
    WITH account_values AS ({unpivot_measures("login_activity", "account_id,")})
    SELECT account_id, feature, n, q1, med, q3, lo, hi, {_OUTLIER_COUNT} AS outside
    FROM account_values
    JOIN ({fences("account_values", ["account_id", "feature"])}) USING (account_id, feature)
    GROUP BY ALL"""

ROLLING_FENCES = f"""
    WITH dated AS (
        SELECT * FROM ({unpivot_measures("login_activity", "login_date,")}) WHERE login_date IS NOT NULL
    ),
    windows AS (
        SELECT days.login_date, feature, value
        FROM (SELECT DISTINCT login_date FROM dated) days
        JOIN dated ON dated.login_date BETWEEN days.login_date - 28 AND days.login_date - 1
    )
    SELECT login_date, feature, coalesce(f.n, 0) AS n, q1, med, q3, lo, hi,
        count(value) AS day_values, CASE WHEN f.n > 0 THEN {_OUTLIER_COUNT} END AS outside
    FROM dated LEFT JOIN ({fences("windows", ["login_date", "feature"])}) f
        USING (login_date, feature)
    GROUP BY login_date, feature, f.n, q1, med, q3, lo, hi"""
