import math
from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from habitmap.errors import MissingValuesError
from habitmap.frames import create_local_dataframe
from habitmap.operators import fences, missing
from habitmap.operators.quantiles import (
    QUARTILES,
    column_quantiles,
    group_quantiles,
    rolling_quantiles,
)
from habitmap.queries import cleaning, cleaning_sql
from habitmap.schemas import MEASURES
from habitmap.sources.tables import read_table
from tests import brute_force as brute
from tests.support import assert_same_rows, is_close, collect_rows, run_sql

RNG = np.random.default_rng(11)
EDGE_CASE_SERIES = {
    "crowded": (1e9 + RNG.random(600)).tolist(),
    "neighbouring doubles": (1 + np.arange(600) * 2.0**-52).tolist(),
    "every magnitude": (
        RNG.choice([-1, 1], 600) * 10.0 ** RNG.uniform(-320, 308, 600)
    ).tolist(),
    "mostly one value": [1000.5] * 400 + RNG.normal(1000, 1, 200).tolist(),
    "infinite ends": [-math.inf] * 200 + [math.inf] * 100 + RNG.random(300).tolist(),
    "zeros and gaps": [0.0, -0.0, None, math.nan, 5e-324, -1.0] * 100,
    "one.value": [3.25] + [None] * 599,
    "no `values`": [None, math.nan] * 300,
}


def expected_quartiles(values) -> dict:
    non_missing = [
        value for value in values if value is not None and not math.isnan(value)
    ]
    return {"n": len(non_missing)} | {
        name: brute.midpoint_quantile(non_missing, q) if non_missing else None
        for name, q in QUARTILES.items()
    }


def make_single_column_df(spark, values):
    return create_local_dataframe(spark, [{"x": value} for value in values], "x double")


@pytest.mark.parametrize(
    ("values", "quartiles"),
    [([1, 2, 3, 10], (1.5, 2.5, 6.5)), ([1, 2, 3, 4, 100], (2, 3, 4))],
)
def test_quartiles_use_midpoint_interpolation(spark, values, quartiles):
    (fence,) = fences.fit_fences(make_single_column_df(spark, values), ["x"])
    assert (fence.q1, fence.med, fence.q3) == quartiles


@pytest.mark.parametrize("slices", [8, 1000])
def test_column_quantiles_are_exact_for_edge_cases(spark, slices):
    df = spark.createDataFrame(zip(*EDGE_CASE_SERIES.values()), list(EDGE_CASE_SERIES))
    expected = {
        name: expected_quartiles(values) for name, values in EDGE_CASE_SERIES.items()
    }
    assert column_quantiles(df, list(EDGE_CASE_SERIES), slices=slices) == expected


@pytest.mark.parametrize("slices", [8, 1000])
def test_group_quantiles_are_exact_for_edge_cases(spark, slices):
    rows = [
        {"series": name, "value": x}
        for name, values in EDGE_CASE_SERIES.items()
        for x in values
    ]
    df = create_local_dataframe(spark, rows, "series string, value double")
    groups = collect_rows(group_quantiles(df, ["series"], slices=slices))
    actual = {row.pop("series"): row for row in groups}
    expected = {
        name: expected_quartiles(values) for name, values in EDGE_CASE_SERIES.items()
    }
    assert actual == {
        name: quartiles for name, quartiles in expected.items() if quartiles["n"]
    }


def test_rolling_quantiles_are_exact_after_several_passes(spark):
    days = [
        date(2025, 1, 1) + timedelta(days=int(offset))
        for offset in RNG.integers(0, 9, 600)
    ]
    rows = [
        {"day": day, "value": value}
        for day, value in zip(days, EDGE_CASE_SERIES["crowded"])
    ]
    df = create_local_dataframe(spark, rows, "day date, value double")
    windows = collect_rows(rolling_quantiles(df, [], "day", 3, slices=8))
    assert len(windows) == 11
    for window in windows:
        day = window.pop("day")
        assert window == expected_quartiles(
            r["value"] for r in rows if 1 <= (day - r["day"]).days <= 3
        )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.floats() | st.floats(100, 100.1), max_size=60))
def test_quantiles_of_arbitrary_doubles_match_sort_based_reference(spark, values):
    actual = column_quantiles(make_single_column_df(spark, values), ["x"], slices=4)
    assert is_close(actual["x"], expected_quartiles(values))


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 3, 4, 100], [1, 2, 3, 4, 3]),
        ([1, 2, 3, 4, 7], [1, 2, 3, 4, 7]),
        ([5, 5, 5, 5, 6], [5, 5, 5, 5, 5]),
        ([1, 2, 3, 4, math.inf, math.nan, None], [1, 2, 3, 4, 3, None, None]),
        ([1, *[math.inf] * 8], [1, *[math.inf] * 8]),
        ([None, math.nan], [None, None]),
    ],
    ids=[
        "outlier",
        "on the fence",
        "no spread",
        "gaps",
        "undefined fences",
        "no values",
    ],
)
def test_replaces_only_values_strictly_outside_fences_with_median(
    spark, values, expected
):
    df = make_single_column_df(spark, values)
    cleaned_df = fences.replace_outliers(df, fences.fit_fences(df, ["x"]))
    assert [row.x for row in cleaned_df.collect()] == expected


def test_reports_zero_iqr_features(spark, sample_tables):
    fitted_fences = fences.fit_fences(
        read_table(spark, sample_tables, "login_activity"), MEASURES
    )
    assert fences.zero_iqr_features(fitted_fences) == ["lockouts"]


def test_group_fences_match_sql_for_large_and_small_accounts(spark, awkward_tables):
    activity = read_table(spark, awkward_tables, "login_activity")
    actual = fences.group_fences(activity, "account_id", MEASURES, task_rows=35)
    assert_same_rows(actual, run_sql(awkward_tables, cleaning_sql.ACCOUNT_FENCES))


def test_approximate_quartiles_are_within_rank_error_bound(spark, tables):
    activity = brute.table(tables, "login_activity")
    rows = collect_rows(cleaning.approx_iqr_fences(spark, tables))
    assert [row["feature"] for row in rows] == list(MEASURES)
    for row in rows:
        brute.assert_approximate_fence(row, activity[row["feature"]], error=0.001)


def test_approximate_quartiles_are_null_for_empty_input(spark, empty_tables):
    rows = cleaning.approx_iqr_fences(spark, empty_tables).collect()
    assert rows == [(name, 0, None, None, None, None, None) for name in MEASURES]


def test_strict_audit_error_lists_columns_with_missing_values(spark):
    rows = [{"a": 1, "b": math.nan, "c": math.inf}, {"a": 2, "b": None, "c": 1.0}]
    df = create_local_dataframe(spark, rows, "a bigint, b double, c double")
    with pytest.raises(MissingValuesError, match=r"gaps: b \(2\), c \(1\)"):
        missing.audit_missing_values(df, ["a", "b", "c"], strict=True)
    assert (
        missing.audit_missing_values(df, ["a"], strict=True).first().complete_rows == 2
    )
