"""Test helpers for building small inputs, running DuckDB queries and comparing results."""

import itertools
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame, SparkSession

from habitmap.frames import create_local_dataframe
from tests import brute_force as brute


class SimulatedCrash(Exception):
    """Raised to simulate a crash at a specific point in a job."""


def crash_on_call(func, call_number: int = 1):
    """Wrap `func` to raise `SimulatedCrash` on call `call_number` (1-based)."""
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedCrash
        return func(*args, **kwargs)

    return wrapper


def make_vector_df(spark: SparkSession, points) -> DataFrame:
    rows = [
        {"id": index, "features": list(point)} for index, point in enumerate(points)
    ]
    return create_local_dataframe(spark, rows, "id bigint, features array<double>")


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def is_close(actual, expected) -> bool:
    if isinstance(expected, dict):
        return all(is_close(actual[name], value) for name, value in expected.items())
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns match in order and rows in any order, with a tolerance for doubles."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    double_cols = [
        field.name for field in expected.schema if "double" in str(field.type)
    ]
    sort_cols = [
        name for name in expected.column_names if name not in double_cols
    ] + double_cols

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(), key=lambda row: [str(row[name]) for name in sort_cols]
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def assert_components(rows: list[dict], points: np.ndarray) -> None:
    """Assert that `rows` match the top PCA components explaining 65% of the variance in `points`."""
    variances, loadings = brute.components(points)
    rows = sorted(rows, key=lambda row: row["component"])
    assert [row["component"] for row in rows] == list(range(1, len(loadings) + 1))
    assert all(row["n"] == len(points) for row in rows if "n" in row)
    assert_allclose([row["variance"] for row in rows], variances[: len(rows)])
    assert_allclose(
        [row["ratio"] for row in rows], variances[: len(rows)] / variances.sum()
    )
    assert_allclose([row["loadings"] for row in rows], loadings, atol=1e-8)


def assert_scored_deliveries(
    scored_df: DataFrame, tables_dir: str, centers: list[list[float]]
) -> None:
    """Assert that every delivery is scored using `centers` and the history's IQR fences and PCA."""
    training_data = brute.measures(
        brute.filter_complete_rows(brute.table(tables_dir, "login_activity"))
    )
    history_scores = brute.pca_scores(training_data)
    brute.assert_converged(history_scores, centers)
    labels, distances = brute.find_nearest_centers(history_scores, centers)
    cluster_distances = [distances[labels == label] for label in range(len(centers))]
    thresholds = [
        float(1.5 * dists.mean() + dists.max()) if len(dists) >= 10 else None
        for dists in cluster_distances
    ]

    arrivals = brute.table(tables_dir, "login_arrivals").drop_duplicates("delivery_id")
    null_fields = dict.fromkeys(["scores", "prediction", "center", "dist", "threshold"])
    expected = {
        delivery_id: null_fields | {"record_id": record_id, "status": "incomplete"}
        for delivery_id, record_id in zip(arrivals.delivery_id, arrivals.record_id)
    }
    complete_arrivals = brute.filter_complete_rows(arrivals)
    points = brute.pca_scores(brute.measures(complete_arrivals), training_data)
    for delivery_id, point, label, dist in zip(
        complete_arrivals.delivery_id,
        points,
        *brute.find_nearest_centers(points, centers),
    ):
        threshold = thresholds[label]
        status = (
            "low_density"
            if threshold is None
            else "anomaly" if dist > threshold else "normal"
        )
        values = point.tolist(), int(label), centers[label], float(dist), threshold
        expected[delivery_id] |= dict(zip(null_fields, values), status=status)

    rows = collect_rows(scored_df)
    assert sorted(row["delivery_id"] for row in rows) == sorted(expected)
    for row in rows:
        assert is_close(row, expected[row["delivery_id"]])


def latest_output_path(spark: SparkSession, label: str) -> str:
    """Return the output directory of the most recent query with this label."""
    output_dirs = Path(spark.conf.get("spark.checkpoint.dir")).glob(
        f"{label}-{'?' * 32}"
    )
    return str(max(output_dirs, key=lambda path: path.stat().st_mtime))
