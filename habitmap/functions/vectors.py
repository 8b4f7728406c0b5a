"""Vector arithmetic on `array<double>` columns.

Spark interprets `zip_with` and `aggregate` element by element, so expressions over a small
constant matrix are unrolled to benefit from code generation. Larger matrices would take too long
to plan, so they are applied in an Arrow UDF instead.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitmap.functions import blocks, sql

MAX_INLINE_TERMS = 160


def is_valid_vector(column: str, dim: int) -> Column:
    """Check that an array has exactly `dim` elements, all finite. The result is never null."""
    vector = sql.quoted(column)
    # array_contains returns null, not false, if the value is absent and any element is null.
    return F.expr(f"""coalesce(
            array_size({vector}) = {dim}
            AND NOT array_contains({vector}, {sql.double(math.nan)})
            AND array_min({vector}) > {sql.double(-math.inf)}
            AND array_max({vector}) < {sql.double(math.inf)},
            false
        )""")


def constant_array(values: ArrayLike) -> Column:
    """Build an array literal from a vector or matrix."""
    return F.expr(sql.doubles(values))


def squared_differences(left: Column, right: Column) -> Column:
    """Return the element-wise squared differences of two vectors. Intended for small DataFrames."""
    return F.zip_with(left, right, lambda x, y: F.pow(x - y, 2))


def squared_distance(column: str, point: ArrayLike) -> Column:
    """Return the squared Euclidean distance from the vector in `column` to a fixed point."""
    coordinates = [f"get({sql.quoted(column)}, {axis})" for axis in range(len(point))]
    return F.expr(_squared_distance_sql(coordinates, point))


def mean_vector(column: str, dim: int) -> Column:
    """Build an aggregate expression for the element-wise mean of a group's vectors."""
    means = (f"avg(get({sql.quoted(column)}, {axis}))" for axis in range(dim))
    return F.expr(f"array({', '.join(means)})")


def with_squared_distances(
    frame: DataFrame, column: str, centers: np.ndarray, output: str
) -> DataFrame:
    """Add an array of squared distances from the vector in `column` to each center."""

    def compute_distances(points: np.ndarray) -> np.ndarray:
        return blocks.squared_distances(points, centers).T

    return _with_matrix_row_values(
        frame, column, centers, _squared_distance_sql, compute_distances, output
    )


def with_projection(
    frame: DataFrame, column: str, origin: np.ndarray, axes: np.ndarray, output: str
) -> DataFrame:
    """Add the projection of the vector in `column` onto `axes`, after subtracting `origin`."""

    def build_projection_sql(coordinates: list[str], axis: np.ndarray) -> str:
        return sql.total(
            f"({x} - {sql.double(offset)}) * {sql.double(weight)}"
            for x, offset, weight in zip(coordinates, origin, axis)
        )

    def project_batch(points: np.ndarray) -> np.ndarray:
        return blocks.project(points, origin, axes)

    return _with_matrix_row_values(
        frame, column, axes, build_projection_sql, project_batch, output
    )


def _squared_distance_sql(coordinates: list[str], point: ArrayLike) -> str:
    return sql.total(
        f"pow({x} - {sql.double(value)}, 2D)" for x, value in zip(coordinates, point)
    )


def _with_matrix_row_values(
    frame: DataFrame,
    column: str,
    matrix: np.ndarray,
    build_sql: Callable[[list[str], np.ndarray], str],
    compute_batch: Callable[[np.ndarray], np.ndarray],
    output: str,
) -> DataFrame:
    """Add one value per matrix row. Invalid vectors produce undefined values but never raise."""
    vector, dim = sql.quoted(column), matrix.shape[1]
    if matrix.size > MAX_INLINE_TERMS:

        @F.arrow_udf("array<double>")
        def apply(vectors: pa.Array) -> pa.Array:
            return blocks.to_list_array(compute_batch(blocks.to_matrix(vectors)))

        valid_vector = F.when(is_valid_vector(column, dim), F.col(vector))
        return frame.withColumn(
            output, apply(valid_vector.otherwise(constant_array([0] * dim)))
        )

    # Non-nullable coordinates avoid a null check per term in the generated code.
    coordinates = [f"_x{axis}" for axis in range(dim)]
    coordinate_exprs = [
        f"coalesce(get({vector}, {axis}), 0D) AS {x}"
        for axis, x in enumerate(coordinates)
    ]
    values_sql = ", ".join(
        sql.force_codegen_split(build_sql(coordinates, row)) for row in matrix
    )
    return frame.selectExpr("*", *coordinate_exprs).selectExpr(
        f"* EXCEPT ({', '.join(coordinates)})",
        f"cast(array({values_sql}) AS array<double>) AS {output}",
    )
