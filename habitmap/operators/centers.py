"""Cluster centre sets and nearest-centre assignment.

Centres are compiled into the query as literals, so assignment is a plain projection: it needs no
join or shuffle, and also works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitmap import limits
from habitmap.functions import sql
from habitmap.functions.vectors import is_valid_vector, with_squared_distances

_NEAREST_FIELDS = {"center_id": "bigint", "dist": "double"}
_SECOND_NEAREST_FIELDS = {"second_id": "bigint", "second_dist": "double"}


@dataclass(frozen=True)
class Centers:
    """Cluster centres: ids in ascending order, with one row of `points` per id."""

    ids: Sequence[int]
    points: np.ndarray

    @classmethod
    def numbered(cls, points: ArrayLike) -> Centers:
        """Create centres with sequential ids starting at 0."""
        points = np.asarray(points, dtype=float)
        return cls(range(len(points)), points)

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def width(self) -> int:
        return self.points.shape[1]

    @property
    def id_sql(self) -> str:
        """The ids as a SQL array expression."""
        return f"cast(array({', '.join(map(str, self.ids))}) AS array<bigint>)"

    def vector(self, center_id: str = "center_id") -> Column:
        """Look up a centre's coordinates by the id in the given column."""
        vectors = f"cast({sql.doubles(self.points)} AS array<array<double>>)"
        return F.expr(
            f"get({vectors}, int(array_position({self.id_sql}, {center_id})) - 1)"
        )


def collect_center_rows(frame: DataFrame) -> list[dict]:
    """Collect a table of centres to the driver, enforcing the limit on the number of centres."""
    rows = frame.limit(limits.CENTERS.of(frame.sparkSession) + 1).collect()
    limits.CENTERS.require(frame.sparkSession, len(rows))
    return [row.asDict() for row in rows]


def collect_center_sets(table: DataFrame, width: int) -> dict[str, Centers]:
    """Collect valid centres by set name from a table of `center_set`, `center_id` and `center`."""
    rows = collect_center_rows(table.filter(is_valid_vector("center", width)))
    rows.sort(key=lambda row: (row["center_set"], row["center_id"]))
    center_sets = {}
    for name, set_rows in groupby(rows, lambda row: row["center_set"]):
        ids, points = zip(*[(row["center_id"], row["center"]) for row in set_rows])
        center_sets[name] = Centers(ids, np.array(points))
    return center_sets


def center_set(table: DataFrame, name: str, width: int) -> Centers:
    """Return the named centre set, or an empty set if it has no valid centres."""
    center_sets = collect_center_sets(table.filter(F.col("center_set") == name), width)
    return center_sets.get(name, Centers((), np.empty((0, width))))


def filter_valid_vectors(
    frame: DataFrame, width: int, column: str = "features"
) -> DataFrame:
    """Return the rows whose vector consists of exactly `width` finite numbers."""
    return frame.filter(is_valid_vector(column, width))


def assign(
    frame: DataFrame, centers: Centers, column: str = "features", squared: bool = True
) -> DataFrame:
    """Like `with_nearest`, but drop rows that cannot be assigned to a centre."""
    valid_rows = (
        filter_valid_vectors(frame, centers.width, column)
        if centers
        else frame.filter("false")
    )
    return with_nearest(valid_rows, centers, column, squared, usable=F.lit(True))


def with_nearest(
    frame: DataFrame,
    centers: Centers,
    column: str = "features",
    squared: bool = True,
    runner_up: bool = False,
    usable: Column | None = None,
) -> DataFrame:
    """Add `center_id` and `dist` of the nearest centre; ties go to the lowest id.

    `runner_up` also adds `second_id` and `second_dist` for the second-nearest centre. Rows that
    fail the `usable` predicate, by default those with an invalid vector, get nulls.
    """
    field_types = _NEAREST_FIELDS | (_SECOND_NEAREST_FIELDS if runner_up else {})
    if not centers:
        return frame.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in field_types.items()}
        )

    temp_columns = {
        "_least": "array_min(_all)",
        "_first": "int(array_position(_all, _least))",
    }
    ranked_exprs = [("_first", "_least")]
    if runner_up:
        temp_columns["_next"] = "get(sort_array(_all), 1)"
        # On a tie, the second-nearest centre is the next one at the same distance.
        temp_columns["_skip"] = "if(_next = _least, _first, 0)"
        remaining_distances = f"slice(_all, _skip + 1, {len(centers)})"
        ranked_exprs.append(
            (f"_skip + int(array_position({remaining_distances}, _next))", "_next")
        )
    fields_sql = ", ".join(
        f"get({centers.id_sql}, {position} - 1), {distance if squared else f'sqrt({distance})'}"
        for position, distance in ranked_exprs
    )
    # Emit the result from a generator to block predicate pushdown. Otherwise, each downstream
    # filter would recompute all distances.
    result_sql = f"inline_outer(if(_usable, array(struct({fields_sql})), NULL)) AS ({', '.join(field_types)})"
    return (
        frame.withColumn(
            "_usable",
            is_valid_vector(column, centers.width) if usable is None else usable,
        )
        .transform(with_squared_distances, column, centers.points, "_all")
        .selectExpr("*", *[f"{expr} AS {name}" for name, expr in temp_columns.items()])
        .selectExpr(f"* EXCEPT (_usable, _all, {', '.join(temp_columns)})", result_sql)
    )
