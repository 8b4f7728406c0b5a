"""Exact midpoint quantiles by iterative histogram refinement, without sorting the data.

Quantile q of n sorted values is the mean of those at positions floor(q(n-1)) and ceil(q(n-1)).
Neither `percentile` nor `percentile_approx` uses this definition, and the former holds an entire
group in memory.

The first pass builds a histogram with the count, minimum and maximum of each bin. Cumulative
counts locate the bin containing a target position. If that bin has one distinct value, the search
is complete; integer values up to a few hundred resolve in this first pass. Otherwise the bin
becomes a *bracket*, and the next pass counts only the values inside it, in finer bins (*slices*).
Every pass is a `groupBy` with partial aggregation, so skewed groups or repeated values cannot
overload a task.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitmap.frames import ddl_to_arrow_schema, spread
from habitmap.functions import sql
from habitmap.functions.dates import explode_date_range
from habitmap.functions.numbers import measure
from habitmap.functions.vectors import constant_array
from habitmap.operators.skew import join_lookup
from habitmap.storage import materialize

QUARTILES = {"q1": 0.25, "med": 0.5, "q3": 0.75}

# Significant bits used for first-pass binning, giving a relative bin width under 1%.
BIN_BITS = 8
# Refinement passes group by distinct value when a bracket has at most this many values.
SLICES = 32_768
# Larger brackets use fewer slices, so partial aggregation greatly reduces each task's output.
WIDE_SLICES = 2048
# Slice budget per pass. With many unresolved brackets, each gets fewer and needs more passes.
COLLECTED_SLICES = 2**21


class _Bracket(NamedTuple):
    """An inclusive range [`low`, `high`] containing `size` values of a column."""

    column: str
    low: float
    high: float
    size: int


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    slices: int = SLICES,
) -> dict[str, dict[str, float | None]]:
    """Compute the count `n` and the named quantiles for each column, ignoring null and NaN.

    Only bins containing a target position are collected to the driver. Refinement passes scan
    only the columns with unresolved quantiles.
    """
    values = _unpivot_values(df, map(sql.measure, columns))
    binned_df = values.withColumn("bin", _coarse_bin(F.col("value")))
    histograms = _collect_bins(binned_df, columns, _target_positions(quantiles))
    counts = {column: bins["n"].iloc[0].item() for column, bins in histograms.items()}
    searches = {
        (column, position): _find_bracket(column, histograms[column], position)
        for column, n in counts.items()
        for q in quantiles.values()
        for position in _quantile_positions(q, n)
    }
    while brackets := sorted({b for b, _ in searches.values() if b.low < b.high}):
        num_slices = min(slices, max(COLLECTED_SLICES // len(brackets), 2))
        bracket_offsets = defaultdict(list)
        for bracket, position in searches.values():
            bracket_offsets[bracket].append(position)
        positions = F.array(*(constant_array(bracket_offsets[b]) for b in brackets))[
            F.col("series")
        ]
        histograms = _collect_bins(
            _assign_slices(df, brackets, num_slices), brackets, positions
        )
        for search_key, (bracket, position) in searches.items():
            if bracket in histograms:
                searches[search_key] = _find_bracket(
                    bracket.column, histograms[bracket], position
                )

    def get_quantile(column: str, q: float) -> float | None:
        if column not in counts:
            return None
        return sum(
            searches[column, pos][0].low / 2
            for pos in _quantile_positions(q, counts[column])
        )

    return {
        column: {"n": counts.get(column, 0)}
        | {name: get_quantile(column, q) for name, q in quantiles.items()}
        for column in columns
    }


def group_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    slices: int = SLICES,
) -> DataFrame:
    """Return one row per group with the count `n` and the named quantiles of `value`.

    Supports any number and size of groups, as none are collected to the driver. Keys must not
    be null.
    """
    binned_df = _assign_bins(values)
    bins_df = binned_df.groupBy(*keys, "bin").agg(*_bin_aggregates())
    brackets_df = _initial_brackets(bins_df, keys, quantiles)
    resolved_df = _narrow_brackets(
        brackets_df, keys, slices, lambda df: join_lookup(binned_df, df, [*keys, "bin"])
    )
    return _interpolate_midpoints(resolved_df, keys, quantiles)


def rolling_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    day: str,
    days: int,
    quantiles: Mapping[str, float] = QUARTILES,
    slices: int = SLICES,
) -> DataFrame:
    """Compute `group_quantiles` for each date over the preceding `days` days, excluding that date.

    Initial brackets come from daily histograms. Each window is joined only to the values inside
    its brackets.
    """
    binned_df = _assign_bins(values)
    daily_df = binned_df.groupBy(*keys, day, "bin").agg(*_bin_aggregates())
    initial_df = _window_brackets(daily_df, keys, day, days, quantiles)
    keys = [*keys, day]
    join_keys = [*keys, "bin"]

    def join_values(brackets_df: DataFrame) -> DataFrame:
        exploded_df = brackets_df.withColumn("window_day", F.col(day)).withColumn(
            day, explode_date_range(F.col(day), -days, -1)
        )
        matched_df = join_lookup(
            binned_df, exploded_df.select(join_keys).distinct(), join_keys, "left_semi"
        )
        # Pre-aggregate duplicate values, since the join fans each row out to up to `days` windows.
        counts_df = matched_df.groupBy(*join_keys, "value").agg(
            F.sum("copies").alias("copies")
        )
        return join_lookup(counts_df, exploded_df, join_keys).withColumn(
            day, F.col("window_day")
        )

    return _interpolate_midpoints(
        _narrow_brackets(initial_df, keys, slices, join_values), keys, quantiles
    )


def sorted_quantile(values: np.ndarray, q: float) -> np.ndarray:
    """Return the midpoint quantile of each sorted column, for a group held in a single task."""
    lower, upper = _quantile_positions(q, len(values))
    return values[lower] / 2 + values[upper] / 2


def sorted_array_quantile(values: Column, q: float) -> Column:
    """Return the midpoint quantile of a sorted array column. Only suitable for small groups."""
    position = (F.array_size(values) - 1) * q
    lower, upper = (
        F.get(values, func(position).cast("int")) for func in (F.floor, F.ceil)
    )
    return lower / 2 + upper / 2


def _coarse_bin(value: Column) -> Column:
    """Compute a bin label from a value's most significant bits using Veltkamp splitting."""
    scaled = value * 2.0**-64  # Prevent overflow in the product below.
    product = scaled * (2.0 ** (53 - BIN_BITS) + 1)
    return F.nanvl(product - (product - scaled), value)


def _slice_label(
    value: Column, low: Column, high: Column, size: Column, slices: int
) -> Column:
    """Return a value's slice within its bracket. Small brackets use one per distinct value."""
    slice_index = F.rint((value - low) / (high - low) * min(slices, WIDE_SLICES))
    return F.when(size <= slices, value).otherwise(slice_index)


def _bin_aggregates() -> list[Column]:
    return [
        *map(F.expr, ["sum(copies) AS size", "min(value) AS low", "max(value) AS high"])
    ]


def _quantile_positions(q: float, n: int) -> tuple[int, int]:
    return math.floor(q * (n - 1)), math.ceil(q * (n - 1))


def _unpivot_values(df: DataFrame, series: Iterable[str]) -> DataFrame:
    unpivoted_df = df.selectExpr(
        f"posexplode(array({', '.join(series)})) AS (series, value)"
    )
    return unpivoted_df.where("value IS NOT NULL").withColumn("copies", F.lit(1))


def _assign_slices(
    df: DataFrame, brackets: Sequence[_Bracket], slices: int
) -> DataFrame:
    """Return the values inside each bracket, with the bracket index and slice label."""

    def mask_out_of_range(bracket: _Bracket) -> str:
        value = f"double({sql.quoted(bracket.column)})"
        in_range = f"{value} >= {sql.double(bracket.low)} AND {value} <= {sql.double(bracket.high)}"
        return f"if({in_range}, {value}, NULL)"

    values = _unpivot_values(df, map(mask_out_of_range, brackets))
    bounds = constant_array([(b.low, b.high, b.size) for b in brackets])[
        F.col("series")
    ]
    return values.withColumn(
        "bin", _slice_label(F.col("value"), bounds[0], bounds[1], bounds[2], slices)
    )


def _collect_bins(values: DataFrame, labels: Sequence, positions: Column) -> dict:
    """Collect the bins containing any of `positions`, in ascending order, keyed by series label."""
    bins_df = _with_offsets_and_total(
        values.groupBy("series", "bin").agg(*_bin_aggregates()).drop("bin"), ["series"]
    )
    has_target = F.exists(
        positions, lambda pos: (pos - F.col("start")).between(0, F.col("size") - 1)
    )
    target_bins = bins_df.where(has_target).toArrow().to_pandas()
    return {
        labels[series]: rows
        for series, rows in target_bins.sort_values("start").groupby("series")
    }


def _find_bracket(
    column: str, bins: pd.DataFrame, position: int
) -> tuple[_Bracket, int]:
    """Return the bin containing `position` and the position's offset within that bin."""
    index = bins["start"].searchsorted(position, side="right") - 1
    *bracket, start = (
        bins[name].iloc[index].item() for name in ("low", "high", "size", "start")
    )
    return _Bracket(column, *bracket), position - start


def _assign_bins(values: DataFrame) -> DataFrame:
    valid_df = values.withColumn("value", measure("value")).where(
        F.col("value").isNotNull()
    )
    return valid_df.withColumns(
        {"bin": _coarse_bin(F.col("value")), "copies": F.lit(1)}
    )


def _initial_brackets(
    bins_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Find the bins containing the lower and upper positions of each quantile, per group."""
    searches = F.posexplode(_target_positions(quantiles)).alias("search", "position")
    return _filter_enclosing_bins(
        _with_offsets_and_total(bins_df, keys).select("*", searches)
    )


def _target_positions(quantiles: Mapping[str, float]) -> Column:
    """Build an array column with the `_quantile_positions` of every quantile over `n` values."""
    max_index = F.col("n") - 1
    return F.array(
        *(func(max_index * q) for q in quantiles.values() for func in (F.floor, F.ceil))
    )


def _with_offsets_and_total(bins_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _with_start_offset(bins_df, keys).withColumn(
        "n", F.sum("size").over(Window.partitionBy(*keys))
    )


def _window_brackets(
    daily_df: DataFrame,
    keys: Sequence[str],
    day: str,
    days: int,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the `_initial_brackets` of every rolling window from daily histograms.

    Windows are processed in periods of `days` consecutive dates, so each bin is replicated to at
    most two periods rather than to every window that contains it.
    """
    schema = (
        f"{daily_df.select(*keys, day).schema.toDDL()}, n bigint, search int, bin double, "
        "size bigint, low double, high double, position bigint"
    )
    arrow_schema = ddl_to_arrow_schema(schema)

    def search_period(table: pa.Table) -> pa.Table:
        group = {key: table[key][0].as_py() for key in keys}
        start_day = table["first"][0].as_py()
        table = table.sort_by("bin")
        bin_days, rows = table["number"].to_numpy(), []
        for epoch_day in range(start_day, start_day + days):
            window = table.filter(
                (bin_days >= epoch_day - days) & (bin_days < epoch_day)
            )
            rows += [
                group | {day: epoch_day} | row
                for row in _search_window(window, quantiles)
            ]
        return pa.Table.from_pylist(rows, arrow_schema)

    epoch_day = F.unix_date(day)
    periods = F.sequence(F.floor((epoch_day + 1) / days), F.floor(epoch_day / days) + 1)
    return (
        daily_df.select(
            "*", epoch_day.alias("number"), F.explode(periods).alias("period")
        )
        .withColumn("first", F.col("period") * days)
        .transform(spread, *keys, "first")
        .groupBy(*keys, "first")
        .applyInArrow(search_period, schema)
    )


def _search_window(bins: pa.Table, quantiles: Mapping[str, float]) -> Iterator[dict]:
    """Yield the bracket for each target position. Bin labels must be ascending and may repeat."""
    labels, sizes, lows, highs = (
        bins[name].to_numpy() for name in ("bin", "size", "low", "high")
    )
    offsets = np.append(0, sizes.cumsum())
    if not (n := int(offsets[-1])):
        return
    for search_id, position in enumerate(
        pos for q in quantiles.values() for pos in _quantile_positions(q, n)
    ):
        label = labels[offsets.searchsorted(position, side="right") - 1]
        start = labels.searchsorted(label)
        end = labels.searchsorted(label, side="right")
        yield {
            "n": n,
            "search": search_id,
            "bin": label,
            "size": offsets[end] - offsets[start],
            "low": lows[start:end].min(),
            "high": highs[start:end].max(),
            "position": position - offsets[start],
        }


def _with_start_offset(bins_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bins_df.withColumn("start", F.sum("size").over(window) - F.col("size"))


def _filter_enclosing_bins(bins_df: DataFrame) -> DataFrame:
    shifted_df = bins_df.withColumn(
        "position", F.col("position") - F.col("start")
    ).drop("start")
    return shifted_df.where(F.col("position").between(0, F.col("size") - 1))


def _narrow_brackets(
    brackets_df: DataFrame,
    keys: Sequence[str],
    slices: int,
    join_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Refine each bracket to one distinct value. `join_values` joins it to its bin's values."""
    low, high, size, value = map(F.col, ("low", "high", "size", "value"))
    brackets_df = materialize(brackets_df)
    unresolved_df = brackets_df.where(low < high)
    max_size = unresolved_df.agg(F.max(size)).first()[0]
    if max_size is None:
        return brackets_df
    bins_df = (
        join_values(unresolved_df)
        .where(value.between(low, high))
        .withColumn("slice", _slice_label(value, low, high, size, slices))
        .groupBy(*keys, "n", "search", "position", "bin", "slice")
        .agg(*_bin_aggregates())
        .drop("slice")
    )
    narrowed_df = _filter_enclosing_bins(_with_start_offset(bins_df, [*keys, "search"]))
    if max_size > slices:
        narrowed_df = _narrow_brackets(narrowed_df, keys, slices, join_values)
    return brackets_df.where(low == high).unionByName(narrowed_df)


def _interpolate_midpoints(
    resolved_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    return resolved_df.groupBy(*keys, "n").agg(
        *[
            F.sum(
                F.when(F.floor(F.col("search") / 2) == index, F.col("low") / 2)
            ).alias(name)
            for index, name in enumerate(quantiles)
        ]
    )
