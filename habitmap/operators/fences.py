"""Detect and replace outliers using interquartile range (IQR) fences.

A value is an outlier if it is strictly below q1 - factor * IQR or strictly above
q3 + factor * IQR. Null and NaN count as missing, never as outliers; infinities are treated like
any other value.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmap.frames import create_local_dataframe
from habitmap.functions import sql
from habitmap.functions.numbers import measure, named
from habitmap.operators.quantiles import (
    QUARTILES,
    column_quantiles,
    group_quantiles,
    rolling_quantiles,
    sorted_array_quantile,
)
from habitmap.operators.skew import (
    TASK_ROWS,
    join_lookup,
    split_by_size,
    limit_partitions,
)
from habitmap.storage import materialize, read_json, write_json

# IQR multiplier for the distance from the quartiles to the fences, as in Tukey's box plot.
FENCE_FACTOR = 1.5
FENCE_COLUMNS = ("feature", "n", "q1", "med", "q3", "lo", "hi")
FENCE_SCHEMA = (
    "feature string, n bigint, q1 double, med double, q3 double, lo double, hi double"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Fence:
    """Quartiles and outlier bounds for one feature.

    If the feature has no values, these are None and nothing is flagged as an outlier.
    """

    feature: str
    n: int
    q1: float | None = None
    med: float | None = None
    q3: float | None = None
    lo: float | None = None
    hi: float | None = None

    @classmethod
    def around(
        cls, feature: str, n: int, q1: float, med: float, q3: float, factor: float
    ) -> Fence:
        return (
            cls(feature, n, q1, med, q3, **fence_bounds(q1, q3, factor))
            if n
            else cls(feature, 0)
        )

    @property
    def below(self) -> str:
        """SQL predicate for values below the lower fence."""
        return _is_below(sql.quoted(self.feature), sql.double(self.lo))

    @property
    def above(self) -> str:
        """SQL predicate for values above the upper fence."""
        return f"{sql.measure(self.feature)} > {sql.double(self.hi)}"

    @property
    def outside(self) -> str:
        return f"({self.below} OR {self.above})"


def _is_below(value: str, lo: str) -> str:
    # Two infinite quartiles make the bounds NaN, which Spark orders above every number.
    return f"({value} < {lo} AND NOT isnan({lo}))"


# Expects rows with a non-NaN `value` and their group's `lo` and `hi` bounds.
_IS_OUTLIER = f"({_is_below('value', 'lo')} OR value > hi)"


def fence_bounds(
    q1: float | Column, q3: float | Column, factor: float = FENCE_FACTOR
) -> dict:
    """Return the `lo` and `hi` bounds for quartiles given as numbers or columns."""
    margin = (q3 - q1) * factor
    return {"lo": q1 - margin, "hi": q3 + margin}


def with_fence_bounds(quartiles: DataFrame, factor: float = FENCE_FACTOR) -> DataFrame:
    return quartiles.withColumns(fence_bounds(F.col("q1"), F.col("q3"), factor))


def fit_fences(
    frame: DataFrame, features: Sequence[str], factor: float = FENCE_FACTOR
) -> list[Fence]:
    """Compute exact fences for each feature over all rows."""
    fences = [
        Fence.around(feature, **stats, factor=factor)
        for feature, stats in column_quantiles(frame, features).items()
    ]
    if zero_iqr := zero_iqr_features(fences):
        log.info(
            "IQR is 0, so every value but the median is an outlier: %s",
            ", ".join(zero_iqr),
        )
    return fences


def zero_iqr_features(fences: Sequence[Fence]) -> list[str]:
    """Return the features with zero IQR, which become constant after outlier replacement."""
    return [fence.feature for fence in fences if fence.n and fence.q1 == fence.q3]


def save_fences(spark: SparkSession, fences: Sequence[Fence], path: str) -> None:
    write_json(spark, path, [asdict(fence) for fence in fences])


def load_fences(spark: SparkSession, path: str) -> list[Fence]:
    return [Fence(**fields) for fields in read_json(spark, path)]


def replace_outliers(frame: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Replace outliers with the feature's median.

    Adds `replaced` and `replaced_features`: the count and names of the features changed per row.
    """
    exprs = {
        fence.feature: f"if({fence.outside}, {sql.double(fence.med)}, {sql.measure(fence.feature)})"
        for fence in fences
    }
    exprs["replaced"] = sql.total(f"if({fence.outside}, 1, 0)" for fence in fences)
    cleaned_cols = {name: F.expr(expr) for name, expr in exprs.items()}
    return frame.withColumns(
        cleaned_cols | {"replaced_features": outlier_feature_names(fences)}
    )


def outlier_feature_names(fences: Sequence[Fence]) -> Column:
    """Return an array column with the names of each row's outlier features."""
    name_exprs = [
        f"if({fence.outside}, {sql.string(fence.feature)}, NULL)" for fence in fences
    ]
    return F.expr(f"array_compact(array({', '.join(name_exprs)}))")


def cleaned_feature_vector(fences: Sequence[Fence]) -> Column:
    """Assemble a feature vector, replacing outliers and missing values with the median."""

    def build_clean_expr(fence: Fence) -> str:
        value = sql.quoted(fence.feature)
        in_bounds = (
            f"{value} >= {sql.double(fence.lo)} AND {value} <= {sql.double(fence.hi)}"
        )
        return sql.force_codegen_split(
            f"if({in_bounds}, {value}, {sql.double(fence.med)})"
        )

    return F.expr(f"array({', '.join(map(build_clean_expr, fences))})")


def count_outliers(
    frame: DataFrame, fences: Sequence[Fence], keys: Sequence[str] = ()
) -> DataFrame:
    """Count `rows`, `missing` values and outliers (`below`, `above`) per group and feature."""
    feature_structs = ", ".join(f"""struct(
            {sql.string(fence.feature)} AS feature,
            count(*) AS rows,
            count(*) - count({sql.measure(fence.feature)}) AS missing,
            count(*) FILTER (WHERE {fence.below}) AS below,
            count(*) FILTER (WHERE {fence.above}) AS above
        )""" for fence in fences)
    counts_df = frame.groupBy(*keys).agg(
        F.expr(f"array({feature_structs}) AS features")
    )
    return counts_df.select(*keys, F.inline("features"))


def fence_report(frame: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Return one row per fence, with counts of the values below and above its bounds."""
    fences_df = create_local_dataframe(
        frame.sparkSession, map(asdict, fences), FENCE_SCHEMA
    )
    report_df = count_outliers(frame, fences).join(F.broadcast(fences_df), "feature")
    return report_df.select(*FENCE_COLUMNS, "below", "above")


def approximate_fences(
    frame: DataFrame,
    features: Sequence[str],
    rank_error: float,
    keys: Sequence[str] = (),
    factor: float = FENCE_FACTOR,
) -> DataFrame:
    """Estimate fences from the finite values of a batch or streaming DataFrame in one pass.

    The quartiles come from mergeable sketches, and their ranks are off by at most `rank_error` * n.
    """
    # Reserve half of the error budget for the difference between the two quantile definitions.
    accuracy = round(2 / rank_error)
    probabilities = sql.doubles(list(QUARTILES.values()))
    feature_structs = ", ".join(f"""struct(
            {sql.string(name)} AS feature,
            count(*) FILTER (WHERE {sql.is_finite(name)}) AS n,
            percentile_approx(double({sql.quoted(name)}), {probabilities}, {accuracy})
                FILTER (WHERE {sql.is_finite(name)}) AS estimates
        )""" for name in features)
    input_df = frame if frame.isStreaming else limit_partitions(frame)
    quartiles = (
        input_df.groupBy(*keys)
        .agg(F.expr(f"array({feature_structs}) AS features"))
        .select(*keys, F.inline("features"))
        .withColumns(
            {name: F.get("estimates", index) for index, name in enumerate(QUARTILES)}
        )
    )
    return with_fence_bounds(quartiles, factor).select(*keys, *FENCE_COLUMNS)


def group_fences(
    frame: DataFrame,
    key: str,
    features: Sequence[str],
    factor: float = FENCE_FACTOR,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Compute exact fences and the outlier count (`outside`) per non-null key and feature.

    Small groups are sorted within a single task after one shuffle. Large groups use the
    distributed quantile search, which spreads them across all tasks.
    """
    small_df, large_df, _ = split_by_size(
        frame.filter(F.col(key).isNotNull()), key, task_rows
    )
    values = F.col("values")
    quartiles = (
        small_df.repartition(key)
        .groupBy(key)
        .agg(
            *[
                F.sort_array(F.collect_list(measure(name))).alias(name)
                for name in features
            ]
        )
        .unpivot(key, [named(name) for name in features], "feature", "values")
        .withColumn("n", F.array_size(values).cast("bigint"))
        .filter(F.col("n") > 0)
        .withColumns(
            {name: sorted_array_quantile(values, q) for name, q in QUARTILES.items()}
        )
    )
    outliers = F.expr(f"filter(values, value -> {_IS_OUTLIER})")
    fences = with_fence_bounds(quartiles, factor).select(
        key, *FENCE_COLUMNS, F.array_size(outliers).cast("bigint").alias("outside")
    )
    if large_df is None:
        return fences
    long_df = _unpivot_features(large_df, key, features)
    large_fences = with_fence_bounds(group_quantiles(long_df, [key, "index"]), factor)
    return fences.union(
        _count_group_outliers(long_df, large_fences, key, features).select(
            fences.columns
        )
    )


def rolling_fences(
    frame: DataFrame,
    date_col: str,
    features: Sequence[str],
    window_days: int,
    factor: float = FENCE_FACTOR,
) -> DataFrame:
    """Compute each date's exact fences from the preceding `window_days` and count its outliers."""
    long_df = _unpivot_features(
        frame.filter(F.col(date_col).isNotNull()), date_col, features
    )
    fences = with_fence_bounds(
        rolling_quantiles(long_df, ["index"], date_col, window_days), factor
    )
    return (
        _count_group_outliers(long_df, fences, date_col, features)
        .withColumn("outside", F.when(F.col("n").isNotNull(), F.col("outside")))
        .fillna({"n": 0})
        .select(
            date_col, *FENCE_COLUMNS, F.col("judged").alias("day_values"), "outside"
        )
    )


def replace_group_outliers(
    values_df: DataFrame, keys: Sequence[str], factor: float = FENCE_FACTOR
) -> DataFrame:
    """Check each `value` against its group's fences, adding `replaced` and `clean_value`."""
    fences = materialize(with_fence_bounds(group_quantiles(values_df, keys), factor))
    value = measure("value")
    is_outlier = value.isNotNull() & F.expr(_IS_OUTLIER)
    return join_lookup(values_df, fences, keys, "left").select(
        *values_df.columns,
        is_outlier.alias("replaced"),
        F.when(is_outlier, F.col("med")).otherwise(value).alias("clean_value"),
    )


def _unpivot_features(frame: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Unpivot features to long format, with the key, the feature's `index` and its `value`."""
    value_exprs = ", ".join(map(sql.measure, features))
    return frame.select(
        key, F.expr(f"posexplode(array({value_exprs})) AS (index, value)")
    )


def _count_group_outliers(
    long_df: DataFrame, fences: DataFrame, key: str, features: Sequence[str]
) -> DataFrame:
    """Count non-null values (`judged`) and outliers (`outside`) per key and `feature`.

    Each result row also includes its fences, if any.
    """
    join_keys = [key, "index"]
    fences = materialize(fences)
    return (
        join_lookup(long_df, fences.select(*join_keys, "lo", "hi"), join_keys, "left")
        .groupBy(*join_keys)
        .agg(
            F.count("value").alias("judged"),
            F.count_if(F.expr(_IS_OUTLIER)).alias("outside"),
        )
        .join(fences, join_keys, "left")
        .withColumn("feature", F.get(F.lit(list(features)), F.col("index")))
    )
