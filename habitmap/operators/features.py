"""Build the wide feature table used as input to a profile."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from habitmap.functions.dates import utc_date
from habitmap.functions.numbers import finite_or_null

EVENT_TYPES = ("click", "error", "purchase", "signup", "view")


def get_feature_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the names of the numeric non-key columns, in schema order."""
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in keys]


def build_user_day_features(
    events: DataFrame, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Aggregate events by user and day.

    Each event type gets a `_count` of events and a `_sum` of finite values. Events of any other
    type are counted in `other_count`.
    """
    is_tz_aware = isinstance(events.schema["ts"].dataType, TimestampType)
    day = utc_date(F.col("ts")) if is_tz_aware else F.to_date("ts")
    type_col = F.col("event_type")
    value = finite_or_null(F.col("value"))
    aggs = []
    for name in event_types:
        aggs.append(F.count_if(type_col == name).alias(f"{name}_count"))
        aggs.append(
            F.zeroifnull(F.sum(F.when(type_col == name, value))).alias(f"{name}_sum")
        )
    other_count = F.count("*") - F.count_if(type_col.isin(*event_types))
    return (
        events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("user_id", day.alias("event_date"))
        .agg(*aggs, other_count.alias("other_count"))
    )


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, tagging each row with its `source`."""
    tagged_dfs = [
        df.select(F.lit(name).alias("source"), "*") for name, df in sources.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
