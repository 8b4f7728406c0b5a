"""DataFrame utilities."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from habitmap.errors import SchemaError
from habitmap.session import unless_set

# Let AQE coalesce cached aggregates, which otherwise keep every shuffle partition, however small.
_ADAPTIVE_CACHING = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame of model parameters. Arrow makes it a local relation of known size."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), ddl_to_arrow_schema(schema))
    )


def pinned(per_cluster_df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with at most one row per centre on the driver for cheap reuse."""
    return per_cluster_df.sparkSession.createDataFrame(per_cluster_df.toArrow())


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` until the context exits. Lost partitions are recomputed from lineage."""
    with unless_set(frame.sparkSession, _ADAPTIVE_CACHING):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` with an explicit count, so AQE cannot coalesce compute-heavy groups."""
    num_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(num_partitions, *keys)


def require_columns(
    frame: DataFrame, expected_types: Mapping[str, type[DataType]]
) -> None:
    """Raise `SchemaError` if any expected column is missing or has the wrong type."""
    actual_types = {field.name: field.dataType for field in frame.schema}
    errors = [
        (
            f"{name} is {actual_types[name].simpleString()}, not {expected_type.__name__}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, expected_type in expected_types.items()
        if not isinstance(actual_types.get(name), expected_type)
    ]
    if errors:
        raise SchemaError("; ".join(errors))
