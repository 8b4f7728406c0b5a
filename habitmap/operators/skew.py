"""Skew-tolerant joins and per-group operations."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from habitmap.functions import sql
from habitmap.storage import materialize

# Maximum estimated size of a broadcast table.
BROADCAST_BYTES = 64 * 2**20
# A key is hot if it has more than this fraction of the rows, so there are under 10,000 hot keys.
HOT_SHARE = 1e-4
# Number of salt buckets per hot key when the hot lookup rows are too large to broadcast.
SALT_BUCKETS = 256
# Maximum number of rows from one group that a single task processes.
TASK_ROWS = 100_000
# Maximum number of partial aggregates merged per group.
MAX_PARTIALS = 16_384

_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampType)
# Per-row overhead in a join's hash table, in addition to eight bytes per column.
_ROW_OVERHEAD = 32


class GroupSizeSplit(NamedTuple):
    """Rows split by group size. `large` and `large_keys` are None if no group is large."""

    small: DataFrame
    large: DataFrame | None
    large_keys: DataFrame | None


def can_broadcast(table: DataFrame) -> bool:
    """Check whether a materialized or cached table fits within `BROADCAST_BYTES`.

    The estimate includes the actual length of variable-width values such as long strings.
    """
    size_exprs = [str(_ROW_OVERHEAD + 8 * len(table.columns))] + [
        f"zeroifnull(octet_length(string({sql.quoted(field.name)})))"
        for field in table.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    ((size_bytes,),) = table.selectExpr(
        f"zeroifnull(sum({' + '.join(size_exprs)}))"
    ).collect()
    return size_bytes <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough."""
    return F.broadcast(table) if can_broadcast(table) else table


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed `rows` to a materialized `lookup` with at most a few rows per key.

    The whole lookup is broadcast if it is small enough. Otherwise only its hot-key entries are
    broadcast, so that only rows with other keys are shuffled. If the hot-key entries are also too
    large to broadcast, the hot rows use a salted join.
    `how` is inner, left, left_semi or left_anti.
    """
    on = list(on)
    if can_broadcast(lookup):
        return rows.join(F.broadcast(lookup), on, how)

    key_counts = rows.groupBy(F.struct(*on).alias("_hot_key")).count()
    total_rows = key_counts.agg(F.sum("count")).scalar()
    hot_keys = F.broadcast(
        materialize(key_counts.filter(F.col("count") > total_rows * HOT_SHARE))
    )
    is_hot = F.struct(*on) == F.col("_hot_key")
    hot_lookup = materialize(lookup.join(hot_keys, is_hot, "left_semi"))
    hot_joined = _salted_join(
        rows.join(hot_keys, is_hot, "left_semi"), hot_lookup, on, how
    )
    cold_joined = rows.join(hot_keys, is_hot, "left_anti").join(lookup, on, how)
    return hot_joined.unionByName(cold_joined)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    if can_broadcast(lookup):
        return rows.join(F.broadcast(lookup), on, how)
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.hash(F.struct("*").cast("string")), F.lit(SALT_BUCKETS))
    )
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted_rows.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def split_by_size(
    rows: DataFrame, key: str, task_rows: int = TASK_ROWS
) -> GroupSizeSplit:
    """Split rows by whether their group exceeds `task_rows`. `key` must be non-null."""
    group_sizes = rows.groupBy(key).count()
    large_keys = materialize(group_sizes.filter(F.col("count") > task_rows).select(key))
    if large_keys.isEmpty():
        return GroupSizeSplit(rows, None, None)
    small = join_lookup(rows, large_keys, [key], "left_anti")
    return GroupSizeSplit(
        small, join_lookup(rows, large_keys, [key], "left_semi"), large_keys
    )


def without_copies(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate batch or streaming rows by a non-null key. Rows sharing a key must be equal."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    # Spark does no map-side deduplication on streams, so one task would get all of a key's rows.
    pre_deduplicated = (
        rows.mapInArrow(deduplicate_batches, rows.schema) if rows.isStreaming else rows
    )
    return pre_deduplicated.dropDuplicates([key])


def limit_partitions(rows: DataFrame) -> DataFrame:
    """Cap the partition count to bound the number of sketches that one reducer has to merge."""
    return rows.coalesce(MAX_PARTIALS)
