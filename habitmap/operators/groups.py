"""Fit one model per group, for any number of groups of any size."""

from collections.abc import Callable, Iterator
from itertools import batched, groupby, pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitmap.frames import ddl_to_arrow_schema, create_local_dataframe, spread
from habitmap.operators.skew import TASK_ROWS, split_by_size
from habitmap.storage import materialize, create_scratch_folder

# Approximate number of large groups fitted at once; every task holds all of their models.
GROUPS_PER_CHUNK = 512
RESULTS_PER_BATCH = 1024


def fit_groups(
    df: DataFrame,
    key: str,
    fit_local: Callable[[pa.Table], list[dict]],
    fit_distributed: Callable[[DataFrame, int], list[list[dict]]],
    schema: str,
    task_rows: int = TASK_ROWS,
    groups_per_chunk: int = GROUPS_PER_CHUNK,
) -> DataFrame:
    """Fit a model per non-null key and return rows with the key and the columns of `schema`.

    A group of at most `task_rows` rows is shuffled to one task and passed whole to `fit_local`.
    Larger groups stay distributed and are fitted together in chunks of bounded size:
    `fit_distributed` receives their rows, with the groups numbered in a `cohort` column, and the
    number of cohorts, and returns each cohort's result rows.
    """
    spark = df.sparkSession
    key_field = f"{key} {df.schema[key].dataType.simpleString()}"
    keyed_schema = f"{key_field}, {schema}"
    arrow_schema = ddl_to_arrow_schema(keyed_schema)

    def fit_small_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _iter_groups(batches, key)
        results = (
            {key: key_value} | row
            for key_value, group in groups
            for row in fit_local(group)
        )
        for chunk in batched(results, RESULTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    small_df, large_df, large_keys = split_by_size(df, key, task_rows)
    # `applyInArrow` would open a stream per group, which takes over a millisecond each time.
    small_results = (
        spread(small_df, key)
        .sortWithinPartitions(key)
        .mapInArrow(fit_small_groups, keyed_schema)
    )
    if large_df is None:
        return small_results

    results_path = create_scratch_folder(spark)
    for keys_df, chunk_df in _iter_group_chunks(large_keys, large_df, groups_per_chunk):
        key_rows = [row.asDict() for row in sorted(keys_df.collect())]
        if not key_rows:
            continue
        cohort_rows = [
            key_row | {"cohort": cohort} for cohort, key_row in enumerate(key_rows)
        ]
        cohort_lookup = F.broadcast(
            create_local_dataframe(spark, cohort_rows, f"{key_field}, cohort int")
        )
        cohort_results = fit_distributed(
            chunk_df.join(cohort_lookup, key), len(key_rows)
        )
        result_rows = [
            key_row | row
            for key_row, group in zip(key_rows, cohort_results)
            for row in group
        ]
        create_local_dataframe(spark, result_rows, keyed_schema).coalesce(1).write.mode(
            "append"
        ).parquet(results_path)
    return small_results.unionByName(
        spark.read.schema(keyed_schema).parquet(results_path)
    )


def _iter_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[Any, pa.Table]]:
    """Yield each key value with its rows. The batches must be sorted by `key`."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch[key]).run_ends.to_pylist()]
        )
    )
    for key_value, group_batches in groupby(runs, lambda run: run[key][0].as_py()):
        yield key_value, pa.Table.from_batches(group_batches)


def _iter_group_chunks(
    keys_df: DataFrame, df: DataFrame, groups_per_chunk: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield bounded chunks of keys with their rows. Each chunk scans only its own partition."""
    num_chunks = -(-keys_df.count() // groups_per_chunk)
    if num_chunks == 1:
        yield keys_df, df
        return
    chunk_id = F.pmod(F.xxhash64(*keys_df.columns), F.lit(num_chunks))
    partitioned_df = materialize(
        df.withColumn("wave", chunk_id).hint("rebalance", "wave"), ["wave"]
    )
    for i in range(num_chunks):
        yield keys_df.filter(chunk_id == i), partitioned_df.filter(
            F.col("wave") == i
        ).drop("wave")
