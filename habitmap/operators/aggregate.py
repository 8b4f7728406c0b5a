"""Tree aggregation over Arrow batches, for summaries that are matrices rather than columns."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

Summary = TypeVar("Summary")

# Approximate number of partial results merged at each node of the aggregation tree.
FAN_IN = 64


def aggregate_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary],
    fan_in: int = FAN_IN,
) -> Summary | None:
    """Summarize every batch and merge the results, first within partitions and then across them.

    Summaries must be bounded in size and contain only built-in and NumPy types. Returns None for
    an empty DataFrame.
    """
    return aggregate_partitions(
        df, lambda batches: _merged(map(summarize, batches), merge), merge, fan_in
    )


def aggregate_partitions(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], Summary | None],
    merge: Callable[[Summary, Summary], Summary],
    fan_in: int = FAN_IN,
) -> Summary | None:
    """Like `aggregate_batches`, but build one summary per partition. Use for large summaries."""

    def serialize_summary(summary: Summary | None) -> Iterator[pa.RecordBatch]:
        if summary is not None:
            yield pa.record_batch({"summary": [pickle.dumps(summary)]})

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return serialize_summary(summarize(filter(len, batches)))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = (pickle.loads(row.as_py()) for batch in batches for row in batch[0])
        return serialize_summary(_merged(summaries, merge))

    partials = df.mapInArrow(summarize_partition, "summary binary")
    num_partitions = partials.rdd.getNumPartitions()
    while num_partitions > fan_in:
        num_partitions = -(-num_partitions // fan_in)
        partials = partials.repartition(num_partitions).mapInArrow(
            merge_partition, "summary binary"
        )
    return _merged((pickle.loads(row.summary) for row in partials.collect()), merge)


def _merged(
    summaries: Iterable[Summary], merge: Callable[[Summary, Summary], Summary]
) -> Summary | None:
    acc = None
    for summary in summaries:
        acc = summary if acc is None else merge(acc, summary)
    return acc
