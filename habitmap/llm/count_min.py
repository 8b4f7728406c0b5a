"""A sharded count-min sketch that separates unique keys from possible duplicates.

A key's hash selects a shard and one counter in each of the shard's three rows. The shard count
scales with the input, so the load per counter stays constant and no task holds more than one
shard. A single partition touches few of the counters, so its sketch is stored sparsely as sorted
32-bit *codes*, each identifying one counter per row. Counts saturate at 2, so a code appears at
most twice.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from habitmap.llm.arrays import (
    flatten_lists,
    runs_to_list_array,
    repeat_per_element,
    run_bounds,
)

WIDTH_BITS = 22

_SCHEMA = "part bigint, shard bigint, codes array<int>"
# Multiply-shift hashing, with one odd multiplier per row: the product's top bits index the counter.
_ROW_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def find_duplicate_candidates(
    df: DataFrame,
    hash_keys: Callable[[pa.Table], np.ndarray],
    shards: int,
    width_bits: int,
) -> DataFrame:
    """Return the encoded keys of each `part` whose estimated global count is greater than one.

    `hash_keys` returns the unsigned 64-bit hashes of a partition's keys. Query the result with
    `is_duplicate_candidate`.
    """

    def build_sketch(partition: pa.Table) -> pa.Table:
        entries = np.sort(_encode_entries(hash_keys(partition), shards))
        entries = np.delete(entries, np.flatnonzero(entries[2:] == entries[:-2]))
        return _entries_to_table(
            np.full(len(entries), partition["part"][0].as_py()), entries
        )

    def merge_sketches(sketches: pa.Table) -> pa.Table:
        entries = _entries_from_table(sketches)
        codes = entries.astype(np.uint32)
        estimates = np.full(len(entries), 2)
        for multiplier in _ROW_MULTIPLIERS:
            counter_indices = codes * multiplier >> (32 - width_bits)
            row_counts = np.bincount(counter_indices)
            estimates = np.minimum(estimates, row_counts[counter_indices])
        is_candidate = estimates > 1
        return _entries_to_table(
            repeat_per_element(sketches, "part", "codes")[is_candidate],
            entries[is_candidate],
        )

    sketches = df.groupBy("part").applyInArrow(build_sketch, _SCHEMA)
    return sketches.groupBy("shard").applyInArrow(merge_sketches, _SCHEMA)


def is_duplicate_candidate(
    hashes: np.ndarray, candidates: pa.Table, shards: int
) -> np.ndarray:
    """Flag a partition's keys that may be duplicated in the dataset, with no false negatives."""
    mask = pc.is_in(
        pa.array(_encode_entries(hashes, shards)),
        pa.array(_entries_from_table(candidates)),
    )
    return mask.to_numpy(zero_copy_only=False)


def _encode_entries(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Encode each hash with its shard in the high 32 bits and its code in the low 32 bits."""
    return (hashes % (shards << 32)).view(np.int64)


def _entries_to_table(partition_ids: np.ndarray, entries: np.ndarray) -> pa.Table:
    shards = entries >> 32
    offsets = run_bounds(partition_ids, shards)
    codes = runs_to_list_array(offsets, entries.astype(np.int32))
    return pa.table(
        {
            "part": partition_ids[offsets[:-1]],
            "shard": shards[offsets[:-1]],
            "codes": codes,
        }
    )


def _entries_from_table(table: pa.Table) -> np.ndarray:
    return repeat_per_element(table, "shard", "codes") << 32 | flatten_lists(
        table["codes"]
    ).view(np.uint32)
