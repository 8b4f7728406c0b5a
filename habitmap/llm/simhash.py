"""Near-duplicate detection using SimHash and Golay-code bucket keys.

Fingerprints are deduplicated, bucketed by `golay` keys and verified by Hamming distance. Every pair
within the threshold is guaranteed to share a bucket. Skewed keys are split into blocks that are
compared in separate tasks. Each task emits only the edges needed to connect its matches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from habitmap.frames import spread
from habitmap.llm import golay
from habitmap.llm.arrays import split_batches_by_size, to_utf8_bytes
from habitmap.llm.components import (
    EDGE_SCHEMA,
    Edges,
    connected_components,
    contract_edges,
)
from habitmap.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    restore_input_columns,
    nest_input_columns,
    text_or_empty,
)
from habitmap.operators.skew import broadcast_if_small, join_lookup
from habitmap.storage import Materializer, materialize, scratch_tables

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Approximate number of fingerprints per key that one task compares pairwise.
BLOCK_ROWS = 1024

# Skewed keys are detected on a sample sized to give this many fingerprints per full block.
# Sampling only affects where pairs are compared, never whether they are compared.
_SAMPLES_PER_BLOCK = 16
_TEXT_BATCH_BYTES = 2**22


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise strict majority of a text's shingle hashes as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count each time.
    A text shorter than `shingle_words` is a single shingle; one with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(votes > len(hashes) // 2).tobytes(), signed=True)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's minimum id).

    Fingerprints match if at most `max_distance` bits differ. Null and blank texts get fingerprint 0
    and are matched normally. Duplicate rows are preserved. Rows with a null id are also matched; a
    component with only null ids has a null `component_id`. Empty input gives an empty result.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, block_rows)
    return groups.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each `group_near_duplicates` group."""
    groups = _assign_groups(docs, shingle_words, max_distance, block_rows)
    doc_key = F.struct(*DOCUMENT_KEY)
    is_canonical = doc_key == F.struct("first.doc_id", "first.version")
    key_counts = groups.groupBy(
        doc_key.alias("identity"), is_canonical.alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").drop("count")
    )

    rows = nest_input_columns(docs, **document_key()).withColumn("identity", doc_key)
    deduplicated = rows.join(
        broadcast_if_small(duplicate_keys), "identity", "left_anti"
    )
    repeated_canonical_keys = duplicate_keys.filter("stays")
    if not repeated_canonical_keys.isEmpty():
        duplicates = rows.join(
            broadcast_if_small(repeated_canonical_keys), "identity", "left_semi"
        )
        deduplicated = deduplicated.unionByName(duplicates.dropDuplicates(["identity"]))
    return restore_input_columns(deduplicated)


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    block_rows: int,
    store: Materializer,
) -> DataFrame:
    """Build edges that connect all distinct `fingerprint` values within `max_distance`."""
    tables = golay.select_tables(max_distance)
    verify = partial(_verify_pairs, tables=tables, max_distance=max_distance)

    def add_bucket_keys(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(_explode_bucket_keys, tables), "key bigint, fingerprint bigint"
        )

    def build_bucket_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield contract_edges(
            verify(*candidates) for candidates in _bucket_candidate_pairs(batches)
        )

    def build_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield contract_edges(
            verify(*candidates)
            for candidates in _tile_candidate_pairs(batches, max_distance)
        )

    fingerprints = distinct_fingerprints.select("fingerprint")
    stride = max(block_rows // _SAMPLES_PER_BLOCK, 1)
    sample_by_key = add_bucket_keys(
        fingerprints.filter(F.xxhash64("fingerprint") % stride == 0)
    ).groupBy("key")
    block_counts = sample_by_key.agg(
        F.ceil(F.count("*") * stride / block_rows).alias("blocks")
    )
    skewed_keys = store(block_counts.filter("blocks > 1"))

    keys = add_bucket_keys(spread(fingerprints, "fingerprint"))
    skew_lookup = broadcast_if_small(skewed_keys)
    buckets = (
        keys.join(skew_lookup, "key", "left_anti")
        .repartition("key")
        .sortWithinPartitions("key")
    )
    edges = buckets.mapInArrow(build_bucket_edges, EDGE_SCHEMA)
    if skewed_keys.isEmpty():
        return edges
    return edges.union(
        _tile_skewed_keys(keys.join(skew_lookup, "key"), store).mapInArrow(
            build_tile_edges, EDGE_SCHEMA
        )
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, block_rows: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its group's canonical document key in `first`."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _TEXT_BATCH_BYTES):
            values = pa.array(
                [simhash(text, shingle_words) for text in to_utf8_bytes(batch["text"])]
            )
            yield batch.select(DOCUMENT_KEY).append_column("fingerprint", values)

    texts = nest_input_columns(docs, **document_key(), text=text_or_empty()).drop("row")
    schema = "doc_id bigint, version int, fingerprint bigint"
    fingerprints = materialize(texts.mapInArrow(compute_fingerprints, schema))
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), *DOCUMENT_KEY)
    with scratch_tables(docs.sparkSession) as store:
        fingerprint_aggs = F.min(sort_key).alias("first"), F.count("*").alias("copies")
        distinct_fingerprints = store(
            fingerprints.groupBy("fingerprint").agg(*fingerprint_aggs)
        )
        edges = build_fingerprint_edges(
            distinct_fingerprints, max_distance, block_rows, store
        )
        roots = connected_components(edges, store).withColumnRenamed(
            "node", "fingerprint"
        )
        with_roots = distinct_fingerprints.join(roots, "fingerprint", "left")
        with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        group_aggs = F.min("first").alias("first"), F.sum("copies").alias("members")
        groups = with_roots.groupBy("root").agg(*group_aggs).filter("members > 1")
        members = with_roots.select("fingerprint", "root").join(groups, "root")
        canonical_keys = materialize(members.select("fingerprint", "first"))
    assignments = join_lookup(fingerprints, canonical_keys, ["fingerprint"], "left")
    return assignments.withColumn("first", F.coalesce("first", sort_key))


def _explode_bucket_keys(
    tables: list[golay.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys, indices = golay.generate_bucket_keys(fingerprints.view(np.uint64), tables)
        yield pa.record_batch(
            {"key": keys.view(np.int64), "fingerprint": fingerprints[indices]}
        )


def _tile_skewed_keys(skewed_rows: DataFrame, store: Materializer) -> DataFrame:
    """Split skewed keys into blocks and return one row per block pair, including self-pairs."""
    block = F.pmod(F.hash("fingerprint"), F.col("blocks")).alias("block")
    blocks = store(
        skewed_rows.groupBy("key", block).agg(
            F.collect_list("fingerprint").alias("these")
        )
    )
    block_pairs = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), "block")))
    tiles = block_pairs.join(blocks.toDF("key", "other", "those"), ["key", "other"])
    return spread(tiles, "key", "block", "other").select("key", "these", "those")


def _bucket_candidate_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Pair each row with all preceding rows that share its key. Input must be sorted by key."""
    keys = values = np.empty(0, np.int64)
    for batch in batches:
        in_last_bucket = keys == keys[-1:]
        keys = np.concatenate([keys[in_last_bucket], batch["key"].to_numpy()])
        values = np.concatenate(
            [values[in_last_bucket], batch["fingerprint"].to_numpy()]
        )
        indices = np.arange(len(keys) - len(batch), len(keys))
        for lag in count(1):
            indices = indices[indices >= lag]
            indices = indices[keys[indices] == keys[indices - lag]]
            if not len(indices):
                break
            yield keys[indices], values[indices], values[indices - lag]


def _tile_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for key, left, right in zip(*batch.columns):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            rows, columns = np.nonzero(
                _hamming_distance(left[:, None], right) <= max_distance
            )
            yield np.full(len(rows), key.as_py()), left[rows], right[columns]


def _hamming_distance(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.bitwise_count((first ^ second).view(np.uint64))


def _verify_pairs(
    keys: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    tables: list[golay.Table],
    max_distance: int,
) -> Edges:
    """Keep pairs within `max_distance`, each only under its canonical key to avoid duplicates."""
    matches = np.flatnonzero(_hamming_distance(first, second) <= max_distance)
    if len(matches):
        pair = first[matches].view(np.uint64), second[matches].view(np.uint64)
        matches = matches[
            golay.canonical_pair_keys(*pair, tables).view(np.int64) == keys[matches]
        ]
    return first[matches], second[matches]
