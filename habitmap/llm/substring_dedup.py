"""Remove passages that appear in an earlier document, using a count-min sketch as a prefilter.

Documents are hashed into partitions of bounded size. The first pass sketches each partition's word
windows and merges the sketches, which never underestimate a window's frequency. The second pass
computes 128-bit digests only for the candidate duplicates and groups them by digest.

Within a partition, only the earliest document containing a window shuffles it by digest; the rest
are resolved locally. This limits skew: even a passage shared by a third of all documents reaches
its group only once per partition.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from habitmap.llm import count_min
from habitmap.llm.arrays import (
    flatten_lists,
    runs_to_list_array,
    concat_ranges,
    run_bounds,
    to_utf8_bytes,
)
from habitmap.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    select_keyed_texts,
    estimate_partition_count,
    restore_input_columns,
    nest_input_columns,
)
from habitmap.operators.skew import broadcast_if_small
from habitmap.storage import materialize, scratch_tables

WINDOW_WORDS = 50
# Approximate text size per partition. Each sketch shard receives as many windows as one partition.
PARTITION_BYTES = 2**23

# Windows are shuffled as array columns, packing what a partition sends to one task into one row.
# Each window is stored as the two halves of its digest plus its location.
_WINDOW_COLUMNS = dict(
    high="bigint", low="bigint", doc_id="bigint", version="int", start="int"
)
_WINDOWS_SCHEMA = "target bigint, decided boolean, " + ", ".join(
    f"{name} array<{dtype}>" for name, dtype in _WINDOW_COLUMNS.items()
)
_SPANS_SCHEMA = "doc_id bigint, version int, spans array<struct<start int, end int>>"
_HASH_BASE = 0x9E3779B97F4A7C15

Columns = dict[str, np.ndarray]


def drop_duplicate_passages(
    docs: DataFrame,
    window_size: int = WINDOW_WORDS,
    partition_bytes: int = PARTITION_BYTES,
    width_bits: int = count_min.WIDTH_BITS,
) -> DataFrame:
    """Remove duplicate passages from each row's `text` and record them in `removed_spans`.

    A word is removed if it is in a run of `window_size` words that also appears in an input
    document with a smaller id. Words are split on ASCII whitespace and compared exactly. Each span
    holds zero-based word offsets, `start` inclusive and `end` exclusive. Whitespace following a
    removed word is also removed; all other text is preserved.

    Null, empty and shorter-than-window texts are unchanged, as are repeats within one document or
    across rows with the same id. Rows with a null id pass through without being compared. Empty
    input gives an empty result.
    """
    spans = find_duplicate_spans(docs, window_size, partition_bytes, width_bits)
    rows = nest_input_columns(docs, **document_key(), text=F.col("text"))
    rows = rows.join(broadcast_if_small(spans), DOCUMENT_KEY, "left")
    words_with_whitespace = F.regexp_extract_all("text", F.lit(r"\S+\s*"), 0)
    rows = rows.withColumn("words", F.when(F.isnotnull("spans"), words_with_whitespace))

    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", F.size("words"))
    retained = F.zip_with(
        starts, ends, lambda start, end: F.slice("words", start + 1, end - start)
    )
    deduplicated = F.concat(
        F.regexp_extract("text", r"^\s*", 0), F.array_join(F.flatten(retained), "")
    )
    text = F.when(F.isnull("spans"), F.col("text")).otherwise(deduplicated)
    return restore_input_columns(
        rows, text=text, removed_spans=F.coalesce("spans", F.array())
    )


def find_duplicate_spans(
    docs: DataFrame, window_size: int, partition_bytes: int, width_bits: int
) -> DataFrame:
    """Return the word `spans` to remove for each document that contains duplicate passages."""
    if window_size < 1:
        raise ValueError("a window has at least one word")
    texts = select_keyed_texts(docs)
    num_partitions = estimate_partition_count(texts, partition_bytes)
    texts = texts.withColumn(
        "part", F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(num_partitions))
    )

    def hash_windows(part: pa.Table) -> np.ndarray:
        return _Windows(part, window_size).hashes

    def digest_candidates(part: pa.Table, sketch_result: pa.Table) -> pa.Table:
        windows = _Windows(part, window_size)
        candidates = windows.digests(
            count_min.is_duplicate_candidate(
                windows.hashes, sketch_result, num_partitions
            )
        )
        is_duplicate = _has_earlier_duplicate(candidates)
        return pa.concat_tables(
            _route_windows(
                _filter_windows(candidates, is_duplicate == confirmed),
                confirmed,
                num_partitions,
            )
            for confirmed in (False, True)
        )

    def confirm_duplicates(rows: pa.Table) -> pa.Table:
        if rows["decided"][0].as_py():
            return rows
        windows = _unpack_windows(rows)
        return _route_windows(
            _filter_windows(windows, _has_earlier_duplicate(windows)),
            True,
            num_partitions,
        )

    with scratch_tables(docs.sparkSession) as store:
        sketch_results = store(
            count_min.find_duplicate_candidates(
                texts, hash_windows, num_partitions, width_bits
            )
        )
        partitions = texts.groupBy("part").cogroup(sketch_results.groupBy("part"))
        candidates = partitions.applyInArrow(
            digest_candidates, _WINDOWS_SCHEMA
        ).groupBy("target", "decided")
        duplicates = candidates.applyInArrow(
            confirm_duplicates, _WINDOWS_SCHEMA
        ).groupBy("target")
        return materialize(
            duplicates.applyInArrow(
                lambda rows: _merge_into_spans(rows, window_size), _SPANS_SCHEMA
            )
        )


class _Windows:
    """All sliding word windows over one partition's documents, in order."""

    def __init__(self, part: pa.Table, size: int):
        self.part = part
        self.size = size
        self.texts = to_utf8_bytes(part["text"])
        word_hashes = [
            np.fromiter(map(xxh3_64_intdigest, t.split()), np.uint64)
            for t in self.texts
        ]
        word_counts = np.array([len(doc_hashes) for doc_hashes in word_hashes])
        self.counts = np.maximum(word_counts - size + 1, 0)
        starts = concat_ranges(np.cumsum(word_counts) - word_counts, self.counts)
        self.hashes = self._rolled(np.concatenate(word_hashes), starts)

    def _rolled(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute polynomial rolling hashes modulo 2^64 from differences of prefix sums."""
        powers, inverse_powers = (
            np.cumprod(np.full(len(word_hashes), factor, np.uint64))
            for factor in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        prefix_sums = np.cumulative_sum(word_hashes * powers, include_initial=True)
        return (prefix_sums[starts + self.size] - prefix_sums[starts]) * inverse_powers[
            starts
        ]

    def digests(self, mask: np.ndarray) -> Columns:
        """Return the `_WINDOW_COLUMNS` for the windows selected by `mask`."""
        rows = np.repeat(np.arange(len(self.counts)), self.counts)[mask]
        starts = concat_ranges(np.zeros_like(self.counts), self.counts)[mask]
        bounds, digests = run_bounds(rows), []
        for first, end in zip(bounds[:-1], bounds[1:]):
            text = b" " + b" ".join(self.texts[rows[first]].split()) + b" "
            spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
            window_starts = starts[first:end]
            byte_ranges = zip(
                spaces[window_starts].tolist(),
                spaces[window_starts + self.size].tolist(),
            )
            digests.append(
                b"".join(
                    [xxh3_128_digest(text[left:right]) for left, right in byte_ranges]
                )
            )
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        key_columns = {name: self.part[name].to_numpy()[rows] for name in DOCUMENT_KEY}
        return {
            "high": high,
            "low": low,
            **key_columns,
            "start": starts.astype(np.int32),
        }


def _has_earlier_duplicate(windows: Columns) -> np.ndarray:
    """Flag each window whose digest also appears in `windows` with a smaller `doc_id`."""
    order = np.lexsort((windows["low"], windows["high"]))
    bounds = run_bounds(windows["high"][order], windows["low"][order])
    ids = windows["doc_id"][order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ids > np.repeat(
        np.minimum.reduceat(ids, bounds[:-1]), np.diff(bounds)
    )
    return is_duplicate


def _filter_windows(windows: Columns, mask: np.ndarray) -> Columns:
    return {name: column[mask] for name, column in windows.items()}


def _route_windows(windows: Columns, confirmed: bool, num_partitions: int) -> pa.Table:
    """Partition unresolved windows by digest and confirmed duplicates by document key."""
    if confirmed:
        # The digests are no longer needed, and zeros compress to almost nothing in the shuffle.
        windows = windows | dict.fromkeys(
            ("high", "low"), np.zeros_like(windows["high"])
        )
    target = (
        windows["doc_id"] ^ windows["version"] if confirmed else windows["high"]
    ) % num_partitions
    order = np.argsort(target, kind="stable")
    bounds = run_bounds(target[order])
    shuffle_keys = {
        "target": target[order[bounds[:-1]]],
        "decided": np.full(len(bounds) - 1, confirmed),
    }
    return pa.table(
        shuffle_keys
        | {
            name: runs_to_list_array(bounds, column[order])
            for name, column in windows.items()
        }
    )


def _unpack_windows(rows: pa.Table) -> Columns:
    return {name: flatten_lists(rows[name]) for name in _WINDOW_COLUMNS}


def _merge_into_spans(rows: pa.Table, window_size: int) -> pa.Table:
    """Merge overlapping or adjacent windows into spans, given all of each document's duplicates."""
    locations = [flatten_lists(rows[name]) for name in (*DOCUMENT_KEY, "start")]
    order = np.lexsort(locations[::-1])
    ids, versions, starts = (column[order] for column in locations)
    span_bounds = run_bounds(
        ids, versions, np.cumsum(np.diff(starts, prepend=0) > window_size)
    )
    first_indices = span_bounds[:-1]
    last_indices = span_bounds[1:] - 1
    spans = pa.StructArray.from_arrays(
        [starts[first_indices], starts[last_indices] + window_size], ["start", "end"]
    )
    doc_bounds = run_bounds(ids[first_indices], versions[first_indices])
    doc_indices = first_indices[doc_bounds[:-1]]
    spans = runs_to_list_array(doc_bounds, spans)
    return pa.table(
        {"doc_id": ids[doc_indices], "version": versions[doc_indices], "spans": spans}
    )
