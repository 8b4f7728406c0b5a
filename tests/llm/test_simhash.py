import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from habitmap.llm import golay, queries
from habitmap.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    group_near_duplicates,
)
from habitmap.storage import materialize
from tests.llm import support
from tests.llm.support import (
    to_multiset,
    frame,
    make_edge_case_documents,
    prose,
    find_connected_components,
)
from tests.support import collect_rows


def reference_simhash(text: str | None, size: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - size, 0) + 1 if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[n : n + size]).encode(), 42) for n in starts
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0))
        if 2 * votes > len(hashes)
    )


def group_by_hamming_distance(
    fingerprints: set[int], distance: int
) -> dict[int, set[int]]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    )
    return find_connected_components(fingerprints, edges)


def by_brute_force(docs: list[tuple], size: int = 4, distance: int = 4) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text, size)) for doc_id, text in docs]
    groups = group_by_hamming_distance({fp for _, fp in fingerprints}, distance)
    rows_with_id = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (n for n, other_fp in rows_with_id if other_fp in groups[fp]),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def flip_random_bits(
    rng: np.random.Generator, values: np.ndarray, num_bits: int
) -> np.ndarray:
    positions = (
        rng.random((len(values), 64)).argsort(axis=1)[:, :num_bits].astype(np.uint64)
    )
    return values ^ (np.uint64(1) << positions).sum(axis=1)


def make_near_duplicates() -> list[tuple]:
    return [(n, f"{prose(500, seed=n % 3)} {prose(n // 3, seed=n)}") for n in range(40)]


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_distance_share_canonical_pair_key(distance):
    rng = np.random.default_rng(distance)
    tables = golay.select_tables(distance)
    for num_bits in range(distance + 1):
        left = rng.integers(0, 2**64, 400, np.uint64)
        right = flip_random_bits(rng, left, num_bits)
        pair_keys = golay.canonical_pair_keys(left, right, tables)
        assert (pair_keys == golay.canonical_pair_keys(right, left, tables)).all()
        for keys, row_indices in (
            golay.generate_bucket_keys(side, tables) for side in (left, right)
        ):
            assert set(row_indices[keys == pair_keys[row_indices]]) == set(range(400))


def test_bucket_keys_rarely_collide_for_unrelated_fingerprints():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)
    keys, _ = golay.generate_bucket_keys(fingerprints, golay.select_tables(4))
    assert len(keys) - len(np.unique(keys)) < 20


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("block_rows", [32, 1024])
def test_connects_dense_cluster_without_emitting_all_pairs(spark, block_rows):
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 2**64, 60, np.uint64)
    cluster = flip_random_bits(rng, np.repeat(seeds[0], 250), 2)
    fingerprints = np.concatenate(
        [
            seeds,
            cluster,
            flip_random_bits(rng, seeds, 4),
            flip_random_bits(rng, seeds, 5),
        ]
    )
    fingerprints = set(fingerprints.view(np.int64).tolist())
    df = frame(spark, zip(fingerprints), "fingerprint bigint")
    edges = build_fingerprint_edges(df, 4, block_rows, materialize).collect()
    assert find_connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, 4
    )
    assert len(edges) < 250**2 / 8


def test_sample_document_groups_match_brute_force(spark, sample_tables):
    expected = by_brute_force(
        support.read_stored_rows(sample_tables, "documents", "doc_id", "text")
    )
    actual = queries.simhash_groups(spark, sample_tables).collect()
    assert Counter(actual) == Counter(
        (doc_id, f"{fp:016x}", root) for doc_id, fp, root in expected
    )


def test_edge_case_groups_match_brute_force(spark):
    docs = [
        *make_edge_case_documents(),
        *make_near_duplicates(),
        (None, "no id in this group"),
    ]
    rows = group_near_duplicates(
        frame(spark, docs), shingle_words=2, max_distance=6
    ).collect()
    actual = Counter((doc_id, fp % 2**64, root) for doc_id, fp, root in rows)
    assert actual == Counter(by_brute_force(docs, size=2, distance=6))


def test_keeps_exactly_one_row_per_group(spark):
    docs = [
        *make_edge_case_documents(),
        *make_near_duplicates(),
        *[(None, "no id in this group")] * 2,
    ]
    rows = collect_rows(drop_near_duplicates(frame(spark, docs)))
    expected = by_brute_force(docs)
    groups = group_by_hamming_distance({fp for _, fp, _ in expected}, 4)
    actual = Counter(
        (row["doc_id"], min(groups[reference_simhash(row["text"])])) for row in rows
    )
    assert actual == Counter({(root, min(groups[fp])) for _, fp, root in expected})
    support.assert_extra_columns_preserved(rows)
    assert to_multiset(rows, "doc_id", "text") <= Counter(docs)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(frame(spark, [])).isEmpty()
