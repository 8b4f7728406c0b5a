import math
from collections import Counter

import numpy as np
import pytest

from habitmap.llm import queries
from habitmap.llm.embedding_dedup import SearchSettings, group_similar_embeddings
from habitmap.llm.quantizers import InvertedIndex
from tests.llm.support import frame, find_connected_components, read_stored_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_similar_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    components = find_connected_components(
        range(len(ids)), np.argwhere(adjacency).tolist()
    )
    roots = [min(ids[member] for member in components[row]) for row in range(len(ids))]
    return sorted(
        zip(ids, (adjacency.sum(axis=1) - 1).tolist(), roots, np.equal(ids, roots))
    )


def test_sample_embedding_groups_match_brute_force(spark, sample_tables):
    ids, vectors = zip(
        *read_stored_rows(sample_tables, "embeddings", "vec_id", "embedding")
    )
    actual = queries.embedding_duplicates(spark, sample_tables).collect()
    assert sorted(actual) == brute_force_dedup(ids, np.array(vectors))


def test_finds_nearly_all_pairs_above_cosine_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    seeds = normalize_vectors(rng.normal(size=(2000, 64)))
    above = make_similar_vectors(rng, seeds[:1500], 0.950001)
    below = make_similar_vectors(rng, seeds[1500:], 0.949999)
    df = frame(spark, enumerate(np.vstack([seeds, above, below]).tolist()), SCHEMA)
    rows = sorted(group_similar_embeddings(df, SearchSettings(list_rows=20)).collect())
    assert (
        np.mean([row.component_id == row.vec_id - 2000 for row in rows[2000:3500]])
        >= 0.98
    )
    assert all(row.kept and not row.n_links for row in rows[1500:2000] + rows[3500:])


@pytest.mark.parametrize("rank, width", [(8, 64), (16, 64), (32, 384)])
def test_meets_recall_target_for_correlated_vectors_in_many_inverted_lists(
    spark, rank, width
):
    rng = np.random.default_rng(4)
    seeds = normalize_vectors(rng.normal(size=(2000, rank)))
    basis = np.linalg.qr(rng.normal(size=(width, rank))).Q.T
    vectors = np.vstack([seeds, make_similar_vectors(rng, seeds, 0.951)]) @ basis
    settings = SearchSettings(list_rows=16)
    rows = group_similar_embeddings(
        frame(spark, enumerate(vectors.tolist()), SCHEMA), settings
    ).collect()
    actual = np.array([row.n_links for row in sorted(rows)])
    expected = (vectors @ vectors.T >= settings.cosine).sum(axis=1) - 1
    assert (actual <= expected).all()
    recall = actual.sum() / expected.sum()
    assert recall >= settings.recall


@pytest.mark.usefixtures("as_if_large")
def test_counts_each_edge_once_in_tiled_dense_cluster(spark):
    rng = np.random.default_rng(2)
    background = normalize_vectors(rng.normal(size=(300, 10)))
    cluster = make_similar_vectors(rng, np.repeat(background[:1], 150, axis=0), 0.975)
    vectors = np.vstack([background, cluster, cluster[:20], 3 * cluster[:20]])
    ids = rng.permutation(len(vectors)).tolist()
    settings = SearchSettings(recall=1, list_rows=60, tile_rows=64)
    result_df = group_similar_embeddings(
        frame(spark, zip(ids, vectors.tolist()), SCHEMA), settings
    )
    assert sorted(result_df.collect()) == brute_force_dedup(ids, vectors)


def test_asymmetric_distances_match_decoded_distances_and_prune_most_pairs():
    vectors = normalize_vectors(np.random.default_rng(3).normal(size=(3000, 64)))
    index = InvertedIndex.fit(vectors[:2000], lists=1, cosine=0.95, recall=0.99)
    residuals = index.residuals(vectors[2000:], index.lists_of(vectors[2000:]))
    codes = index.fine.encode(residuals[:900])
    actual = index.fine.asymmetric_distances(codes, residuals[900:])
    expected = np.square(index.fine.decode(codes)[:, None] - residuals[900:]).sum(
        axis=2
    )
    np.testing.assert_allclose(actual, expected, atol=1e-5)
    quantization_errors = np.linalg.norm(
        residuals[:900] - index.fine.decode(codes), axis=1
    )
    assert (
        np.mean(np.sqrt(actual) <= math.sqrt(0.1) + quantization_errors[:, None])
        < 0.001
    )


def test_handles_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan, 1.0, 0.0],
        [math.inf, 0, 0],
    ]
    rows = [(100 + n, vector, 0, 100 + n, True) for n, vector in enumerate(invalid * 2)]
    rows += [
        (-3, [1e300, 0.0, 0.0], 3, -3, True),
        (1, [1e-300, 0.0, 0.0], 3, -3, False),
        (2, [1.0, 0.1, 0.0], 3, -3, False),
        (2, [1.0, 0.1, 0.0], 3, -3, False),
        (2, [-1.0, 0.0, 0.0], 0, 2, True),
        (None, [1.0, 0.0, 0.0], 0, None, True),
        (5, [2.0], 1, 5, True),
        (6, [3.0], 1, 5, False),
        (7, [1.0] * 20_000, 0, 7, True),
    ]
    actual = group_similar_embeddings(
        frame(spark, [row[:2] for row in rows], SCHEMA)
    ).collect()
    assert Counter(actual) == Counter((vec_id, *result) for vec_id, _, *result in rows)


def test_empty_input_returns_no_groups(spark):
    assert group_similar_embeddings(frame(spark, [], SCHEMA)).isEmpty()
