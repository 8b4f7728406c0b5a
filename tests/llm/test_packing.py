import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from habitmap.llm import queries, tokens
from habitmap.llm.arrays import split_batches_by_size
from habitmap.llm.packing import assemble_sequences, pack_documents, place_pieces
from habitmap.llm.tokens import WordEncoder, tokenize, resolve_tokenizer_path
from tests.llm.support import (
    to_multiset,
    frame,
    make_edge_case_documents,
    prose,
    read_stored_rows,
)
from tests.support import collect_rows

PLACEMENT_COLUMNS = "doc_id", "start", "length", "sequence_id", "offset"


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(queries.VOCABULARY))


@pytest.fixture(scope="module")
def word_encoder(tokenizer) -> WordEncoder:
    return WordEncoder(tokenizer.to_str())


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], "<u4").tobytes()


def check_contiguous_lengths(
    rows: list[dict], group_col: str, position_col: str
) -> dict:
    """Assert that each group's pieces are contiguous from 0 and return the length per group."""
    ends = defaultdict(int)
    for row in sorted(rows, key=lambda row: row[position_col]):
        assert row[position_col] == ends[row[group_col]] and row["length"] > 0
        ends[row[group_col]] += row["length"]
    return ends


def brute_force_packing(
    lengths: list[int], capacity: int, weight: float
) -> list[tuple]:
    num_sequences = -(-sum(lengths) // capacity)
    costs = [0.0] * num_sequences
    remaining = [capacity] * num_sequences
    placements = []
    pending = [(length, piece, 0) for piece, length in enumerate(lengths)]
    while pending:
        pending.sort(key=lambda entry: (entry[0], -entry[1]))
        length, piece, start = pending.pop()
        best = min(
            range(num_sequences),
            key=lambda n: (-min(remaining[n], length), costs[n], n),
        )
        packed_length = min(length, remaining[best])
        placements.append(
            (piece, start, packed_length, best, capacity - remaining[best])
        )
        costs[best] += packed_length + weight * packed_length**2
        remaining[best] -= packed_length
        pending += [(length - packed_length, piece, start + packed_length)] * (
            packed_length < length
        )
    return placements


@given(st.lists(st.integers(1, 32), max_size=60), st.sampled_from([0, 0.01, 5]))
@settings(deadline=None)
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths, weight):
    assert list(place_pieces(lengths, 32, weight)) == brute_force_packing(
        lengths, 32, weight
    )


def test_cost_variance_is_lower_than_with_sequential_packing():
    rng = random.Random(0)
    lengths = [min(round(rng.lognormvariate(5, 1)) + 1, 2048) for _ in range(3000)]
    balanced_costs = Counter()
    sequential_costs = Counter()
    offset = 0
    for piece in place_pieces(lengths, 2048, 1 / 512):
        balanced_costs[piece.sequence] += piece.length**2
    for length in sorted(lengths):
        sequential_costs[offset // 2048] += length**2
        offset += length
    assert np.std(list(balanced_costs.values())) < 0.75 * np.std(
        list(sequential_costs.values())
    )


@given(
    st.lists(
        st.text() | st.text("aeEΣİ'sS.,1 \t\n\x0b\x1c\x85\u00a0\u0301"), min_size=1
    )
)
@settings(deadline=None)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, texts):
    texts = pa.array([*texts, " a<|endoftext|>b  <|startoftext|> <|EndOfText|>"])
    for actual, expected in zip(
        word_encoder.encode(texts), word_encoder.encoder.encode(texts)
    ):
        assert actual.tolist() == expected.tolist()


def test_word_cache_size_is_bounded(word_encoder, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2000)
    for seed in range(20):
        texts = pa.array(["left out", prose(100, seed)])[1:]
        assert (
            word_encoder.encode(texts)[0] == word_encoder.encoder.encode(texts)[0]
        ).all()
        assert len(word_encoder.words) <= 400


def test_encodes_large_batch_with_bounded_memory(word_encoder):
    batch = pa.record_batch({"text": [prose(1000, seed=1)] * 1500})
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    tracemalloc.start()
    try:
        for chunk in split_batches_by_size([batch], "text", tokens._TEXT_BATCH_BYTES):
            ids, offsets = word_encoder.encode(chunk["text"])
            assert len(offsets) == len(chunk) + 1 and offsets[-1] == len(ids)
            used_bytes = (
                tracemalloc.get_traced_memory()[1]
                + pa.total_allocated_bytes()
                - baseline_bytes
            )
            peak_bytes = max(peak_bytes, used_bytes)
    finally:
        tracemalloc.stop()
    assert batch.nbytes > 2**22 and peak_bytes < 2**24


def test_whitespace_sensitive_tokenizer_requires_full_text(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces,\nand a line"
    expected = encode_token_ids(Tokenizer.from_file(path), text)
    assert tokenize(frame(spark, [(1, text)]), path, 1).first().ids == expected
    with pytest.raises(ValueError, match="white space"):
        tokenize(frame(spark, [(1, text)]), path, 1, by_word=True)


def test_packs_every_sample_token_exactly_once(spark, sample_tables, tokenizer):
    docs = read_stored_rows(sample_tables, "documents", "doc_id", "text")
    ids = {doc_id: encode_token_ids(tokenizer, text) for doc_id, text in docs}
    rows = collect_rows(queries.packed_pieces(spark, sample_tables))
    assert check_contiguous_lengths(rows, "doc_id", "start") == {
        doc_id: len(ids[doc_id]) // 4 for doc_id in ids
    }
    for row in rows:
        token_bytes = ids[row["doc_id"]]
        assert row["doc_tokens"] == len(token_bytes) // 4
        assert row["ids_crc32"] == zlib.crc32(
            token_bytes[4 * row["start"] :][: 4 * row["length"]]
        )
    seq_lengths = check_contiguous_lengths(rows, "sequence_id", "offset").values()
    assert max(seq_lengths) == 2048 and sum(seq_lengths) > 0.995 * 2048 * len(
        seq_lengths
    )


def test_edge_case_packing_is_independent_of_row_order_and_partitioning(
    spark, tokenizer
):
    docs = make_edge_case_documents()
    path = resolve_tokenizer_path(queries.VOCABULARY)
    pieces_df, repartitioned_pieces_df = (
        pack_documents(df, path, 1, capacity=100, by_word=True, pool_bytes=50_000)
        for df in (frame(spark, docs), frame(spark, docs[::-1]).repartition(2))
    )
    rows = collect_rows(pieces_df)
    assert to_multiset(rows, *PLACEMENT_COLUMNS) == to_multiset(
        collect_rows(repartitioned_pieces_df), *PLACEMENT_COLUMNS
    )

    def count_tokens_by_position(pieces) -> Counter:
        return Counter(
            (doc_id, position, token)
            for doc_id, start, ids in pieces
            for position, token in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
        )

    expected = count_tokens_by_position(
        (doc_id, 0, encode_token_ids(tokenizer, text)) for doc_id, text in docs
    )
    assert (
        count_tokens_by_position(
            (row["doc_id"], row["start"], row["ids"]) for row in rows
        )
        == expected
    )
    assert max(check_contiguous_lengths(rows, "sequence_id", "offset").values()) == 100
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(pieces_df))
    }
    assert all(
        sequences[r["sequence_id"]].startswith(r["ids"], 4 * r["offset"]) for r in rows
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        frame(spark, []), resolve_tokenizer_path(queries.VOCABULARY), 1
    ).isEmpty()
