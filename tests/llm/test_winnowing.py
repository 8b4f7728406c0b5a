from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from habitmap.llm.winnowing import (
    WORD_PATTERN,
    format_fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    winnow,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    to_multiset,
    frame,
    make_edge_case_documents,
    prose,
)
from tests.support import collect_rows


def reference_winnowing(
    text: str | None, ngram_size: int, window_size: int
) -> list[dict]:
    words = regex.findall(WORD_PATTERN, (text or "").lower(), regex.ASCII)
    hashes = []
    for start in range(max(len(words) - ngram_size, 0) + 1 if words else 0):
        value = 0
        for word in words[start : start + ngram_size]:
            value = (value << 1 | value >> 63) % 2**64 ^ xxh64_intdigest(
                word.encode(), 42
            )
        hashes.append(value - 2**64 * (value >= 2**63))
    windows = [
        range(len(hashes))[n : n + window_size]
        for n in range(max(len(hashes) - window_size, 0) + 1)
    ]
    min_positions = {
        min(window, key=lambda n: (hashes[n], -n)) for window in windows if window
    }
    return [
        {"position": position, "hash": hashes[position]}
        for position in sorted(min_positions)
    ]


@pytest.mark.parametrize("gram, window", [(5, 8), (2, 5), (1, 1)])
def test_fingerprints_match_reference_implementation(
    spark, assert_no_python, gram, window
):
    # With a three-word vocabulary, most windows have ties for the minimum hash.
    docs = make_edge_case_documents() + [
        (size, prose(size, size, vocabulary=3)) for size in range(1, 80)
    ]
    result = fingerprint_documents(frame(spark, docs), gram, window)
    rows = collect_rows(result)
    assert to_multiset(rows, "doc_id", "text") == Counter(docs)
    assert all(
        row["fingerprint"] == reference_winnowing(row["text"], gram, window)
        for row in rows
    )
    assert_extra_columns_preserved(rows)
    assert_no_python(result)


def test_detects_shared_twelve_word_passage_and_its_position(spark):
    passage = prose(12, seed=0)
    docs = [
        (n, f"{prose(n, seed=n)} {passage} {prose(30, seed=100 + n)}")
        for n in range(1, 40)
    ]
    aligned_fingerprints = [
        {
            (entry["position"] - row["doc_id"], entry["hash"])
            for entry in row["fingerprint"]
        }
        for row in collect_rows(fingerprint_documents(frame(spark, docs)))
    ]
    assert any(
        0 <= offset <= 7 for offset, _ in set.intersection(*aligned_fingerprints)
    )


def test_jaccard_similarity_reflects_text_overlap(spark):
    common, left_only, right_only = (prose(600, seed) for seed in range(3))
    pairs = [
        (common, common.upper().replace(" ", "\n ")),
        (None, " "),
        (f"{common} {left_only}", f"{right_only} {common}"),
        (left_only, right_only),
        (left_only, ""),
    ]
    pairs_df = frame(spark, pairs, "left string, right string")
    scores = pairs_df.select(
        jaccard_similarity(winnow(F.col("left")), winnow(F.col("right")))
    ).collect()
    assert [score for (score,) in scores] == [
        1,
        1,
        pytest.approx(1 / 3, abs=0.05),
        0,
        0,
    ]


def test_format_fingerprint_preserves_positions_and_hashes(spark):
    text = prose(50, seed=1)
    (formatted,) = (
        frame(spark, [(1, text)])
        .select(format_fingerprint(winnow(F.col("text"))))
        .first()
    )
    entries = reference_winnowing(text, 5, 8)
    assert formatted == " ".join(
        f"{entry['position']}:{entry['hash'] % 2**64:X}" for entry in entries
    )


def test_empty_input_produces_no_fingerprints(spark):
    assert fingerprint_documents(frame(spark, [])).isEmpty()
