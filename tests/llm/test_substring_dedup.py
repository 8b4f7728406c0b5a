import re
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from habitmap.llm import count_min, queries, queries_sql
from habitmap.llm.substring_dedup import drop_duplicate_passages
from tests.llm.support import (
    assert_extra_columns_preserved,
    frame,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_same_rows, collect_rows, run_sql


def brute_force_dedup(docs: list[tuple], size: int) -> Counter:
    """Return a multiset of (doc_id, deduplicated text, removed word positions) tuples."""

    def get_ngrams(text: str | None) -> list[tuple]:
        words = (text or "").encode().split()
        return [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]

    min_doc_ids, rows = {}, Counter()
    for doc_id, text in docs:
        for ngram in get_ngrams(text) * (doc_id is not None):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in docs:
        starts = [
            n
            for n, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {pos for start in starts for pos in range(start, start + size)}
        leading_space, *words = re.findall(r"\A\s*|\S+\s*", text or "", re.ASCII)
        deduped_text = leading_space + "".join(
            word for n, word in enumerate(words) if n not in removed
        )
        rows[doc_id, text and deduped_text, frozenset(removed)] += 1
    return rows


def test_sample_passage_dedup_matches_reference_sql(spark, sample_tables):
    actual = queries.repeated_passages(spark, sample_tables).toArrow()
    assert_same_rows(actual, run_sql(sample_tables, queries_sql.REPEATED_PASSAGES))
    assert 50 < np.count_nonzero(actual["n_removed"]) < 500


def test_removes_50_word_duplicate_but_keeps_49_word_duplicate(spark, tmp_path):
    passage = prose(50, seed=1)
    docs = [
        (1, passage),
        (2, f"a {passage} b"),
        (3, f"a {passage.partition(' ')[2]} c"),
    ]
    frame(spark, docs + make_edge_case_documents()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.repeated_passages(spark, str(tmp_path)).toArrow()
    assert_same_rows(actual, run_sql(str(tmp_path), queries_sql.REPEATED_PASSAGES))
    removed_counts = {row["doc_id"]: row["n_removed"] for row in collect_rows(actual)}
    assert [removed_counts[doc_id] for doc_id in (1, 2, 3, 9007)] == [0, 50, 0, 0]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("width_bits", [2, 20])
def test_dedup_is_exact_across_partitions_even_with_saturated_sketch(spark, width_bits):
    shared_passage = prose(9, seed=0)
    docs = [
        (n, f" {prose(40, n, vocabulary=4)}\n{shared_passage * (n % 3 == 0)}")
        for n in range(90)
    ]
    docs += make_edge_case_documents()
    rows = collect_rows(
        drop_duplicate_passages(frame(spark, docs), 7, 20_000, width_bits)
    )

    def get_removed_positions(row: dict) -> frozenset:
        return frozenset(
            n for span in row["removed_spans"] for n in range(*span.values())
        )

    actual = Counter(
        (row["doc_id"], row["text"], get_removed_positions(row)) for row in rows
    )
    assert actual == brute_force_dedup(docs, 7)
    assert_extra_columns_preserved(rows)


def test_merged_sketch_flags_all_duplicates_with_few_false_positives(spark):
    keys_df = spark.range(60_000).selectExpr(
        "id % 7 AS part", "xxhash64(id % 55000) AS hash", "id"
    )

    def get_hashes(partition):
        return partition["hash"].to_numpy().view(np.uint64)

    candidates = count_min.find_duplicate_candidates(
        keys_df, get_hashes, shards=3, width_bits=17
    ).toArrow()
    partition, partition_candidates = (
        table.filter(pc.field("part") == 2) for table in (keys_df.toArrow(), candidates)
    )
    is_candidate = count_min.is_duplicate_candidate(
        get_hashes(partition), partition_candidates, shards=3
    )
    is_duplicate = partition["id"].to_numpy() % 55_000 < 5000
    assert (
        is_candidate[is_duplicate].all() and is_candidate[~is_duplicate].mean() < 0.01
    )


def test_handles_empty_input_and_null_text(spark):
    assert drop_duplicate_passages(frame(spark, [])).isEmpty()
    assert drop_duplicate_passages(frame(spark, [(1, None)])).first().text is None
