import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from habitmap.llm import line_dedup, queries
from habitmap.llm.line_dedup import drop_duplicate_lines, repeated_lines
from habitmap.llm.rarity import may_recur, with_ranks
from habitmap.storage import materialize
from tests.llm.support import (
    assert_extra_columns_preserved,
    to_multiset,
    frame,
    make_edge_case_documents,
    prose,
    read_stored_rows,
)
from tests.support import collect_rows


def brute_force_dedup(docs: list[tuple], threshold: str) -> Counter:
    """Deduplicate lines by Jaccard similarity to every earlier line, using an inverted index."""
    cutoff = Fraction(threshold)
    postings = defaultdict(list)
    sizes = []
    results = {}
    for doc_id, text in sorted({doc for doc in docs if doc[0] is not None and doc[1]}):
        retained_lines, lines = [], text.split("\n")
        for line in lines:
            words = set(line.encode().split())
            overlap = np.bincount(
                [n for word in words for n in postings[word]], minlength=len(sizes)
            )
            union = np.array(sizes, int) + len(words) - overlap
            if (
                not words
                or (overlap * cutoff.denominator < union * cutoff.numerator).all()
            ):
                retained_lines.append(line)
            for word in words:
                postings[word].append(len(sizes))
            sizes.append(len(words))
        results[doc_id, text] = "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )
    return Counter(
        (doc_id, *results.get((doc_id, text), (text, 0))) for doc_id, text in docs
    )


def make_edited_documents(count: int) -> list[tuple]:
    """Generate documents from successive small line edits, so many pairs are near any threshold."""
    rng = random.Random(4)
    lines = [
        prose(rng.choice([1, 4, 9, 20, 150]), seed, 400).split() for seed in range(30)
    ]
    while len(lines) < 5 * count:
        words = list(rng.choice(lines))
        for _ in range(rng.randint(0, len(words) // 6 + 1)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = [
                f"w{rng.randrange(400)}"
            ] * rng.randint(0, 1)
        lines.append(words)
    rng.shuffle(lines)
    return [(n, "\n".join(map(" ".join, lines[n::count]))) for n in range(count)]


def test_sample_line_dedup_matches_brute_force(spark, small_tables, assert_no_python):
    result_df = queries.texts_without_repeated_lines(spark, small_tables)
    expected = brute_force_dedup(
        read_stored_rows(small_tables, "documents", "doc_id", "text"), "0.8"
    )
    assert Counter(result_df.collect()) == expected
    assert_no_python(result_df)


@pytest.mark.parametrize(
    "threshold, waves, large", [("0.8", 2, True), ("0.55", 1, False)]
)
def test_edited_and_edge_case_lines_match_brute_force(
    spark, request, threshold, waves, large
):
    if large:
        request.getfixturevalue("as_if_large")
    boundary_doc = (-5, "a b c d\n\na b c d e\n\nb c d e\nd c b a a\nA B C D")
    docs = [*make_edited_documents(150), *make_edge_case_documents(), boundary_doc]
    rows = collect_rows(
        drop_duplicate_lines(frame(spark, docs), float(threshold), waves)
    )
    assert to_multiset(rows, "doc_id", "text", "n_removed") == brute_force_dedup(
        docs, threshold
    )
    assert (-5, "a b c d\n\n\nA B C D") in to_multiset(rows, "doc_id", "text")
    assert_extra_columns_preserved(rows)


def test_deduplicates_dense_cluster_without_materializing_all_pairs(spark):
    words, row_counts = prose(40, seed=1).split(), []
    docs = [
        (n, " ".join([*words[: n % 40], f"own{n}", *words[n % 40 + 1 :]]))
        for n in range(1500)
    ]

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    removed_df = (
        repeated_lines(frame(spark, docs), 0.8, 1, materialize_and_count)
        .select("doc_id")
        .distinct()
    )
    assert sorted(doc_id for (doc_id,) in removed_df.collect()) == list(range(1, 1500))
    assert max(row_counts) < 10 * len(docs)


def test_removes_exact_duplicates_before_counting_and_ranking_words(spark, monkeypatch):
    boilerplate = prose(12, seed=100)
    ranked_lines = Counter()
    docs = [
        (n, f"{boilerplate}\n{prose(12, seed=n)}\n \t\n{boilerplate}")
        for n in range(20)
    ]

    def with_ranks_spy(lines_df):
        ranked_lines.update(row.line for row in lines_df.collect() if row.line.strip())
        return with_ranks(lines_df)

    monkeypatch.setattr(line_dedup, "with_ranks", with_ranks_spy)
    rows = collect_rows(drop_duplicate_lines(frame(spark, docs)))
    assert to_multiset(rows, "doc_id", "text", "n_removed") == brute_force_dedup(
        docs, "0.8"
    )
    assert ranked_lines == Counter(
        [boilerplate, *(prose(12, seed=n) for n in range(20))]
    )


def test_one_and_two_bitmap_lines_match_in_either_order(spark):
    docs = []
    for n, sizes in enumerate(
        [(64, 80), (80, 64), (52, 65), (65, 52), (64, 81), (65, 51)]
    ):
        lines = (" ".join(f"w{n}.{word}" for word in range(size)) for size in sizes)
        docs.append((n, "\n".join(lines)))
    rows = collect_rows(drop_duplicate_lines(frame(spark, docs)))
    assert to_multiset(rows, "doc_id", "n_removed") == Counter(
        enumerate([1, 1, 1, 1, 0, 0])
    )


def test_ranks_rarer_words_first_using_subquery_lookup(spark):
    words = "once", "few", "some", "usual"
    docs = [
        (start, "\t ".join(words[start:]))
        for start in range(4)
        for _ in range(5**start)
    ]
    lines_df = frame(spark, docs).select("doc_id", F.col("text").alias("line"))
    ranked_df = with_ranks(materialize(lines_df)).select("doc_id", "ranks")
    ranks = dict(ranked_df.collect())
    assert len(ranks[0]) == 4 and all(
        ranks[start] == ranks[0][start:] for start in range(4)
    )
    assert re.search(
        r"lambdafunction.*Subquery", ranked_df._jdf.queryExecution().toString()
    )
    may_recur_df = ranked_df.filter("doc_id = 0").select(
        F.transform("ranks", may_recur)
    )
    assert may_recur_df.first()[0] == [False, True, True, True]


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(frame(spark, []), waves=1).isEmpty()
