from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from habitmap.llm import queries
from habitmap.llm.mixing import MixtureConfig, compute_leaf_budgets, sample_mixture
from tests.llm.support import (
    assert_extra_columns_preserved,
    to_multiset,
    frame,
    make_edge_case_documents,
)
from tests.support import collect_rows

SCHEMA = "doc_id bigint, text string, lang string, source string"
SUPPLY_BY_LANG_AND_SOURCE = {
    ("en", "blog"): 50,
    ("en", "forum"): 2000,
    ("de", "blog"): 100,
    ("en", "novel"): 3000,
}
RECIPE = MixtureConfig({"novel": "books"}, {"web": 3}, {"en": 2}, other_domain="web")


@pytest.fixture(scope="module")
def corpus(spark):
    """Return ten-word documents matching the token counts in `SUPPLY_BY_LANG_AND_SOURCE`."""
    leaves = [
        leaf
        for leaf, tokens in SUPPLY_BY_LANG_AND_SOURCE.items()
        for _ in range(tokens // 10)
    ]
    return frame(
        spark, [(n, "word " * 10, *leaf) for n, leaf in enumerate(leaves)], SCHEMA
    )


@pytest.mark.parametrize(
    "changes, expected",
    [
        pytest.param({"total_tokens": 160}, [40, 40, 40, 40], id="plenty"),
        pytest.param(
            {"total_tokens": 400}, [50, 150, 100, 100], id="a sibling source helps"
        ),
        pytest.param(
            {"total_tokens": 800}, [50, 450, 100, 200], id="then a sibling language"
        ),
        pytest.param(
            {"total_tokens": 4000}, [50, 2000, 100, 1850], id="then another domain"
        ),
        pytest.param({"total_tokens": 9000}, [50, 2000, 100, 3000], id="nobody can"),
        pytest.param(
            {"total_tokens": 800, "max_epochs": 2.5}, [125, 275, 200, 200], id="repeats"
        ),
        pytest.param(
            {"total_tokens": 400, "source_weights": {"forum": 0}}, [50, 0, 100, 250]
        ),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(corpus, changes, expected):
    leaves = compute_leaf_budgets(corpus, replace(RECIPE, **changes)).collect()
    assert {(row.lang, row.source): row.budget for row in leaves} == dict(
        zip(SUPPLY_BY_LANG_AND_SOURCE, expected)
    )


def test_samples_shortest_epoch_prefix_that_meets_each_leaf_budget(
    spark, sample_tables, assert_no_python
):
    mixture_df = queries.source_mixture(spark, sample_tables)
    assert_no_python(mixture_df)
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    config = queries.MIXTURE_CONFIG
    sort_keys = [
        F.expr(f"xxhash64({config.seed}, {epoch}L, doc_id, hash(text))")
        for epoch in (0, 1)
    ]
    candidates_by_leaf = defaultdict(list)
    for row in docs_df.withColumn("draws", F.array(*sort_keys)).collect():
        for epoch, key in enumerate(row.draws):
            candidates_by_leaf[row.lang, row.source].append(
                (epoch, key % 2**64, row.doc_id, row.text)
            )

    expected = Counter()
    leaves = compute_leaf_budgets(docs_df, config).collect()
    for leaf in leaves:
        remaining_budget = leaf.budget
        for epoch, _, doc_id, text in sorted(
            candidates_by_leaf[leaf.lang, leaf.source]
        ):
            if remaining_budget > 0:
                expected[doc_id, epoch] += 1
                remaining_budget -= len(text.encode().split())
    assert to_multiset(collect_rows(mixture_df), "doc_id", "epoch") == expected
    total_tokens = sum(leaf.tokens for leaf in leaves)
    for domain, weight in config.domain_weights.items():
        budget = sum(leaf.budget for leaf in leaves if leaf.domain == domain)
        assert budget == pytest.approx(total_tokens * weight / 100, rel=1e-3)


def test_sampling_depends_on_seed_but_not_partitioning(corpus, request):
    def sample_doc_ids(docs_df, seed: int) -> Counter:
        config = replace(RECIPE, total_tokens=800, seed=seed)
        return to_multiset(
            collect_rows(sample_mixture(docs_df, config, tokens=F.length("text") / 5)),
            "doc_id",
        )

    first = sample_doc_ids(corpus, 1)
    second = sample_doc_ids(corpus, 2)
    assert first != second and first.total() == second.total() == 80
    request.getfixturevalue("as_if_large")
    assert sample_doc_ids(corpus.repartition(5), 1) == first


def test_samples_edge_case_rows_unless_text_is_null_or_blank(spark):
    docs = [
        (doc_id, text, None, None if doc_id else "named")
        for doc_id, text in make_edge_case_documents()
    ]
    df = frame(spark, docs, SCHEMA).withColumn("epoch", F.lit("replaced"))
    rows = collect_rows(sample_mixture(df, MixtureConfig(corpus_share=3, max_epochs=2)))
    non_blank_docs = [doc for doc in docs if (doc[1] or "").strip()]
    expected = Counter((*doc, epoch) for doc in non_blank_docs for epoch in (0, 1))
    assert to_multiset(rows, "doc_id", "text", "lang", "source", "epoch") == expected
    assert_extra_columns_preserved(rows)


def test_empty_input_returns_empty_mixture(spark):
    assert sample_mixture(frame(spark, [], SCHEMA), RECIPE).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig(lang_weights={"en": -1})
