"""The insults in this module are nonsense words, made up for the tests."""

import zlib
from collections import Counter

import numpy as np
import pytest

from habitmap.llm import queries
from habitmap.llm.toxicity import ToxicityModel, hash_ngrams, train_toxicity
from tests.llm.support import (
    assert_extra_columns_preserved,
    to_multiset,
    frame,
    make_edge_case_documents,
    prose,
    read_stored_rows,
)
from tests.support import collect_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_text(doc_id: int) -> str:
    insult = f" grobnik{'aeiou'[doc_id % 5]}, Zarkwit! " if doc_id % 4 == 0 else " "
    return prose(20, doc_id) + insult + prose(20, doc_id + 1000)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs = [
        (doc_id, make_text(doc_id)) for doc_id in range(200)
    ] + make_edge_case_documents()
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    labels += [
        (9001, 0),
        (9006, 0),
        (9009, 0),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (777, 1),
    ]
    return train_toxicity(frame(spark, docs), frame(spark, labels, LABEL_SCHEMA))


def test_classifies_held_out_sample_documents(spark, sample_tables):
    labels = dict(read_stored_rows(sample_tables, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, sample_tables).collect()
    assert len(rows) == len(read_stored_rows(sample_tables, "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    clean_scores, toxic_scores = (
        np.array(
            [
                row.score
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert np.mean(toxic_scores[:, None] > clean_scores) > 0.9
    assert np.mean(toxic_scores >= 0.7) > 0.7 and np.mean(clean_scores >= 0.7) < 0.02
    train_ids = {
        row.doc_id
        for row in queries.load_training_labels(spark, sample_tables).collect()
    }
    assert train_ids == set(labels) - {row.doc_id for row in rows if row.held_out}


def test_detects_unseen_inflections_at_end_of_text(spark, model):
    docs = [
        (1, prose(80, seed=5000) + " GROBNIKS and zarkwits"),
        (2, prose(80, seed=5001)),
    ]
    assert [row.doc_id for row in model.drop_toxic(frame(spark, docs)).collect()] == [2]


def test_edge_case_scores_depend_only_on_text(spark, model):
    df = frame(spark, make_edge_case_documents())
    rows = collect_rows(model.score(df.withColumn("score", df.text)))
    assert to_multiset(rows, "doc_id", "text") == Counter(make_edge_case_documents())
    scores = {row["text"]: row["score"] for row in rows}
    assert all(
        row["score"] == scores[row["text"]] and not row["predicted"] for row in rows
    )
    assert 0 < scores[None] == scores[""]
    assert_extra_columns_preserved(rows)
    assert model.score(frame(spark, [])).isEmpty()


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.json")
    np.testing.assert_equal(
        vars(ToxicityModel.load(spark, f"{tmp_path}/model.json")), vars(model)
    )


def test_ngram_hashes_ignore_case_and_punctuation():
    assert hash_ngrams("Élan,  VITAL!").tolist() == hash_ngrams("élan vital").tolist()
    assert len(hash_ngrams("abcde")) == 4 + 3 + 2 + 1 and not len(hash_ngrams(""))


@pytest.mark.parametrize("count, max_rows, expected", [(0, 10, 1 / 2), (50, 8, 1 / 10)])
def test_falls_back_to_smoothed_prior_without_toxic_examples(
    spark, count, max_rows, expected
):
    docs_df = frame(spark, [(doc_id, make_text(doc_id)) for doc_id in range(count)])
    labels_df = frame(spark, [(doc_id, 0) for doc_id in range(count)], LABEL_SCHEMA)
    scored_df = train_toxicity(docs_df, labels_df, max_rows).score(
        frame(spark, [(1, "any"), (2, None)])
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([expected] * 2)
