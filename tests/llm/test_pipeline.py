from collections import Counter

import pytest

import corpus_pipeline
from habitmap.storage import materialize
from tests.llm.support import (
    assert_extra_columns_preserved,
    to_multiset,
    frame,
    make_edge_case_documents,
    read_stored_rows,
)
from tests.llm.test_line_dedup import brute_force_dedup as without_repeated_lines
from tests.llm.test_simhash import by_brute_force as simhash_groups
from tests.support import collect_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_consumes_previous_stage_output(spark, small_tables, monkeypatch):
    inputs = []

    def capture_inputs(stage):
        def wrapper(spark, docs_df, sf_dir):
            assert all(file.endswith(".parquet") for file in docs_df.inputFiles())
            inputs.append(collect_rows(docs_df))
            return stage(spark, docs_df, sf_dir)

        return wrapper

    stages = [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = collect_rows(corpus_pipeline.run(spark, small_tables))
    assert all(list(rows[0]) == list(inputs[0][0]) for rows in inputs)
    assert all(row["n_chars"] == len(row["text"]) for rows in inputs for row in rows)
    raw, non_toxic, line_deduped, doc_deduped, mixed = (
        to_multiset(rows, "doc_id", "text") for rows in inputs
    )

    labels = dict(read_stored_rows(small_tables, "labels", "doc_id", "toxic"))
    rejected = Counter(labels.get(doc_id) for doc_id, _ in raw - non_toxic)
    assert (
        non_toxic < raw and rejected[1] > sum(labels.values()) / 2 and not rejected[0]
    )
    assert line_deduped == Counter(
        row[:2] for row in without_repeated_lines(list(non_toxic), "0.8")
    )
    canonical_ids = {root for _, _, root in simhash_groups(list(line_deduped))}
    assert doc_deduped < line_deduped and sorted(
        doc_id for doc_id, _ in doc_deduped
    ) == sorted(canonical_ids)
    assert mixed < doc_deduped and {row["doc_id"] for row in pieces} == {
        doc_id for doc_id, _ in mixed
    }


@pytest.mark.parametrize("docs", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_all_stages_handle_edge_case_and_empty_inputs(spark, tmp_path, docs):
    frame(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    df = frame(spark, docs, SCHEMA)
    df = df.withColumns(dict.fromkeys(["epoch", "domain", "n_removed"], df["row"]))
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        result_df = materialize(stage(spark, df, str(tmp_path)))
        assert result_df.dtypes == df.dtypes
        df = result_df
    rows = collect_rows(df)
    assert_extra_columns_preserved(rows)
    assert all(
        row["epoch"] == row["domain"] == row["n_removed"] == "own row" for row in rows
    )
    packed_doc_ids = to_multiset(collect_rows(pack(spark, df, str(tmp_path))), "doc_id")
    assert set(packed_doc_ids) == set(to_multiset(rows, "doc_id")) and bool(
        rows
    ) == bool(docs)
