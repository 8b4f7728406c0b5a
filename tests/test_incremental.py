"""Test that tables reach the same final state when loads are split, replayed or interrupted."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from habitmap.errors import NoProfileError
from habitmap.frames import create_local_dataframe
from habitmap.operators import skew
from habitmap.operators.centers import assign
from habitmap.operators.scoring import cluster_thresholds
from habitmap.plans import history
from habitmap.plans.profile_state import ProfileState
from habitmap.plans.scoring_jobs import score_feed
from habitmap.queries import alerting_sql, inputs, loading_sql, profiles_sql
from habitmap.sources.incremental import KeyedTable, BatchAppendTable
from habitmap.sources.tables import read_table
from tests.support import SimulatedCrash, assert_same_rows, run_sql, crash_on_call

SCHEMA = "id bigint, value string"


def read_files_as_batches(spark, folder: str, table_name: str):
    """Read each file of a table as a separate batch, including one duplicate batch."""
    return [
        spark.read.parquet(f"{folder}/{table_name}.parquet/{part}.parquet")
        for part in (2, 0, 2, 1)
    ]


def rows(spark, values: dict[int, str]):
    return create_local_dataframe(
        spark, [{"id": key, "value": values[key]} for key in values], SCHEMA
    )


def list_partition_files(table: KeyedTable, partition: str = "") -> set[Path]:
    return set(Path(table.path, partition).rglob("*.parquet"))


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["id"], F.col("id") % 2)
    table.upsert(rows(spark, {1: "a", 2: "b", 3: "c"}))
    return table


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_upsert_rewrites_only_affected_partitions(
    spark, table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    even_partition_files = list_partition_files(table, "part=0")
    table.upsert(rows(spark, {3: "C", 5: "E"}))
    assert dict(table.read().collect()) == {1: "a", 2: "b", 3: "C", 5: "E"}
    assert (
        even_partition_files
        and list_partition_files(table, "part=0") == even_partition_files
    )


def test_interrupted_upsert_is_atomic_and_retryable(spark, table, monkeypatch):
    files_before = list_partition_files(table)
    updates = rows(spark, {2: "B", 3: "C"})
    monkeypatch.setattr(KeyedTable, "_switch", crash_on_call(KeyedTable._switch))
    with pytest.raises(SimulatedCrash):
        table.upsert(updates)
    assert dict(table.read().collect()) == {1: "a", 2: "b", 3: "c"}

    # The crash could also occur after Spark has overwritten only one of the two partitions.
    for file in list_partition_files(table, "part=1") - files_before:
        file.unlink()
    assert dict(table.read().collect()) == {1: "a", 2: "b", 3: "c"}
    table.upsert(updates)
    assert dict(table.read().collect()) == {1: "a", 2: "B", 3: "C"}


def test_partially_published_upsert_is_recovered_on_next_access(
    spark, table, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "_publish", crash_on_call(KeyedTable._publish))
    with pytest.raises(SimulatedCrash):
        table.upsert(rows(spark, {2: "B", 3: "C"}))
    # Simulate a crash after Spark deletes a partition but before it commits the replacement.
    for file in list_partition_files(table, "part=1"):
        file.unlink()
    table.upsert(rows(spark, {4: "D"}))
    assert dict(table.read().collect()) == {1: "a", 2: "B", 3: "C", 4: "D"}


def test_direct_parquet_read_returns_one_row_per_key_and_storage_is_bounded(
    spark, table
):
    for value in "xyz":
        table.upsert(rows(spark, {1: value}))
        parquet_rows = spark.read.parquet(table.path).select("id", "value").collect()
        assert (
            sorted(parquet_rows)
            == sorted(table.read().collect())
            == [(1, value), (2, "b"), (3, "c")]
        )
    all_versions_df = spark.read.schema(SCHEMA).parquet(
        *map(str, list_partition_files(table))
    )
    assert all_versions_df.filter("id = 1").count() == 2


def test_empty_upsert_is_noop(spark, table):
    files_before = list_partition_files(table)
    table.upsert(rows(spark, {}))
    assert list_partition_files(table) == files_before and table.read().count() == 3


def test_small_upserts_do_not_accumulate_small_files(spark, table):
    for key in 5, 7, 9, 11:
        table.upsert(rows(spark, {key: "new"}))
    assert table.read().count() == 7 and len(table.read().inputFiles()) <= 3


def test_merge_arrivals_handles_out_of_order_and_duplicate_batches(
    spark, awkward_tables, tmp_path
):
    path = str(tmp_path / "history")
    for batch in read_files_as_batches(spark, awkward_tables, "login_arrivals"):
        history.initialize_history(
            read_table(spark, awkward_tables, "login_activity"), path
        )
        history.merge_arrivals(batch, path)
    expected = run_sql(awkward_tables, loading_sql.MERGED_HISTORY)
    assert_same_rows(history.read_history(spark, path), expected)


def test_profile_merges_each_vector_exactly_once(
    spark, awkward_tables, tmp_path, monkeypatch
):
    state = ProfileState(spark, str(tmp_path))
    batches = read_files_as_batches(spark, awkward_tables, "vector_feed")
    with pytest.raises(NoProfileError):
        state.merge(batches[0])
    centers = inputs.given_centers(spark, awkward_tables)
    state.start(read_table(spark, awkward_tables, "day_vectors"), centers)
    monkeypatch.setattr(
        BatchAppendTable, "write", crash_on_call(BatchAppendTable.write, 2)
    )
    with pytest.raises(SimulatedCrash):
        state.merge(batches[-1])
    for batch in batches:
        state.merge(batch)
    assert_same_rows(
        state.profile(), run_sql(awkward_tables, profiles_sql.MERGED_PROFILE)
    )


def test_rescoring_vectors_replaces_existing_rows(spark, awkward_tables, tmp_path):
    centers = inputs.given_centers(spark, awkward_tables)
    path = str(tmp_path / "verdicts")
    thresholds = cluster_thresholds(
        assign(read_table(spark, awkward_tables, "day_vectors"), centers)
    )
    first_batch, *remaining_batches = read_files_as_batches(
        spark, awkward_tables, "vector_feed"
    )
    score_feed(
        first_batch, centers, thresholds.withColumn("threshold", F.lit(0.0)), path
    )
    for batch in remaining_batches:
        scored = score_feed(batch, centers, thresholds, path)
    assert_same_rows(scored, run_sql(awkward_tables, alerting_sql.SCORED_FEED))
