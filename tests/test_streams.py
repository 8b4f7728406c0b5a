"""Check that streaming output stays correct across multiple batches, a crash and a restart."""

import os
import time
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from habitmap.frames import create_local_dataframe
from habitmap.operators.centers import assign
from habitmap.operators.fences import fit_fences
from habitmap.operators.scoring import cluster_thresholds
from habitmap.plans.csv_jobs import ExportStore
from habitmap.plans.model import ProfileModel, ProfileSettings
from habitmap.plans.scoring_jobs import score_deliveries
from habitmap.plans.training import train
from habitmap.queries import inputs, loading_sql, streams, streams_sql
from habitmap.schemas import ARRIVAL_SCHEMA, MEASURES, TABLE_SCHEMAS
from habitmap.sources.tables import read_table
from habitmap.streaming import alerts, ingest, learning, monitors, retraining
from habitmap.streaming.runner import read_stream
from habitmap.streaming.snapshots import SnapshotStore
from tests import brute_force as brute
from tests.support import (
    assert_components,
    assert_same_rows,
    assert_scored_deliveries,
    latest_output_path,
    collect_rows,
    run_sql,
)


class StreamHarness:
    """Write batches to a landing directory and restart the streaming query for each one.

    Each batch's files have modification times 60 days earlier than the previous batch's.
    """

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.landing = folder / "landing"
        self.output = str(folder / "output")
        self.landing.mkdir()

    def run(self, batch_writers: list[Callable[[], object]], start_query) -> None:
        for batch_id, write_batch in enumerate(batch_writers):
            existing_files = set(self.landing.rglob("*"))
            write_batch()
            for file in set(self.landing.rglob("*")) - existing_files:
                os.utime(file, (time.time() - 60 * 86_400 * batch_id,) * 2)
            start_query().awaitTermination()
            if batch_id == 1:
                self.crash_before_committing(batch_id)
                start_query().awaitTermination()

    def run_parts(self, table_name: str, parts: list[pa.Table], start_query) -> None:
        batch_writers = [
            partial(pq.write_table, part, self.landing / f"{i}.parquet")
            for i, part in enumerate(parts)
        ]
        stream = read_stream(self.spark, str(self.landing), TABLE_SCHEMAS[table_name])
        self.run(batch_writers, lambda: start_query(stream))

    def run_table(self, folder: str, table_name: str, start_query) -> None:
        """Stream a table as one single-row batch and two large ones, not in event-time order."""
        rows = pq.read_table(f"{folder}/{table_name}.parquet")
        self.run_parts(
            table_name,
            [rows[:1], rows[1 : len(rows) // 2], rows[len(rows) // 2 :]],
            start_query,
        )

    def crash_before_committing(self, batch_id: int) -> None:
        """Delete a batch's commit files to simulate a crash between its writes and its commit."""
        for commit_file in Path(self.output, "checkpoint", "commits").glob(
            f"*{batch_id}*"
        ):
            commit_file.unlink()


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def test_exports_are_ingested_exactly_once(spark, awkward_tables, feed):
    archive = brute.table(awkward_tables, "login_csv_lines").sort_values("line_no")
    texts = [
        "".join(f"{line}\n" for line in rows.line)
        for _, rows in archive.groupby("file_name")
    ]

    def write_exports(offset: int) -> None:
        for i in range(offset, len(texts), 3):
            (feed.landing / f"{i}.csv").write_text(texts[i], encoding="utf-8")

    feed.run(
        [partial(write_exports, offset) for offset in range(3)],
        lambda: ingest.start_export_ingest(spark, str(feed.landing), feed.output),
    )
    totals_df = ingest.read_daily_totals(spark, feed.output)
    assert_same_rows(totals_df, run_sql(awkward_tables, streams_sql.DAILY_TOTALS))
    store = ExportStore(spark, feed.output)
    accepted = run_sql(awkward_tables, loading_sql.ACCEPTED_LINES)
    assert_same_rows(
        store.activity().drop("file_name"), accepted.drop_columns("file_name")
    )
    assert store.quarantine().count() == len(archive) - len(accepted) - len(texts)


def test_export_parts_can_arrive_in_different_batches(spark, feed):
    def write_part(part: int) -> None:
        folder = feed.landing / "export=large.csv" / f"part={part}"
        folder.mkdir(parents=True)
        (folder / "lines.txt").write_text(f"Date,lockouts\n2025-01-01,{part}\n")

    feed.run(
        [lambda: write_part(1), lambda: write_part(2)],
        lambda: ingest.start_export_ingest(spark, str(feed.landing), feed.output),
    )
    activity_df = (
        ExportStore(spark, feed.output).activity().select("file_name", "lockouts")
    )
    assert sorted(activity_df.collect()) == [("large.csv", 1), ("large.csv", 2)]


def test_wide_table_handles_out_of_order_cell_versions(spark, awkward_tables, feed):
    feed.run_table(
        awkward_tables, "login_cells", lambda s: ingest.start_wide_table(s, feed.output)
    )
    wide_df = ingest.read_wide_table(spark, feed.output)
    assert_same_rows(wide_df, run_sql(awkward_tables, streams_sql.WIDE_ROWS))


def test_outlier_counts_deduplicate_deliveries(spark, awkward_tables, feed):
    fences = fit_fences(read_table(spark, awkward_tables, "login_activity"), MEASURES)
    feed.run_table(
        awkward_tables,
        "login_arrivals",
        lambda s: monitors.start_breach_counts(s, fences, feed.output),
    )
    counts_df = monitors.breach_counts_table(spark, feed.output).read()
    assert_same_rows(
        counts_df, run_sql(awkward_tables, streams_sql.DAILY_OUTLIER_COUNTS)
    )


def assert_weekly_fences(actual_df, folder: str) -> None:
    arrivals = brute.table(folder, "login_arrivals").drop_duplicates("delivery_id")
    values = arrivals.dropna(subset="login_date").melt("login_date", list(MEASURES))
    values = values[np.isfinite(values.value)]
    week_starts = values.login_date.map(lambda day: day - timedelta(days=day.weekday()))
    groups = dict(list(values.groupby([week_starts, "variable"]).value))
    rows = collect_rows(actual_df)
    assert sorted((row["week_start"], row["feature"]) for row in rows) == sorted(groups)
    for row in rows:
        brute.assert_approximate_fence(
            row, groups[row["week_start"], row["feature"]], error=0.01
        )


def test_weekly_fences_are_within_rank_error(spark, sample_tables):
    assert_weekly_fences(
        streams.stream_approx_quartiles(spark, sample_tables), sample_tables
    )


def test_weekly_fences_include_late_data(spark, awkward_tables, feed):
    feed.run_table(
        awkward_tables,
        "login_arrivals",
        lambda s: monitors.start_weekly_fences(s, feed.output),
    )
    assert_weekly_fences(
        monitors.weekly_fences_table(spark, feed.output).read(), awkward_tables
    )


def test_window_profiles_include_late_data(spark, awkward_tables, feed):
    centers = inputs.given_centers(spark, awkward_tables)
    feed.run_table(
        awkward_tables,
        "vector_feed",
        lambda s: monitors.start_window_profiles(s, centers, feed.output),
    )
    profiles_df = monitors.window_profiles_table(spark, feed.output).read()
    assert_same_rows(profiles_df, run_sql(awkward_tables, streams_sql.WINDOW_PROFILES))


def test_redelivered_vectors_do_not_duplicate_alerts(spark, awkward_tables, feed):
    centers = inputs.given_centers(spark, awkward_tables)
    accounts_df = read_table(spark, awkward_tables, "accounts")
    thresholds = cluster_thresholds(
        assign(read_table(spark, awkward_tables, "day_vectors"), centers)
    )
    feed.run_table(
        awkward_tables,
        "vector_feed",
        lambda stream: alerts.start_alerts(
            stream, centers, thresholds, accounts_df, feed.output
        ),
    )
    alerts_df = alerts.alerts_table(spark, feed.output).read().drop("load")
    assert_same_rows(alerts_df, run_sql(awkward_tables, streams_sql.ALERTS))
    vectors = brute.table(awkward_tables, "vector_feed")
    quarantined = alerts.quarantine_table(spark, feed.output).read().collect()
    invalid_ids = set(vectors.vector_id) - set(
        brute.filter_valid_vectors(vectors).vector_id
    )
    assert sorted(row.vector_id for row in quarantined) == sorted(invalid_ids)


def test_streaming_pca_matches_batch_fit(spark, sample_tables, empty_tables):
    rows = collect_rows(streams.stream_pca_refresh(spark, sample_tables))
    assert_components(rows, brute.feed(sample_tables))
    assert streams.stream_pca_refresh(spark, empty_tables).isEmpty()


def test_streaming_pca_merges_statistics_across_batches(spark, awkward_tables, feed):
    feed.run_table(
        awkward_tables,
        "vector_feed",
        lambda s: learning.start_component_refresh(s, 12, feed.output),
    )
    rows = collect_rows(learning.read_components(spark, feed.output))
    assert_components(rows, brute.feed(awkward_tables))


def assert_cost_close_to_refit(actual_df, folder: str) -> None:
    rows, points, (ids, initial_centers) = (
        collect_rows(actual_df),
        brute.feed(folder),
        brute.read_given_centers(folder, "k6"),
    )
    assert [row["center_id"] for row in rows] == ids
    assert {sum(row["absorbed"] for row in rows), *(row["n"] for row in rows)} == {
        len(points)
    }
    refit_cost = brute.cost(points, brute.lloyd(points, initial_centers)[0])
    assert brute.cost(points, [row["center"] for row in rows]) <= 1.15 * refit_cost


def test_streaming_kmeans_cost_is_close_to_batch_refit(spark, tables):
    assert_cost_close_to_refit(streams.stream_kmeans_update(spark, tables), tables)


def test_streaming_kmeans_is_robust_to_biased_batches(spark, sample_tables, feed):
    rows = pq.read_table(f"{sample_tables}/vector_feed.parquet")
    noon_values = [
        (vector or [0] * 12)[6] or 0 for vector in rows["features"].to_pylist()
    ]
    parts = [
        rows.take(indices) for indices in np.array_split(np.argsort(noon_values), 4)
    ]
    initial_centers = inputs.given_centers(spark, sample_tables, "k6")
    feed.run_parts(
        "vector_feed",
        parts,
        lambda s: learning.start_center_updates(s, initial_centers, feed.output),
    )
    assert_cost_close_to_refit(
        learning.read_centers(spark, initial_centers, feed.output), sample_tables
    )


def test_empty_stream_leaves_centers_unchanged(spark, empty_tables):
    rows = collect_rows(streams.stream_kmeans_update(spark, empty_tables))
    assert [row["center"] for row in rows] == brute.read_given_centers(
        empty_tables, "k6"
    )[1].tolist()


def test_streaming_scoring_uses_saved_model(spark, sample_tables):
    scored_df = streams.stream_score_job(spark, sample_tables)
    model = ProfileModel.load(
        spark, f"{latest_output_path(spark, 'stream-scoring')}/model.json"
    )
    assert_scored_deliveries(scored_df, sample_tables, model.clusters.centers)


def test_streaming_scoring_matches_batch_scoring(spark, awkward_tables, feed, tmp_path):
    history_df = read_table(spark, awkward_tables, "login_activity")
    model_path = str(tmp_path / "model.json")
    model = train(
        history_df, ["record_id"], MEASURES, ProfileSettings(ks=[3], alpha=-3)
    )
    model.save(spark, model_path)
    feed.run_table(
        awkward_tables,
        "login_arrivals",
        lambda s: alerts.start_delivery_scoring(s, model_path, feed.output),
    )
    expected_df = score_deliveries(
        read_table(spark, awkward_tables, "login_arrivals"), model
    )
    assert {row.status for row in expected_df.collect()} == {
        "normal",
        "anomaly",
        "incomplete",
    }
    assert_same_rows(alerts.read_scored_deliveries(spark, feed.output), expected_df)


def test_deliveries_are_scored_by_model_active_on_arrival(spark, sample_tables):
    scored = (
        streams.stream_retrain_on_drift(spark, sample_tables)
        .orderBy("sent_at")
        .toPandas()
    )
    delivery_ids = set(brute.table(sample_tables, "login_arrivals").delivery_id)
    assert sorted(scored.delivery_id) == sorted(delivery_ids)
    assert (
        scored.model_version.iloc[0] == 0
        and scored.model_version.is_monotonic_increasing
    )
    output = latest_output_path(spark, "stream-retraining")
    centers = ProfileModel.load(spark, f"{output}/model.json").clusters.centers
    assert_scored_deliveries(
        retraining.read_scored_records(spark, output), sample_tables, centers
    )


def test_later_input_files_are_scored_by_retrained_model(spark, small_tables, tmp_path):
    history = pq.read_table(f"{small_tables}/login_activity.parquet")
    pq.write_table(history, tmp_path / "login_activity.parquet")
    landing_dir = tmp_path / "login_arrivals.parquet"
    rng = np.random.default_rng(9)
    landing_dir.mkdir()
    # Synthetic data: login activity far above historical levels, with some duplicate deliveries.
    sent_at = datetime(2025, 7, 1, tzinfo=UTC)
    rows = [
        {
            "delivery_id": key,
            "record_id": key,
            "login_date": sent_at.date(),
            "sent_at": sent_at,
        }
        | dict(zip(MEASURES, rng.poisson(500 + 200 * (key % 2), 10).tolist()))
        for key in range(400)
    ]
    for i, part in enumerate([rows[:300], rows[250:]]):
        file = landing_dir / f"{i}.parquet"
        pq.write_table(
            create_local_dataframe(spark, part, ARRIVAL_SCHEMA).toArrow(), file
        )
        os.utime(file, (sent_at.timestamp() + 60 * i,) * 2)

    scored = streams.stream_retrain_on_drift(spark, str(tmp_path)).collect()
    versions = sorted((row.delivery_id, row.model_version) for row in scored)
    assert versions == [(key, int(key >= 300)) for key in range(400)]


@pytest.mark.parametrize("asked", [None, 3])
def test_retraining_state_store_count_is_independent_of_shuffle_partitions(
    spark, feed, asked
):
    cores = spark.sparkContext.defaultParallelism
    conf_key = "spark.sql.shuffle.partitions"
    session = feed.spark = spark.newSession()
    session.conf.set(conf_key, 3 * cores)
    if asked:
        session.conf.set("spark.habitmap.stateStores", asked)
    assert len(run_weekly_drift_scenario(session, feed, [20, 20])) == 900
    state_store_dirs = list(
        Path(feed.output, "checkpoint", "state", "0").glob("[0-9]*")
    )
    assert len(state_store_dirs) == (asked or cores)
    assert session.conf.get(conf_key) == str(3 * cores)


def run_weekly_drift_scenario(
    spark, feed: StreamHarness, base_rates: list[float], intruders: int = 0, **options
):
    """Train on one week of low- and high-activity accounts, then stream the remaining weeks.

    Each streamed week includes `intruders` anomalous records midway between the two groups.
    """
    rng = np.random.default_rng(8)

    def generate_week(week: int, intruders: int) -> pa.Table:
        sent_at = datetime(2025, 5, 1, tzinfo=UTC) + timedelta(weeks=week)
        rate_offsets = [20 if i < intruders else 40 * (i % 2) for i in range(900)]
        rows = [
            {
                "delivery_id": key,
                "record_id": key,
                "login_date": sent_at.date(),
                "sent_at": sent_at,
            }
            | dict(zip(MEASURES, rng.poisson(base_rates[week] + offset, 10).tolist()))
            for key, offset in enumerate(rate_offsets, start=1000 * week)
        ]
        return create_local_dataframe(spark, rows, ARRIVAL_SCHEMA).toArrow()

    history_df = spark.createDataFrame(generate_week(0, intruders=0))
    model_path = f"{feed.output}/model.json"
    train(history_df, ["record_id"], MEASURES, ProfileSettings(ks=[2, 3])).save(
        spark, model_path
    )
    policy = retraining.DriftPolicy(recent_days=7, **options)
    feed.run_parts(
        "login_arrivals",
        [generate_week(week, intruders) for week in range(1, len(base_rates))],
        lambda s: retraining.start_retraining(
            s, history_df, model_path, feed.output, None, policy
        ),
    )
    scored: pd.DataFrame = retraining.read_scored_records(spark, feed.output).toPandas()
    return scored.assign(alert=scored.status == "anomaly")


def test_model_is_replaced_only_on_drift(spark, feed):
    scored = run_weekly_drift_scenario(spark, feed, [20, 20, 36, 36, 36])
    by_week = scored.groupby("sent_at")
    assert list(by_week.size()) == [900] * 4
    assert list(by_week.model_version.max()) == [0, 0, 1, 1]
    baseline_rate, drift_rate, *retrained_rates = by_week.alert.mean()
    assert drift_rate > 0.9 and max(baseline_rate, *retrained_rates) < 0.01

    records = spark.read.parquet(f"{feed.output}/scored").toPandas()
    drifted = records[records.load == 1]
    post_retrain = records[records.model_version == 1]
    centers = ProfileModel.load(
        spark, f"{feed.output}/models/version-1.json"
    ).clusters.centers
    train_points = brute.pca_scores(brute.measures(drifted))
    brute.assert_converged(train_points, centers)
    train_dists = pd.Series(brute.find_nearest_centers(train_points, centers)[1])
    train_dists = train_dists.groupby(
        brute.find_nearest_centers(train_points, centers)[0]
    )
    points = brute.pca_scores(brute.measures(post_retrain), brute.measures(drifted))
    labels, distances = brute.find_nearest_centers(points, centers)
    thresholds = (1.5 * train_dists.mean() + train_dists.max())[labels].to_numpy()
    np.testing.assert_allclose(
        [post_retrain.dist, post_retrain.threshold], [distances, thresholds]
    )
    assert list(post_retrain.status == "anomaly") == list(distances > thresholds)


def read_retraining_report(spark, feed: StreamHarness, batch_id: int) -> dict:
    return SnapshotStore(spark, f"{feed.output}/decisions").before(batch_id + 1)[
        "retraining"
    ]


def test_retraining_report_warns_when_thresholds_increase(spark, feed):
    scored = run_weekly_drift_scenario(spark, feed, [20, 21.5], intruders=12)
    report = read_retraining_report(spark, feed, 0)
    assert report["old"]["alerts"] == scored.alert.sum() >= 12
    assert (report["new"]["alerts"], report["left_out"]) == (0, 0)
    assert "the mean threshold grew" in report["warning"]


def test_retraining_report_records_model_rejection_reason(spark, feed, monkeypatch):
    monkeypatch.setattr(
        retraining, "train", lambda df, *args: train(df.limit(50), *args)
    )
    run_weekly_drift_scenario(spark, feed, [20, 36])
    assert "fewer than 200" in read_retraining_report(spark, feed, 0)["refused"]
    assert SnapshotStore(spark, f"{feed.output}/decisions").latest()["version"] == 0


def test_exclude_alerts_keeps_anomalies_detectable_after_retraining(spark, feed):
    scored = run_weekly_drift_scenario(
        spark, feed, [20, 21.5, 21.5], intruders=12, exclude_alerts=True
    )
    anomalies_by_week = scored[scored.delivery_id % 1000 < 12].groupby("sent_at")
    assert list(anomalies_by_week.model_version.max()) == [0, 1]
    assert list(anomalies_by_week.alert.sum()) == [12, 12]
    first_week = scored[scored.model_version == 0]
    assert read_retraining_report(spark, feed, 0)["left_out"] == first_week.alert.sum()
