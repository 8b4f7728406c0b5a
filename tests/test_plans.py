"""Physical plan checks for performance issues that timings on small tables would not reveal."""

import re
from datetime import date

import pytest

from habitmap.operators import skew
from habitmap.operators.centers import assign, with_nearest
from habitmap.operators.missing import is_complete
from habitmap.operators.profile import cluster_profile
from habitmap.plans import cell_jobs
from habitmap.plans.model import ProfileSettings
from habitmap.plans.training import train
from habitmap.queries import alerting, inputs
from habitmap.schemas import MEASURES
from habitmap.sources import cells, csv_exports
from habitmap.sources.tables import read_table
from habitmap.streaming.retraining import get_recent_records

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_LIMIT = 8000


@pytest.fixture
def explain(spark, capsys):
    def get_plan(df, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield get_plan
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_profile_reads_one_column_and_shuffles_only_aggregates(
    spark, small_tables, explain
):
    centers = inputs.given_centers(spark, small_tables)
    history_df = assign(read_table(spark, small_tables, "day_vectors"), centers)
    plan = explain(cluster_profile(history_df, centers))
    assert "ReadSchema: struct<features:array<double>>" in plan
    assert plan.count("Exchange") == 1 and "partial_min" in plan
    assert not re.search("Join|Python|Arrow", plan)


def test_daily_top_anomalies_applies_group_limit_before_shuffle(
    spark, small_tables, explain
):
    plan = explain(alerting.daily_top_anomalies(spark, small_tables))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_to_wide_avoids_sort_join_and_window(spark, small_tables, explain):
    df = cells.to_wide(
        read_table(spark, small_tables, "login_cells"), cells.MEASURE_QUALIFIERS
    )
    assert not re.search("Sort|Join|Window", explain(df))


def test_column_family_and_date_filters_are_pushed_down(spark, small_tables, explain):
    family_df = cells.filter_by_family(
        read_table(spark, small_tables, "login_cells"), "app:"
    )
    plan = explain(family_df, "formatted")
    assert "GreaterThanOrEqual(qualifier" in plan and "LessThan(qualifier" in plan
    tables = (
        read_table(spark, small_tables, f"login_{name}")
        for name in ("activity", "arrivals")
    )
    recent_df = get_recent_records(*tables, list(MEASURES), date(2025, 5, 1))
    assert "GreaterThanOrEqual(sent_at" in explain(recent_df, "formatted")


@pytest.mark.parametrize(
    "job, most",
    [
        (lambda log, output: cell_jobs.export_wide(log, output), 1),
        (
            lambda log, output: cell_jobs.profile_cells(log, f"{output}/store", output),
            2,
        ),
        (lambda log, output: cells.summarize_qualifiers(log).collect(), 1),
    ],
    ids=["export", "profile", "census"],
)
def test_cell_log_is_scanned_at_most_twice(
    spark, small_tables, tmp_path, monkeypatch, job, most
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    log = read_table(spark, small_tables, "login_cells")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(log.mapInArrow(count_rows, log.schema), str(tmp_path))
    assert 0 < rows_read.value <= most * log.count()


def test_generated_methods_stay_within_jit_limit(spark, small_tables, explain):
    activity_df = read_table(spark, small_tables, "login_activity")
    vectors_df = read_table(spark, small_tables, "day_vectors")
    lines_df = csv_exports.from_archive(
        read_table(spark, small_tables, "login_csv_lines")
    )
    model = train(activity_df, ["record_id"], MEASURES, ProfileSettings(ks=[9]))
    dfs = [
        model.score(activity_df.filter(is_complete(MEASURES))),
        with_nearest(
            vectors_df, inputs.given_centers(spark, small_tables), runner_up=True
        ),
        csv_exports.parse_activity(lines_df),
        csv_exports.parse_measures(lines_df),
        cells.to_wide(
            read_table(spark, small_tables, "login_cells"), cells.MEASURE_QUALIFIERS
        ),
    ]
    max_method_sizes = [
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))))
        for df in dfs
    ]
    assert max(max_method_sizes) <= JIT_METHOD_LIMIT, max_method_sizes
