"""Force the code paths for large lookups, large groups and hot keys to run on small tables."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from habitmap.operators import quantiles, skew
from habitmap.operators.aggregate import aggregate_batches
from habitmap.operators.groups import fit_groups
from habitmap.queries import alerting, cleaning, loading
from habitmap.session import unless_set
from habitmap.streaming.runner import read_stream, start_foreach_batch
from tests.support import assert_same_rows, run_sql
from tests.test_queries_match_sql import SQL_BY_QUERY


@pytest.fixture
def nothing_fits_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "HOT_SHARE", 0.05)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and about a tenth a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 200 + 1 END AS key"
    )
    return spark.range(0, 3000, numPartitions=6).selectExpr("id", key_expr)


def test_long_strings_count_towards_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10_000)
    assert skew.can_broadcast(spark.range(10).selectExpr("id", "'short' AS note"))
    assert skew.can_broadcast(spark.range(0))
    assert not skew.can_broadcast(
        spark.range(10).selectExpr("array(repeat('x', 2000)) AS notes")
    )
    assert not skew.can_broadcast(spark.range(1000))


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_plain_join(spark, lopsided, how):
    lookup_df = spark.range(300).selectExpr("id % 150 AS key", "id AS note")
    joined_df = skew.join_lookup(lopsided, lookup_df, ["key"], how)
    assert_same_rows(joined_df, lopsided.join(lookup_df, ["key"], how))


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize(
    "broadcast_bytes", [-1, 1000], ids=["salted", "hot entries broadcast"]
)
def test_hot_key_is_spread_across_partitions(
    spark, lopsided, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    joined_df = skew.join_lookup(lopsided, spark.range(150).toDF("key"), ["key"])
    with unless_set(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = joined_df.select("key", F.spark_partition_id().alias("task")).collect()
    hot_rows_per_task = Counter(row.task for row in rows if row.key == 0)
    assert hot_rows_per_task.total() == 1000 and max(hot_rows_per_task.values()) < 200


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize(
    "query",
    [
        loading.csv_activity_load,
        loading.cells_to_wide,
        loading.activity_upsert,
        cleaning.cell_outlier_replace,
        cleaning.rolling_fences,
        alerting.account_threshold_scoring,
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, awkward_tables, query
):
    assert_same_rows(
        query(spark, awkward_tables), run_sql(awkward_tables, SQL_BY_QUERY[query])
    )


@pytest.mark.parametrize("groups_per_wave", [2, 100])
def test_fits_each_group_once_and_distributes_only_large_groups(spark, groups_per_wave):
    def fit_local(group):
        return [{"rows": len(group), "spread": False}]

    def fit_distributed(cohorts_df, num_cohorts):
        sizes = dict(cohorts_df.groupBy("cohort").count().collect())
        return [
            [{"rows": sizes[cohort], "spread": True}] for cohort in range(num_cohorts)
        ]

    df = spark.range(100).selectExpr("floor(sqrt(id)) AS key")
    schema = "rows bigint, spread boolean"
    fitted_df = fit_groups(
        df, "key", fit_local, fit_distributed, schema, 9, groups_per_wave
    )
    assert sorted(fitted_df.collect()) == [
        (key, 2 * key + 1, key > 4) for key in range(10)
    ]


def test_unresolved_quantile_ranges_share_one_bin_limit(spark, monkeypatch):
    sizes = []
    original_collect_bins = quantiles._collect_bins

    def spy_collect_bins(*args):
        histograms = original_collect_bins(*args)
        sizes.append(sum(map(len, histograms.values())))
        return histograms

    df = spark.range(5000).selectExpr(*(f"1e6 + id / {n} AS c{n}" for n in range(1, 9)))
    expected = quantiles.column_quantiles(df, df.columns)
    monkeypatch.setattr(quantiles, "COLLECTED_SLICES", 2000)
    monkeypatch.setattr(quantiles, "_collect_bins", spy_collect_bins)
    assert quantiles.column_quantiles(df, df.columns) == expected and max(sizes) <= 2100


def test_collects_only_bins_containing_target_ranks(spark, monkeypatch):
    df = spark.range(20_001).selectExpr("1e6 + id / 4 AS x")
    sizes, original_to_arrow = [], type(df).toArrow

    def spy_to_arrow(self):
        sizes.append(len(table := original_to_arrow(self)))
        return table

    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    expected = {"n": 20_001, "q1": 1_001_250, "med": 1_002_500, "q3": 1_003_750}
    assert quantiles.column_quantiles(df, ["x"]) == {"x": expected} and max(sizes) <= 3


def test_tree_aggregation_merges_results_across_multiple_levels(spark):
    df = spark.range(0, 1000, numPartitions=20)
    total = aggregate_batches(
        df, lambda batch: batch[0].to_numpy().sum(), np.add, fan_in=3
    )
    assert total == 499_500


def test_stream_deduplication_emits_each_row_once(spark, lopsided, tmp_path):
    landing_dir = str(tmp_path / "landing")
    emitted = []
    keys_df = lopsided.select("key").dropna()
    keys_df.write.parquet(landing_dir)
    stream = skew.without_copies(read_stream(spark, landing_dir, "key bigint"), "key")
    query = start_foreach_batch(
        stream, lambda df, _: emitted.extend(df.collect()), str(tmp_path)
    )
    query.awaitTermination()
    assert sorted(emitted) == sorted(keys_df.distinct().collect())
