import re

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from habitmap.operators import skew

pytest.register_assert_rewrite("tests.llm.support")


@pytest.fixture
def settings(spark):
    """Yield a function that sets Spark session configs for the duration of one test."""
    overridden_keys = []

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Simulate large inputs: disable broadcasts and partition coalescing, shrink Arrow batches."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "HOT_SHARE", 0.1)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        }
    )


@pytest.fixture
def assert_no_python(monkeypatch):
    """Return a check that the physical plans of a result and intermediate writes run no Python."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    def check_plans(result_df) -> None:
        for df in (*written_dfs, result_df):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plan)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return check_plans
