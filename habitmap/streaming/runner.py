"""Helpers for reading feeds as streams and starting streaming queries."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from habitmap.frames import cached
from habitmap.schemas import TABLE_SCHEMAS
from habitmap.session import overriding, unless_set

# Approximate micro-batch size when processing a backlog.
BATCH_BYTES = 64 * 2**30
# By default Spark skips files over a week older than the newest one, but feeds arrive weeks late.
MAX_FILE_AGE = "36500d"

# State grows with the feed, so store it on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
STATE_STORES_SETTING = "spark.habitmap.stateStores"
# A checkpoint permanently fixes the state store count, and the cluster may not have scaled up yet.
MIN_CLUSTER_STATE_STORES = 16

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def stream_reader(
    spark: SparkSession, batch_files: int | None = None
) -> DataStreamReader:
    """Return a reader limited to `batch_files` files or `BATCH_BYTES` per trigger, oldest first."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if batch_files is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.option("maxFilesPerTrigger", batch_files)


def read_stream(
    spark: SparkSession, path: str, schema: str, batch_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files under `path` using an explicit schema."""
    reader = stream_reader(spark, batch_files)
    return reader.schema(schema).parquet(path, recursiveFileLookup=True)


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, batch_files: int | None = None
) -> DataFrame:
    """Stream a login table in place, optionally limited to `batch_files` files per trigger."""
    # A streaming source path must be a directory or a glob; a glob can also match a single file.
    return read_stream(
        spark,
        f"{data_dir}/{{{table_name}.parquet}}",
        TABLE_SCHEMAS[table_name],
        batch_files,
    )


def limit_state_stores(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit queries started in this context to a state store per core, or `STATE_STORES_SETTING`.

    In every batch, however small, each state store task reports a metric for every store. This
    overhead makes one store per shuffle partition too expensive for a stream with many batches.
    """
    sc = spark.sparkContext
    min_stores = 1 if sc.master.startswith("local") else MIN_CLUSTER_STATE_STORES
    num_stores = min(
        max(sc.defaultParallelism, min_stores),
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
    )
    return overriding(
        spark,
        _SHUFFLE_PARTITIONS_SETTING,
        spark.conf.get(STATE_STORES_SETTING, str(num_stores)),
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint location under `output`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    settings = dict(STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # AQE does not apply to streaming queries, and 200 state stores are too many for local mode.
        settings[_SHUFFLE_PARTITIONS_SETTING] = str(
            spark.sparkContext.defaultParallelism
        )
    with unless_set(spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output}/checkpoint"
        )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch's new or updated rows and its batch ID.

    Spark replays an unfinished batch on restart, so `process_batch` must be idempotent.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_cached_batch
    )
    return start(stream_df.sparkSession, writer, output, interval)
