"""Utilities for the cluster's shared folder and small JSON documents on any Hadoop file system."""

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from habitmap.errors import SharedFolderError
from habitmap.session import unless_set

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Without this, shuffle files stay on the executors' disks until some later garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which survives executor loss.

    Only a local session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise SharedFolderError(
            f"set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="habitmap-"))
    return sc.getCheckpointDir()


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    log.info("writing to %s", folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique scratch folder in the shared folder and mark it for deletion on exit."""
    scratch_path = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, scratch_path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_path


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `frame` to a scratch table, which truncates its lineage and survives executor loss."""
    scratch_path = create_scratch_folder(frame.sparkSession)
    frame.write.partitionBy(*partition_by).mode("append").parquet(scratch_path)
    return frame.sparkSession.read.schema(frame.schema).parquet(scratch_path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer for intermediate results. Its tables are deleted when the block ends."""
    scratch_path = create_scratch_folder(spark)

    def write_scratch_table(frame: DataFrame) -> DataFrame:
        table_path = f"{scratch_path}/{uuid.uuid4().hex}"
        frame.write.parquet(table_path)
        return spark.read.schema(frame.schema).parquet(table_path)

    try:
        with unless_set(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield write_scratch_table
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, scratch_path)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in a path, counted from the file system root."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def atomic_rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename atomically, so that readers see either all of the new content or none of it."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(hadoop.Path(source), target_path, options)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document atomically. An interrupted write leaves the previous version intact."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder or '.'}/.{name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()
    atomic_rename(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
