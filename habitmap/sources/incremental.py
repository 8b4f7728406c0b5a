"""Incrementally loaded Parquet tables that recover from interrupted writes.

Each table must have one writer at a time.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmap.frames import cached, create_local_dataframe
from habitmap.operators.skew import can_broadcast
from habitmap.sources.tables import write_table
from habitmap.storage import exists, glob_paths, read_json, get_size_bytes, write_json

# IDs assigned around the same time share a partition, so loading recent IDs touches few partitions.
IDS_PER_PARTITION = 2**24
ID_PARTITIONS = 4096
MIN_FILE_BYTES = 8 * 2**20

ConflictResolver = Callable[[DataFrame, DataFrame], DataFrame]


def id_range_partition(column: str) -> Column:
    """Return a range partition expression for a bigint key, bounded modulo `ID_PARTITIONS`."""
    return F.pmod(F.floor(F.col(column) / IDS_PER_PARTITION), F.lit(ID_PARTITIONS))


def month_partition(column: str) -> Column:
    """Return a monthly partition expression for a date key."""
    return F.date_format(column, "yyyy-MM")


@dataclass(frozen=True)
class BatchAppendTable:
    """An append-only table partitioned by load ID. Rerunning a load overwrites its partition."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, load_id: int, rows: DataFrame) -> DataFrame:
        """Write one load and return its rows, read back from storage."""
        return write_table(rows, f"{self.path}/load={load_id}")

    def next_load(self) -> int:
        """Return the ID after that of the last completed load, or 0 if there is none."""
        markers = glob_paths(self.spark, f"{self.path}/load=*/_SUCCESS")
        load_ids = [int(re.findall(r"load=(\d+)", marker)[-1]) for marker in markers]
        return 1 + max(load_ids, default=-1)

    def read(self, before_id: int | None = None) -> DataFrame:
        """Read all completed loads, or those before `before_id`, including the `load` column."""
        before_id = self.next_load() if before_id is None else before_id
        schema = f"{self.schema}, load bigint"
        if not before_id or not exists(self.spark, self.path):
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .filter(F.col("load") < before_id)
        )


@dataclass(frozen=True)
class KeyedTable:
    """A plain Parquet table with one row per key. An upsert rewrites the affected partitions.

    `partition` must map the keys to at most a few thousand numbers or dates. Spark overwrites
    partitions one at a time, so a crash could lose one. An upsert therefore first writes them to
    `_staged`, which readers skip, and records that in `_state.json`. If it is interrupted after
    that, the next access to the table completes the commit.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition: Column

    def is_created(self) -> bool:
        return exists(self.spark, self._state_path)

    def read(self) -> DataFrame:
        return self._rows(self._folders())

    def rows_near(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the partitions that the given keys map to."""
        return self._rows(
            self._folders(self._parts_of(keys_df)) if self.is_created() else []
        )

    def upsert(
        self, updates_df: DataFrame, resolver: ConflictResolver | None = None
    ) -> None:
        """Insert rows with new keys and replace rows with existing keys.

        `updates_df` must have one row per key. If the table already exists, the optional `resolver`
        merges the matching stored rows with the updates to produce the rows to write.
        """
        keys = list(self.keys)
        if not self.is_created():
            self._publish(self._packed(updates_df))
            return
        with cached(updates_df):
            if not (partitions := self._parts_of(updates_df)):
                return
            folders = self._folders(partitions)
            existing_df, keys_df = self._rows(folders), updates_df.select(keys)
            use_broadcast = can_broadcast(keys_df)
            keys_df = F.broadcast(keys_df) if use_broadcast else keys_df
            new_df = (
                resolver(existing_df.join(keys_df, keys, "left_semi"), updates_df)
                if resolver
                else updates_df
            )
            unchanged_df = existing_df.join(keys_df, keys, "left_anti")
            if use_broadcast:
                # Rewrite unchanged rows without a shuffle, compacting small files.
                size_bytes = sum(
                    get_size_bytes(self.spark, folder) for folder in folders
                )
                compacted_df = unchanged_df.coalesce(
                    1 + size_bytes // MIN_FILE_BYTES
                ).withColumn("part", self._part)
                rows = compacted_df.unionByName(self._packed(new_df))
            else:
                rows = self._packed(unchanged_df.unionByName(new_df))
            write_table(rows, self._staged_path)
        self._switch()

    @property
    def _part(self) -> Column:
        return self.partition.cast("string")

    @property
    def _state_path(self) -> str:
        return f"{self.path}/_state.json"

    @property
    def _staged_path(self) -> str:
        return f"{self.path}/_staged"

    def _switch(self) -> None:
        """Commit the staged partitions, overwriting those in the table. This is idempotent."""
        write_json(self.spark, self._state_path, {"switching": True})
        staged_df = self.spark.read.schema(f"{self.schema}, part string").parquet(
            self._staged_path
        )
        self._publish(staged_df)

    def _publish(self, rows: DataFrame) -> None:
        writer = rows.write.partitionBy("part").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite")
        write_json(self.spark, self._state_path, {"switching": False})

    def _parts_of(self, rows: DataFrame) -> set[str]:
        return {
            partition for (partition,) in rows.select(self._part).distinct().collect()
        }

    def _folders(self, partitions: set[str] | None = None) -> list[str]:
        """List the existing partition folders, optionally restricted to `partitions`."""
        if not self.is_created():
            return []
        if read_json(self.spark, self._state_path)["switching"]:
            self._switch()
        folders = glob_paths(self.spark, f"{self.path}/part=*")
        return [
            folder
            for folder in folders
            if partitions is None or folder.rpartition("=")[2] in partitions
        ]

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _packed(self, rows: DataFrame) -> DataFrame:
        # Rebalancing splits large partitions across tasks and coalesces small ones.
        return rows.withColumn("part", self._part).hint("rebalance", "part")
