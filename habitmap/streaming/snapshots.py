"""Persist model state between micro-batches."""

import re
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from habitmap.storage import glob_paths, read_json, write_json


@dataclass(frozen=True)
class SnapshotStore:
    """Stores one small JSON state snapshot per batch.

    Each batch starts from the previous batch's snapshot, so a batch replayed after a restart
    overwrites its own snapshot instead of training on the same rows twice.
    """

    spark: SparkSession
    folder: str

    def before(self, batch_id: int) -> Any:
        """Return the state saved by the previous batch, or None for the first batch."""
        return read_json(self.spark, self._path(batch_id - 1)) if batch_id else None

    def save(self, batch_id: int, state: Any) -> None:
        write_json(self.spark, self._path(batch_id), state)

    def latest(self) -> Any:
        """Return the latest state, or None if no batch has been saved yet."""
        paths = glob_paths(self.spark, self._path("*"))
        batch_ids = [int(re.search(r"(\d+)\.json$", path)[1]) for path in paths]
        return self.before(max(batch_ids, default=-1) + 1)

    def _path(self, batch_id: int | str) -> str:
        return f"{self.folder}/batch-{batch_id}.json"
