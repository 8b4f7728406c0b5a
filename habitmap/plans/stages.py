"""Checkpoint stage results so that a restarted job resumes where it stopped."""

import hashlib
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitmap.functions.numbers import named
from habitmap.storage import exists, read_json, write_json


class StageCache:
    """A JSON cache of stage results, invalidated when the input rows or parameters change.

    The rows are fingerprinted by an order-independent checksum, so they must include a unique key.
    """

    def __init__(self, folder: str, rows: DataFrame, parameters: Any):
        checksum = F.bit_xor(F.xxhash64(*map(named, rows.columns)))
        fingerprint = (
            *rows.agg(F.count("*"), checksum).first(),
            rows.columns,
            parameters,
        )
        self._run = hashlib.sha256(repr(fingerprint).encode()).hexdigest()
        self._spark = rows.sparkSession
        self._folder = folder
        self._resuming = True

    def load(self, name: str) -> Any:
        """Return a completed stage's result, or None on a cache miss."""
        path = f"{self._folder}/{name}.json"
        entry = read_json(self._spark, path) if exists(self._spark, path) else {}
        return entry["result"] if entry.get("run") == self._run else None

    def save(self, name: str, result: Any) -> Any:
        entry = {"run": self._run, "result": result}
        write_json(self._spark, f"{self._folder}/{name}.json", entry)
        return result

    def run(self, name: str, compute: Callable[[], Any]) -> Any:
        """Load or compute the next stage. After a cache miss, all later stages are recomputed."""
        if self._resuming and (result := self.load(name)) is not None:
            return result
        self._resuming = False
        return self.save(name, compute())
