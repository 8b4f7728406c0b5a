"""A persisted profile that merges new vectors incrementally, without rescanning the history."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmap.errors import NoProfileError
from habitmap.operators.centers import Centers, assign
from habitmap.operators.profile import (
    DEFAULT_RULE,
    STATS,
    STATS_SCHEMA,
    ThresholdRule,
    distance_stats,
    merge_stats,
)
from habitmap.sources.incremental import BatchAppendTable
from habitmap.storage import read_json, write_json

_HISTORY_LOAD = 0


@dataclass(frozen=True)
class ProfileState:
    """Fixed centers and mergeable per-cluster statistics for the history and each later load.

    The ids of merged vectors are also stored, to deduplicate redelivered vectors. Statistics are
    written last, and that write commits the load.
    """

    spark: SparkSession
    folder: str

    def start(self, history_df: DataFrame, centers: Centers) -> None:
        """Initialize the state from the history, unless an earlier run already committed it."""
        if self._stats.next_load() == _HISTORY_LOAD:
            payload = {"ids": list(centers.ids), "points": centers.points.tolist()}
            write_json(
                self.spark, self._centers_path, payload | {"width": centers.width}
            )
            self._stats.write(
                _HISTORY_LOAD, distance_stats(assign(history_df, centers))
            )

    def merge(self, vectors_df: DataFrame) -> None:
        """Merge vectors into the profile, skipping any `vector_id` that was already merged."""
        load_id = self._stats.next_load()
        if load_id == _HISTORY_LOAD:
            raise NoProfileError(f"no profile has been started in {self.folder}")
        payload = read_json(self.spark, self._centers_path)
        centers = Centers(
            payload["ids"], np.reshape(payload["points"], (-1, payload["width"]))
        )
        new_df = (
            assign(vectors_df, centers)
            .select("vector_id", "center_id", "dist")
            .dropDuplicates(["vector_id"])
            .join(self._merged.read(load_id), "vector_id", "left_anti")
        )
        self._stats.write(load_id, distance_stats(self._merged.write(load_id, new_df)))

    def profile(self, rule: ThresholdRule = DEFAULT_RULE) -> DataFrame:
        """Return dense clusters with their initial `old_threshold` and the count `added` since."""
        is_history = F.col("load") == _HISTORY_LOAD
        change_aggs = [
            F.sum(F.when(is_history, 0).otherwise(F.col("density"))).alias("added"),
            F.max(F.when(is_history, rule.threshold())).alias("old_threshold"),
        ]
        merged_df = rule.apply(merge_stats(self._stats.read(), extra=change_aggs))
        return merged_df.select(
            "center_id", *STATS, "threshold", "added", "old_threshold"
        )

    @property
    def _centers_path(self) -> str:
        return f"{self.folder}/centers.json"

    @property
    def _stats(self) -> BatchAppendTable:
        return BatchAppendTable(
            self.spark, f"{self.folder}/stats", f"center_id bigint, {STATS_SCHEMA}"
        )

    @property
    def _merged(self) -> BatchAppendTable:
        schema = "vector_id bigint, center_id bigint, dist double"
        return BatchAppendTable(self.spark, f"{self.folder}/merged", schema)
