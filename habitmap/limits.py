"""Size limits on data that each task holds in memory, configurable per Spark session."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from habitmap.errors import SizeLimitError


class Limit(NamedTuple):
    """A configurable size limit. Exceeding it raises `SizeLimitError`; data is never truncated."""

    setting: str
    default: int
    counts: str

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))

    def require(self, spark: SparkSession, count: int) -> None:
        if count > (max_count := self.of(spark)):
            raise SizeLimitError(
                f"more than {max_count} {self.counts}; {self.setting} sets that limit"
            )


# Each task holds a square matrix of this dimension (8 MB at the default).
DENSE_FEATURES = Limit("spark.habitmap.maxDenseFeatures", 1024, "dense features")
# Each task holds one block of direction vectors over all features (about 50 MB at the default).
SPARSE_FEATURES = Limit("spark.habitmap.maxSparseFeatures", 250_000, "sparse features")
# Bounds the size of every table with one row per cluster center.
CENTERS = Limit("spark.habitmap.maxCenters", 10_000, "centres")
