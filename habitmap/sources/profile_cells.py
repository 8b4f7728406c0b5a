"""Publish profiles to the cell store as text cells, read them back and score against them."""

import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmap.errors import NoProfileError
from habitmap.functions.numbers import parse_decimal, parse_integer
from habitmap.functions.vectors import constant_array, is_valid_vector
from habitmap.operators.centers import Centers, assign, collect_center_rows
from habitmap.operators.scoring import exceeds_threshold
from habitmap.schemas import CELL_SCHEMA
from habitmap.sources.cells import latest_versions, text, to_cells
from habitmap.storage import exists

# `PUBLISHED_VALUES` maps each published name to its source column in the profile. A value's
# qualifier is the column family followed by its upper-cased name.
PROFILE_FAMILY = "cluster_info:"
PUBLISHED_VALUES = {
    "cluster_id": "center_id",
    "max_dist": "max",
    "min_dist": "min",
    "mean_dist": "mean",
    "cluster_center": "center",
    "cluster_density": "density",
    "threshold": "threshold",
}


class PublishResult(NamedTuple):
    """The cell store after publishing, and the version, in microseconds, of the new cells."""

    cells: DataFrame
    version: int


def with_published_names(profile: DataFrame) -> DataFrame:
    """Rename profile columns to their published names and move them before the other columns."""
    published_cols = [
        F.col(source).alias(name) for name, source in PUBLISHED_VALUES.items()
    ]
    return profile.select(
        *published_cols, *profile.drop(*PUBLISHED_VALUES.values()).columns
    )


def profile_to_cells(profile: DataFrame) -> DataFrame:
    """Unpivot each cluster into seven cells, keyed by 0-based row number in `center_id` order."""
    clusters = F.sort_array(F.collect_list(F.struct(*PUBLISHED_VALUES.values())))
    indexed_df = profile.agg(clusters.alias("clusters")).select(
        F.posexplode("clusters")
    )
    values = {name: F.col("col")[source] for name, source in PUBLISHED_VALUES.items()}
    coordinates = F.array_join(values["cluster_center"].cast("array<string>"), " ")
    values["cluster_center"] = F.concat(F.lit("["), coordinates, F.lit("]"))
    return to_cells(
        indexed_df, F.col("pos"), {_qualifier(name): values[name] for name in values}
    )


def initialize_store(cells: DataFrame, store_path: str) -> None:
    """Seed the store with existing cells, unless a previous run has finished doing so."""
    if not exists(cells.sparkSession, f"{store_path}/_SUCCESS"):
        # Duplicate cell versions are harmless, so partial output from an interrupted run can stay.
        cells.write.mode("append").parquet(store_path)


def publish(profile: DataFrame, store_path: str) -> PublishResult:
    """Append a profile's cells to the store as the latest versions, keeping all existing cells."""
    spark = profile.sparkSession
    version = time.time_ns() // 1000
    if exists(spark, store_path):
        # Guard against clock skew: another writer's clock may have been ahead of this one.
        max_version = (
            _read_store(spark, store_path)
            .agg(F.unix_micros(F.max("written_at")))
            .first()[0]
        )
        version = max(version, (max_version or 0) + 1)
    cells = profile_to_cells(profile).withColumn(
        "written_at", F.timestamp_micros(F.lit(version))
    )
    # Write a single file so that the profile is published atomically.
    cells.coalesce(1).write.mode("append").parquet(store_path)
    return PublishResult(_read_store(spark, store_path), version)


def read_published(cells: DataFrame) -> DataFrame:
    """Pivot live cells into one typed row per row key. Missing and unparseable values are null.

    `complete` is true if no value is null, and `written_at` is the row's latest live version.
    """
    pivot_exprs = [
        F.max(F.when(text("qualifier") == _qualifier(name), text("cell_value"))).alias(
            name
        )
        for name in PUBLISHED_VALUES
    ]
    parsers = {
        "cluster_id": parse_integer,
        "cluster_density": parse_integer,
        "cluster_center": _parse_center,
    }
    parsed_cols = {
        name: parsers.get(name, parse_decimal)(F.col(name)) for name in PUBLISHED_VALUES
    }
    return (
        latest_versions(cells)
        .filter(F.col("cell_value").isNotNull())
        .groupBy(text("row_key"))
        .agg(*pivot_exprs, F.max("written_at").alias("written_at"))
        .withColumns(parsed_cols)
        .withColumn(
            "complete", F.least(*[F.col(name).isNotNull() for name in PUBLISHED_VALUES])
        )
    )


def find_invalid_rows(published_df: DataFrame, width: int) -> DataFrame:
    """Return `row_key` and `problem` for published rows that cannot be used for scoring."""
    return published_df.select(
        "row_key", _validation_error(width).alias("problem")
    ).dropna()


def score_against_published(
    vectors: DataFrame, published_df: DataFrame, width: int
) -> DataFrame:
    """Add `row_key`, unsquared `dist`, `threshold` and `is_anomaly` by the nearest valid center."""
    rows = collect_center_rows(published_df.filter(_validation_error(width).isNull()))
    if not rows:
        raise NoProfileError("the store holds no row with a threshold and a centre")
    rows.sort(key=lambda row: row["row_key"])
    centers = Centers.numbered([row["cluster_center"] for row in rows])
    center_idx = F.col("center_id").cast("int")
    return (
        assign(vectors, centers, squared=False)
        .withColumn(
            "row_key", F.get(F.lit([row["row_key"] for row in rows]), center_idx)
        )
        .withColumn(
            "threshold",
            F.get(constant_array([row["threshold"] for row in rows]), center_idx),
        )
        .withColumn("is_anomaly", exceeds_threshold())
        .drop("center_id")
    )


def _qualifier(name: str) -> str:
    return PROFILE_FAMILY + name.upper()


def _read_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(CELL_SCHEMA).parquet(store_path)


def _parse_center(cell: Column) -> Column:
    """Parse whitespace-separated finite numbers in square brackets; return null if malformed."""
    contents = F.regexp_extract(cell, r"(?s)\A\s*\[\s*(.*\S)\s*\]\s*\z", 1)
    coordinates = F.transform(F.split(contents, r"\s+"), parse_decimal)
    return F.when(F.forall(coordinates, F.isnotnull), coordinates)


def _validation_error(width: int) -> Column:
    return F.when(F.col("threshold").isNull(), "no readable threshold").when(
        ~is_valid_vector("cluster_center", width), f"no centre of {width} numbers"
    )
