"""Queries for loading CSV exports, cells, incoming records and events into wide tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmap.operators.features import union_sources, build_user_day_features
from habitmap.plans.cell_jobs import export_wide
from habitmap.plans.csv_jobs import load_exports
from habitmap.plans.exports import export_cells
from habitmap.plans.family_export import export_families, read_families
from habitmap.plans.history import merge_arrivals, read_history, initialize_history
from habitmap.queries import inputs
from habitmap.schemas import MEASURES
from habitmap.sources import cells, csv_checks, csv_exports
from habitmap.sources.tables import read_with_inferred_schema, read_table
from habitmap.storage import unique_folder_path


def csv_activity_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the valid lines of all CSV exports into one typed table."""
    export_dir = inputs.export_folder(spark, sf_dir)
    return load_exports(
        spark, export_dir, unique_folder_path(spark, "csv-load")
    ).activity()


def csv_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report schema drift and counts of duplicate and invalid lines for each CSV export."""
    archive = read_table(spark, sf_dir, "login_csv_lines")
    return csv_checks.audit_files(csv_exports.from_archive(archive))


def csv_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the column types of each CSV export and flag columns usable as features."""
    archive = read_table(spark, sf_dir, "login_csv_lines")
    return csv_checks.infer_columns(csv_exports.from_archive(archive))


def cells_to_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot the cell store into one typed row per row key."""
    return export_wide(
        read_table(spark, sf_dir, "login_cells"),
        unique_folder_path(spark, "wide-cells"),
    )


def cell_family_export_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each column family of the cell store as a separate wide table and read the rows back."""
    output_dir = unique_folder_path(spark, "cell-families")
    export_families(read_table(spark, sf_dir, "login_cells"), output_dir)
    return read_families(spark, output_dir)


def cell_qualifier_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Discover the cell store's column qualifiers and report coverage and data quality for each."""
    return cells.summarize_qualifiers(read_table(spark, sf_dir, "login_cells"))


def wide_to_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the activity history as integer cells for bulk loading and return them as strings."""
    activity = read_table(spark, sf_dir, "login_activity")
    exported_cells = export_cells(activity, unique_folder_path(spark, "bulk-cells"))
    return exported_cells.select(*map(cells.text, exported_cells.columns))


def append_cells_to_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the activity history and the pivoted cell store into one feature table."""
    qualifiers = cells.MEASURE_QUALIFIERS | {"badge_swipes": "login:badge.swipes"}
    pivoted_cells = cells.to_wide(read_table(spark, sf_dir, "login_cells"), qualifiers)
    cell_features = pivoted_cells.select(
        F.col("row_key").alias("source_key"),
        *[F.col(name).cast("double") for name in qualifiers],
    )
    activity_features = read_table(spark, sf_dir, "login_activity").select(
        F.col("record_id").cast("string").alias("source_key"),
        "account_id",
        "login_date",
        *[F.col(name).cast("double") for name in MEASURES],
    )
    return union_sources({"activity": activity_features, "cells": cell_features})


def activity_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert new and corrected records into the history table and return the result."""
    table_path = f"{unique_folder_path(spark, 'history')}/activity"
    initialize_history(read_table(spark, sf_dir, "login_activity"), table_path)
    merge_arrivals(read_table(spark, sf_dir, "login_arrivals"), table_path)
    return read_history(spark, table_path)


def events_user_day_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate a raw event log into counts and sums per user, day and event type."""
    return build_user_day_features(read_with_inferred_schema(spark, sf_dir, "events"))
