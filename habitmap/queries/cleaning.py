"""Queries for missing values, quartiles, IQR fences and outliers in the measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmap.operators import fences, missing
from habitmap.plans.exports import export_cleaned
from habitmap.schemas import MEASURES
from habitmap.sources import cells
from habitmap.sources.tables import read_table
from habitmap.storage import unique_folder_path, materialize

ROLLING_DAYS = 28
RANK_ERROR = 0.001


def missing_value_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values per measure and the rows lost by dropping incomplete records."""
    return missing.audit_missing_values(
        read_table(spark, sf_dir, "login_activity"), MEASURES
    )


def missing_median_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing values in the activity history with each measure's median."""
    imputed = missing.fill_with_medians(
        read_table(spark, sf_dir, "login_activity"), MEASURES
    )
    return imputed.select("record_id", *MEASURES, "filled")


def iqr_fences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts for each measure."""
    activity = read_table(spark, sf_dir, "login_activity")
    return fences.fence_report(activity, fences.fit_fences(activity, MEASURES))


def outlier_replace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace outliers in the activity history with medians, and report measures with zero IQR."""
    activity = read_table(spark, sf_dir, "login_activity")
    return export_cleaned(activity, unique_folder_path(spark, "cleaned-history"))


def cell_outlier_replace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace outliers in live integer cells using per-qualifier IQR fences."""
    latest_cells = cells.latest_integers(read_table(spark, sf_dir, "login_cells"))
    integer_cells = latest_cells.select(
        *map(cells.text, cells.CELL_KEY), "value"
    ).filter(F.isnotnull("value"))
    cleaned = fences.replace_group_outliers(materialize(integer_cells), ["qualifier"])
    return cleaned.withColumnRenamed("value", "raw_value")


def account_fences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact IQR fences per account and measure."""
    return fences.group_fences(
        read_table(spark, sf_dir, "login_activity"), "account_id", MEASURES
    )


def rolling_fences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each day's outliers using exact IQR fences from the preceding four weeks."""
    activity = read_table(spark, sf_dir, "login_activity")
    return fences.rolling_fences(activity, "login_date", MEASURES, ROLLING_DAYS)


def approx_iqr_fences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate quartiles and IQR fences in one pass, with at most 0.1% rank error."""
    activity = read_table(spark, sf_dir, "login_activity")
    return fences.approximate_fences(activity, MEASURES, RANK_ERROR)


def arrivals_stored_fences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace outliers in incoming records using saved IQR fences fitted on historical data."""
    path = f"{unique_folder_path(spark, 'fences')}/fences.json"
    activity = read_table(spark, sf_dir, "login_activity")
    fences.save_fences(spark, fences.fit_fences(activity, MEASURES), path)
    arrivals = read_table(spark, sf_dir, "login_arrivals").dropDuplicates(
        ["delivery_id"]
    )
    cleaned = fences.replace_outliers(arrivals, fences.load_fences(spark, path))
    return cleaned.select("delivery_id", "record_id", *MEASURES, "replaced_features")
