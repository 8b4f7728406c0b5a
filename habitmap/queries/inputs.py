"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmap.operators.centers import Centers, center_set, filter_valid_vectors
from habitmap.schemas import DAY_SLOTS
from habitmap.sources.csv_exports import restore_exports
from habitmap.sources.tables import read_with_inferred_schema, read_table
from habitmap.storage import unique_folder_path

EMBEDDING_DIM = 64


def given_centers(spark: SparkSession, folder: str, name: str = "main") -> Centers:
    """Load an analyst-defined center set by name. The active set is 'main'."""
    return center_set(read_table(spark, folder, "given_centers"), name, DAY_SLOTS)


def day_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid historical day vectors."""
    return filter_valid_vectors(read_table(spark, folder, "day_vectors"), DAY_SLOTS)


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid embeddings as `point`, `label` and `features` columns."""
    vectors = read_with_inferred_schema(spark, folder, "embeddings").select(
        F.col("vec_id").alias("point"),
        F.col("label").cast("int"),
        F.col("embedding").cast("array<double>").alias("features"),
    )
    return filter_valid_vectors(vectors, EMBEDDING_DIM)


def export_folder(spark: SparkSession, folder: str) -> str:
    """Restore the archived CSV exports as files and return their directory."""
    export_dir = unique_folder_path(spark, "exports")
    restore_exports(read_table(spark, folder, "login_csv_lines"), export_dir)
    return export_dir
