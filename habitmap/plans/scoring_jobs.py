"""Score new records with a saved model, and new daily vectors against the history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from habitmap.frames import require_columns
from habitmap.functions.numbers import named
from habitmap.functions.vectors import is_valid_vector
from habitmap.operators.centers import Centers, with_nearest
from habitmap.operators.scoring import score
from habitmap.operators.skew import without_copies
from habitmap.plans.model import ProfileModel
from habitmap.sources.incremental import KeyedTable, id_range_partition
from habitmap.sources.profile_cells import (
    read_published,
    score_against_published,
    find_invalid_rows,
)
from habitmap.sources.tables import write_table

INVALID = "invalid"

SCORING_COLUMNS = ("scores", "prediction", "center", "dist", "threshold", "status")
SCORED_DELIVERY_SCHEMA = (
    "delivery_id bigint, record_id bigint, scores array<double>, prediction int, "
    "center array<double>, dist double, threshold double, status string"
)
SCORED_VECTOR_SCHEMA = (
    "vector_id bigint, account_id bigint, login_date date, center_id bigint, dist double, "
    "threshold double, status string"
)


def score_deliveries(arrivals_df: DataFrame, model: ProfileModel) -> DataFrame:
    """Deduplicate and score batch or streaming deliveries into `SCORED_DELIVERY_SCHEMA` rows."""
    model.require_features(arrivals_df)
    deliveries_df = arrivals_df.select(
        "delivery_id", "record_id", *map(named, model.features)
    )
    scored_df = model.score(without_copies(deliveries_df, "delivery_id"))
    return scored_df.select("delivery_id", "record_id", *SCORING_COLUMNS)


def score_arrivals(
    arrivals_df: DataFrame, model_path: str, output_dir: str
) -> DataFrame:
    """Score deliveries using only a saved model, and write `scored` under `output_dir`."""
    model = ProfileModel.load(arrivals_df.sparkSession, model_path)
    return write_table(score_deliveries(arrivals_df, model), f"{output_dir}/scored")


def score_table(
    df: DataFrame, keys: Sequence[str], model_path: str, output_dir: str
) -> DataFrame:
    """Score any table that has the model's features, and write `keys` and results to `scored`."""
    model = ProfileModel.load(df.sparkSession, model_path)
    require_columns(df, dict.fromkeys(keys, DataType))
    scored_df = model.score(df).select(*map(named, keys), *SCORING_COLUMNS)
    return write_table(scored_df, f"{output_dir}/scored")


def score_vectors(
    feed_df: DataFrame, centers: Centers, thresholds_df: DataFrame
) -> DataFrame:
    """Add `center_id`, `dist`, `threshold` and `status` ('invalid' for a malformed vector)."""
    is_valid = is_valid_vector("features", centers.width)
    scored_df = score(with_nearest(feed_df, centers), thresholds_df)
    return scored_df.withColumn(
        "status", F.when(is_valid, F.col("status")).otherwise(INVALID)
    )


def scored_vectors_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        SCORED_VECTOR_SCHEMA,
        ["vector_id"],
        id_range_partition("vector_id"),
    )


def score_feed(
    feed_df: DataFrame, centers: Centers, thresholds_df: DataFrame, path: str
) -> DataFrame:
    """Upsert deduplicated scoring results into the table at `path`, and return the table."""
    table = scored_vectors_table(feed_df.sparkSession, path)
    scored_df = score_vectors(feed_df, centers, thresholds_df).select(
        "vector_id",
        "account_id",
        "login_date",
        "center_id",
        "dist",
        "threshold",
        "status",
    )
    table.upsert(scored_df.distinct())
    return table.read()


def score_with_published_profile(
    feed_df: DataFrame, store_df: DataFrame, width: int, output_dir: str
) -> DataFrame:
    """Score each distinct vector using only the profile published in a cell store.

    Invalid published rows are written to the table `unusable` under `output_dir`.
    """
    published_df = read_published(store_df)
    write_table(find_invalid_rows(published_df, width), f"{output_dir}/unusable")
    columns = ["vector_id", "account_id", "row_key", "dist", "threshold", "is_anomaly"]
    return (
        score_against_published(feed_df, published_df, width).select(columns).distinct()
    )
