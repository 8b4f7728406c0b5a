"""The activity history table, maintained by upserting new and corrected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmap.schemas import ACTIVITY_SCHEMA
from habitmap.sources.incremental import KeyedTable, id_range_partition

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

# Version each record by its source delivery, so that an older delivery can never overwrite it.
_VERSION_COLUMNS = ("sent_at", "delivery_id")
_STORED_SCHEMA = (
    f"{ACTIVITY_SCHEMA}, origin string, sent_at timestamp, delivery_id bigint"
)


def initialize_history(activity: DataFrame, path: str) -> None:
    """Create the table from the typed history, unless an earlier run has finished doing so."""
    table = _history_table(activity.sparkSession, path)
    if not table.is_created():
        table.upsert(_mark_kept(activity))


def merge_arrivals(arrivals: DataFrame, path: str) -> None:
    """Upsert a batch of deliveries. The merge is idempotent and independent of batch order."""
    _history_table(arrivals.sparkSession, path).upsert(
        _latest_per_record(_mark_inserted(arrivals)),
        lambda existing, incoming: _latest_per_record(existing.unionByName(incoming)),
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Return the current records, each with its `origin`: kept, updated or inserted."""
    return _history_table(spark, path).read().drop(*_VERSION_COLUMNS)


def apply_arrivals(activity: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Merge `arrivals` into `activity` and return the result without persisting it."""
    versions = _mark_kept(activity).unionByName(_mark_inserted(arrivals))
    return _latest_per_record(versions).drop(*_VERSION_COLUMNS)


def _history_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, _STORED_SCHEMA, ["record_id"], id_range_partition("record_id")
    )


def _mark_kept(activity: DataFrame) -> DataFrame:
    return activity.withColumns(
        {
            "origin": F.lit(KEPT),
            "sent_at": F.lit(None).cast("timestamp"),
            "delivery_id": F.lit(None).cast("bigint"),
        }
    )


def _mark_inserted(arrivals: DataFrame) -> DataFrame:
    return arrivals.withColumn("origin", F.lit(INSERTED))


def _latest_per_record(versions: DataFrame) -> DataFrame:
    """Return each record's latest version by `sent_at`, breaking ties by highest `delivery_id`.

    Any delivery takes precedence over the initial history.
    """
    record = F.struct(*versions.drop("record_id", "origin").columns)
    origin = F.col("origin")
    merged_origin = (
        F.when(F.every(origin == KEPT), KEPT)
        .when(F.every(origin == INSERTED), INSERTED)
        .otherwise(UPDATED)
    )
    return (
        versions.groupBy("record_id")
        .agg(
            F.max_by(record, F.struct(*_VERSION_COLUMNS)).alias("record"),
            merged_origin.alias("origin"),
        )
        .select("record_id", "record.*", "origin")
    )
