"""Streaming jobs that keep typed tables in sync with CSV exports and the cell store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from habitmap.frames import cached
from habitmap.operators.skew import join_lookup
from habitmap.plans.csv_jobs import ExportStore
from habitmap.schemas import DOUBLE_MEASURES, MEASURES
from habitmap.sources import cells as cell_store
from habitmap.sources import csv_exports
from habitmap.sources.incremental import KeyedTable, month_partition
from habitmap.storage import scratch_tables
from habitmap.streaming.runner import start, stream_reader

# Number of hash partitions for row keys that contain no date.
UNDATED_PARTITIONS = 16


def start_export_ingest(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest new CSV files under `source_path` into an `ExportStore` and maintain daily totals."""
    totals_table = _daily_totals_table(spark, output_path)

    def process_batch(text_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(spark) as materializer:
            lines = csv_exports.from_text_lines(text_df, source_path, materializer)
            rows = ExportStore(spark, output_path).append(lines, batch_id)
        tagged_df = rows.withColumns(
            {"lines": F.lit(1), "batch": F.lit(batch_id).cast("bigint")}
        )
        totals_table.upsert(_sum_by_date(tagged_df), _merge_totals_idempotently)

    text_df = csv_exports.read_text_lines(stream_reader(spark), source_path)
    return start(
        spark,
        text_df.writeStream.foreachBatch(process_batch),
        output_path,
        trigger_interval,
    )


def read_daily_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the count of accepted `lines` and the sum of each measure per `login_date`."""
    return _daily_totals_table(spark, output_path).read().drop("batch")


def start_wide_table(
    cells: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Consume the cell store's write log and maintain one up-to-date wide row per row key.

    The latest version of every cell is retained, including tombstones, so that an older version
    arriving late has no effect. Measures are stored in the wide table and all other cells in a
    separate table. The wide rows for a batch's row keys are rebuilt from both tables and the batch.
    """
    spark = cells.sparkSession
    measures = cell_store.MEASURE_QUALIFIERS
    cells_table = _other_cells_table(spark, output_path)
    wide_table = _wide_rows_table(spark, output_path)
    is_measure = cell_store.has_qualifier_in(measures)

    def keep_latest(stored: DataFrame, updates_df: DataFrame) -> DataFrame:
        return cell_store.latest_versions(
            stored.unionByName(updates_df), ["live", "value"]
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        cells_table.upsert(
            cell_store.latest_integers(batch.filter(~is_measure)), keep_latest
        )
        updates_df = cell_store.with_integers(batch.filter(is_measure)).drop(
            "cell_value"
        )
        with cached(batch.select("row_key").distinct()) as keys_df:
            existing_measures = cell_store.unpivot_latest(
                wide_table.rows_near(keys_df), measures
            )
            existing_cells = existing_measures.unionByName(
                cells_table.rows_near(keys_df)
            )
            versions = updates_df.unionByName(
                join_lookup(existing_cells, keys_df, ["row_key"], "left_semi")
            )
            rows = cell_store.pivot_latest(versions, measures)
            wide_table.upsert(rows.drop("other_cells", "bad_cells"))

    return start(
        spark,
        cells.writeStream.foreachBatch(process_batch),
        output_path,
        trigger_interval,
    )


def read_wide_table(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the wide rows that have at least one live cell."""
    rows = _wide_rows_table(spark, output_path).read().filter("live_cells > 0")
    return rows.select("row_key", *MEASURES, "live_cells", "last_written")


def _daily_totals_table(spark: SparkSession, output_path: str) -> KeyedTable:
    schema = f"login_date date, lines bigint, {DOUBLE_MEASURES}, batch bigint"
    return KeyedTable(
        spark,
        f"{output_path}/totals",
        schema,
        ["login_date"],
        month_partition("login_date"),
    )


def _sum_by_date(df: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("lines", *MEASURES)]
    return df.groupBy("login_date").agg(*sums, F.max("batch").alias("batch"))


def _merge_totals_idempotently(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch to the stored totals, using each total's last batch ID to skip replays."""
    unapplied_df = batch.join(stored, ["login_date", "batch"], "left_anti")
    return _sum_by_date(stored.unionByName(unapplied_df))


def _other_cells_table(spark: SparkSession, output_path: str) -> KeyedTable:
    schema = "row_key binary, qualifier binary, live boolean, value bigint, written_at timestamp"
    return _day_partitioned_table(
        spark, f"{output_path}/cells", schema, cell_store.CELL_KEY
    )


def _wide_rows_table(spark: SparkSession, output_path: str) -> KeyedTable:
    measures_ddl = ", ".join(
        f"{m} bigint, {m}_live boolean, {m}_at timestamp" for m in MEASURES
    )
    schema = (
        f"row_key string, {measures_ddl}, live_cells bigint, last_written timestamp"
    )
    return _day_partitioned_table(spark, f"{output_path}/wide", schema, ("row_key",))


def _day_partitioned_table(
    spark: SparkSession, path: str, schema: str, keys: tuple[str, ...]
) -> KeyedTable:
    """Return a table partitioned by the row key's date, so a late cell rewrites one partition."""
    row_key = cell_store.text("row_key")
    day = F.nullif(
        F.regexp_extract(row_key, r"\|(20[0-9]{2}-[01][0-9]-[0-3][0-9])", 1), F.lit("")
    )
    bucket = F.pmod(F.xxhash64(row_key), F.lit(UNDATED_PARTITIONS)).cast("string")
    return KeyedTable(spark, path, schema, keys, F.coalesce(day, bucket))
