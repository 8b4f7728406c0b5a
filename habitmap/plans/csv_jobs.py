"""Jobs that validate, load and profile a directory of CSV exports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitmap.frames import cached
from habitmap.operators.skew import join_lookup
from habitmap.plans.model import DEFAULT_SETTINGS, ProfileModel, ProfileSettings
from habitmap.plans.training import model_path, train
from habitmap.schemas import MEASURES
from habitmap.sources import csv_checks, csv_exports
from habitmap.sources.incremental import BatchAppendTable
from habitmap.sources.tables import write_csv, write_table


@dataclass(frozen=True)
class ExportStore:
    """Storage for the parsed rows and quarantined lines of loaded exports.

    A load appends to both tables, then commits by recording its files in a ledger that determines
    what is visible to readers. Reloading a file therefore replaces its rows and its quarantined
    lines atomically, and an interrupted load has no visible effect.
    """

    spark: SparkSession
    folder: str

    def load(self, lines: DataFrame) -> DataFrame:
        """Load complete files, replacing their earlier lines, and return the accepted rows."""
        return self._write(lines, self._ledger.next_load(), replaces=True)

    def append(self, lines: DataFrame, load_id: int) -> DataFrame:
        """Append lines idempotently under `load_id` and return the accepted rows."""
        return self._write(lines, load_id, replaces=False)

    def activity(self) -> DataFrame:
        return self._current(self._activity)

    def quarantine(self) -> DataFrame:
        return self._current(self._quarantine)

    def files(self) -> DataFrame:
        """Return the accepted and quarantined line counts for each file."""
        return self._current(self._ledger).drop("replaces")

    @property
    def _activity(self) -> BatchAppendTable:
        return BatchAppendTable(
            self.spark, f"{self.folder}/activity", csv_exports.ACCEPTED_SCHEMA
        )

    @property
    def _quarantine(self) -> BatchAppendTable:
        return BatchAppendTable(
            self.spark, f"{self.folder}/quarantine", csv_exports.QUARANTINE_SCHEMA
        )

    @property
    def _ledger(self) -> BatchAppendTable:
        schema = f"{csv_exports.LINE_COUNT_SCHEMA}, replaces boolean"
        return BatchAppendTable(self.spark, f"{self.folder}/files", schema)

    def _write(self, lines: DataFrame, load_id: int, replaces: bool) -> DataFrame:
        with cached(csv_exports.parse_activity(lines)) as parsed:
            accepted = self._activity.write(
                load_id, csv_exports.select_accepted(parsed)
            )
            self._quarantine.write(load_id, csv_exports.select_rejected(parsed))
            line_counts = csv_exports.count_lines_by_file(parsed).withColumn(
                "replaces", F.lit(replaces)
            )
            self._ledger.write(load_id, line_counts)
        return accepted

    def _current(self, table: BatchAppendTable) -> DataFrame:
        next_load_id = self._ledger.next_load()
        rows = table.read(next_load_id)
        if next_load_id > 1:
            overwrite_load_id = F.when(F.col("replaces"), F.col("load"))
            last_overwrite = F.max(overwrite_load_id).over(
                Window.partitionBy("file_name")
            )
            ledger = self._ledger.read(next_load_id).select(
                "file_name", "load", last_overwrite.alias("latest")
            )
            superseded = ledger.filter(F.col("load") < F.col("latest"))
            rows = join_lookup(rows, superseded, ["file_name", "load"], "left_anti")
        return rows.drop("load")


def check_exports(spark: SparkSession, source: str, output: str) -> None:
    """Write each CSV file's data quality issues to `audit` and its inferred types to `columns`."""
    lines = csv_exports.with_single_header(csv_exports.read_exports(spark, source))
    write_table(csv_checks.audit_files(lines), f"{output}/audit")
    write_table(csv_checks.infer_columns(lines), f"{output}/columns")


def load_exports(spark: SparkSession, source: str, output: str) -> ExportStore:
    """Load all CSV files under `source` into the store at `output`."""
    store = ExportStore(spark, output)
    store.load(csv_exports.read_exports(spark, source))
    return store


def profile_exports(
    spark: SparkSession,
    source: str,
    output: str,
    settings: ProfileSettings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> ProfileModel:
    """Profile all CSV files under `source`.

    Overwrites `quarantine` (rejected lines), `scores` (CSV), `profile` (CSV) and `model.json`
    under `output`. If `strict`, rejected lines fail the job.
    """
    with cached(
        csv_exports.parse_measures(csv_exports.read_exports(spark, source))
    ) as parsed:
        quarantined = write_table(
            csv_exports.select_rejected(parsed), f"{output}/quarantine"
        )
        if strict:
            csv_exports.raise_if_rejected(quarantined)
        accepted = csv_exports.select_accepted(parsed)
        model = train(accepted, [], MEASURES, settings)
        write_csv(
            model.project(accepted).select(model.components.score_columns()),
            f"{output}/scores",
        )
    write_csv(model.profile(spark), f"{output}/profile")
    model.save(spark, model_path(output))
    return model
