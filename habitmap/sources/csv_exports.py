"""Read and parse the sites' CSV exports: comma-separated, unquoted, each with its own header.

Spark's CSV reader applies one header to all files and skips blank lines silently, so exports are
read as text. That keeps large files splittable and accounts for every line. Both sources, a folder
of files and an archive table with one row per line, produce *export lines* with this schema:

    file_name   the export that the line belongs to
    header      the trimmed column names of that export
    positions   the first 0-based index of each of `EXPORT_COLUMNS` in the header; -1 if absent
    is_header   whether this line is the header itself
    line        the text of the line
    path        the file that contains the line; a large export may span several

Files have no line numbers, so for file sources `is_header` also flags duplicates of the header.
`with_single_header` corrects this at the cost of a second pass over the lines.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from habitmap.errors import BadInputError
from habitmap.frames import spread
from habitmap.functions import sql
from habitmap.functions.dates import parse_export_date
from habitmap.functions.numbers import DECIMAL_PATTERN, parse_integer
from habitmap.operators.skew import join_lookup
from habitmap.schemas import DOUBLE_MEASURES, MEASURES
from habitmap.storage import Materializer, depth, exists, materialize

KEY_COLUMNS = ("Date", "account_id")
EXPORT_COLUMNS = (*KEY_COLUMNS, *MEASURES)
# Field values that are treated as null.
NULL_FIELDS = ("", "NaN")

ACCEPTED_SCHEMA = (
    f"file_name string, login_date date, account_id bigint, {DOUBLE_MEASURES}"
)
QUARANTINE_SCHEMA = "file_name string, line string, reason string"
LINE_COUNT_SCHEMA = "file_name string, accepted bigint, quarantined bigint"

LINES_PER_PART = 500_000
# The manifest written by `restore_exports`. Spark's file readers skip underscore-prefixed names.
_MANIFEST = "_exports"
_MANIFEST_SCHEMA = "export string, file_name string, first_line string"


def read_text_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Recursively read the lines of all files in a folder, as a batch or streaming DataFrame."""
    return reader.text(folder, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_block"),
        F.col("value").alias("line"),
    )


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder as export lines."""
    return from_text_lines(read_text_lines(spark.read, folder), folder)


def from_text_lines(
    text_df: DataFrame, folder: str, materializer: Materializer = materialize
) -> DataFrame:
    """Convert the output of `read_text_lines` to export lines.

    The input must contain whole files and must not have been shuffled.
    """
    first_lines = (
        text_df.filter("in_first_block")
        .withColumn("order", F.monotonically_increasing_id())
        .groupBy("path")
        .agg(F.min_by("line", "order").alias("first_line"))
        .withColumn(
            "file_name",
            _export_name(F.col("path"), depth(text_df.sparkSession, folder)),
        )
    )
    lines = join_lookup(
        text_df, materializer(_with_file_metadata(first_lines, folder)), ["path"]
    )
    is_header = F.col("in_first_block") & (F.col("line") == F.col("first_line"))
    return _as_export_lines(lines.withColumn("is_header", is_header))


def with_single_header(lines: DataFrame) -> DataFrame:
    """Flag only one header line per file and treat its duplicates as data lines."""
    is_first = F.row_number().over(Window.partitionBy("path").orderBy("line")) == 1
    header_lines = lines.filter("is_header").withColumn("is_header", is_first)
    return lines.filter("NOT is_header").unionByName(header_lines)


def from_archive(archive: DataFrame) -> DataFrame:
    """Convert an archive table of `file_name`, `line_no` and `line` to export lines."""
    headers = materialize(_with_header(_get_first_lines(archive, "file_name")))
    lines = join_lookup(archive, headers, ["file_name"]).withColumn(
        "path", F.col("file_name")
    )
    return _as_export_lines(
        lines.withColumn("is_header", F.col("line_no") == F.col("first_no"))
    )


def restore_exports(
    archive: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write archived lines back out as CSV files, into a new folder.

    Each export becomes a subfolder `export=<hash of its name>` of parts that all start with its
    header, so a large export is written by several tasks. A manifest preserves what the files
    cannot: arbitrary file names, and headers that start with a byte-order mark.
    """
    partition_cols = ["export", "part"]
    part_expr = f"line_no DIV {lines_per_part} AS part"
    lines = archive.selectExpr("sha2(file_name, 256) AS export", part_expr, "*")
    first_lines = materialize(_get_first_lines(lines, *partition_cols, "file_name"))
    lines = lines.select(*partition_cols, "line_no", "line")
    export_window = Window.partitionBy("export").orderBy("part")
    repeated_headers = (
        first_lines.withColumn("line_no", F.first("first_no").over(export_window))
        .withColumn("line", F.first("first_line").over(export_window))
        .filter("line_no < first_no")
    )
    (
        spread(lines.union(repeated_headers.select(lines.columns)), *partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .drop("line_no")
        .write.partitionBy(*partition_cols)
        .text(folder)
    )
    header = F.min_by("first_line", "first_no").alias("first_line")
    first_lines.groupBy("export", "file_name").agg(header).write.parquet(
        f"{folder}/{_MANIFEST}"
    )


def split_fields(line: Column) -> Column:
    return F.split(line, ",")


def with_parsed_values(lines: DataFrame) -> DataFrame:
    """Add `login_date`, `account_id`, the measures, and `fits` (field count matches the header).

    A measure is null if missing and infinite if malformed. `login_date` and `account_id` are null
    in both cases; `has_account` distinguishes a missing account ID from a malformed one.
    """
    field_exprs = [
        f"trim(get(fields, get(positions, {index}))) AS {name}"
        for index, name in enumerate(EXPORT_COLUMNS)
    ]

    def has_value(name: str) -> str:
        return " AND ".join(
            f"{name} != {sql.string(null_value)}" for null_value in NULL_FIELDS
        )

    def parse_measure(name: str) -> Column:
        case_expr = f"""CASE
            WHEN {name} RLIKE {sql.string(DECIMAL_PATTERN)} THEN double({name})
            WHEN {has_value(name)} THEN {sql.double(math.inf)}
        END"""
        return F.expr(sql.force_codegen_split(case_expr))

    parsed_cols = {
        "fits": F.array_size("fields") == F.array_size("header"),
        "login_date": parse_export_date(F.col("Date")),
        "has_account": F.expr(has_value("account_id")),
        "account_id": parse_integer(F.col("account_id")),
    } | {name: parse_measure(name) for name in MEASURES}
    split_df = lines.withColumn("fields", split_fields(F.col("line")))
    return split_df.selectExpr("*", *field_exprs).withColumns(parsed_cols)


def parse_activity(lines: DataFrame) -> DataFrame:
    """Parse lines for the activity table, setting `reason` on those that fail validation.

    A valid date is required. Other values may be missing, but not malformed.
    """
    rejection_rules = {
        "bad Date": "login_date IS NULL",
        "bad account_id": "account_id IS NULL AND has_account",
    } | {f"bad {name}": f"abs({name}) = {sql.double(math.inf)}" for name in MEASURES}
    return _parse(lines, rejection_rules, ["login_date", "account_id", *MEASURES])


def parse_measures(lines: DataFrame) -> DataFrame:
    """Parse lines for profiling, which requires every measure but no other column."""
    rejection_rules = {
        f"no usable {name}": f"NOT {sql.is_finite(name)}" for name in MEASURES
    }
    return _parse(lines, rejection_rules, list(MEASURES))


def select_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNull()).drop(
        "line", "reason", "is_header", "path"
    )


def select_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines in `QUARANTINE_SCHEMA`, excluding headers, which never parse."""
    failed_df = with_single_header(parsed_df.filter("reason IS NOT NULL"))
    return failed_df.filter("NOT is_header").select("file_name", "line", "reason")


def count_lines_by_file(parsed_df: DataFrame) -> DataFrame:
    """Return per-file line counts in `LINE_COUNT_SCHEMA`, including header-only files."""
    header_count = F.count_distinct(F.when(F.col("is_header"), F.col("path")))
    return parsed_df.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        (F.count("reason") - header_count).alias("quarantined"),
    )


def raise_if_rejected(rejected_df: DataFrame) -> None:
    """Raise `BadInputError` if the output of `select_rejected` is not empty."""
    if example := rejected_df.first():
        raise BadInputError(
            f"{rejected_df.count()} lines are unusable, "
            f"for example in {example.file_name}: {example.reason}"
        )


def _parse(lines: DataFrame, rules: dict[str, str], columns: list[str]) -> DataFrame:
    """Parse and validate lines, setting `reason` from the first matching rejection rule.

    `rules` maps each rejection reason to its SQL condition.
    """
    rules = {"wrong field count": "NOT fits"} | rules
    cases = " ".join(
        f"WHEN {cond} THEN {sql.string(reason)}" for reason, cond in rules.items()
    )
    validated_df = with_parsed_values(lines).withColumn(
        "reason", F.expr(f"CASE {cases} END")
    )
    quarantine_exprs = [
        f"nvl2(reason, {name}, NULL) AS {name}" for name in ("line", "path")
    ]
    return validated_df.selectExpr(
        "file_name", *columns, "reason", "is_header", *quarantine_exprs
    )


def _get_first_lines(numbered_lines: DataFrame, *keys: str) -> DataFrame:
    return numbered_lines.groupBy(*keys).agg(
        F.min("line_no").alias("first_no"),
        F.min_by("line", "line_no").alias("first_line"),
    )


def _with_file_metadata(files: DataFrame, folder: str) -> DataFrame:
    """Add each file's header, taking its name and header from the manifest if listed there."""
    spark = files.sparkSession
    manifest_path = f"{folder}/{_MANIFEST}"
    if not exists(spark, manifest_path):
        return _with_header(files)
    manifest_df = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(manifest_path)
        .toDF("file_name", "name", "line")
    )
    overrides = {
        "file_name": F.coalesce("name", "file_name"),
        "line": F.coalesce("line", "first_line"),
    }
    files = files.join(manifest_df, "file_name", "left").withColumns(overrides)
    return _with_header(files, "line").drop("name", "line")


def _with_header(first_lines: DataFrame, line_col: str = "first_line") -> DataFrame:
    names = F.transform(split_fields(F.col(line_col)), lambda name: F.trim(name))
    positions = F.transform(
        F.lit(list(EXPORT_COLUMNS)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    return first_lines.withColumn("header", names).withColumn("positions", positions)


def _as_export_lines(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "header", "positions", "is_header", "line", "path")


def _export_name(uri: Column, folder_depth: int) -> Column:
    """Return a file's path relative to the folder, or the `export` value for a restored part."""
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    part_regex = r"/export=([^/]*)/part=[^/]*/[^/]*$"
    export = F.regexp_extract(path, part_regex, 1)
    folder_regex = rf"\A[^/]*(//[^/]*)?(/[^/]*){{0,{folder_depth}}}/"
    return F.when(path.rlike(part_regex), export).otherwise(
        F.regexp_replace(path, folder_regex, "")
    )
