"""Transformations for the versioned cells of a wide-column store, as rows of `CELL_SCHEMA`.

A cell is keyed by row key and qualifier. The version with the latest `written_at` is current, and
a null value is a tombstone. Rows can come from any source, such as a connector or Parquet.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from habitmap.errors import BadInputError
from habitmap.functions import sql
from habitmap.functions.numbers import named, round_to_bigint, parse_integer
from habitmap.operators.skew import HOT_SHARE, split_by_size
from habitmap.schemas import MEASURES
from habitmap.storage import materialize

CELL_KEY = ("row_key", "qualifier")
LOGIN_FAMILY = "login:"
MEASURE_QUALIFIERS = {name: LOGIN_FAMILY + name for name in MEASURES}
# A row key needs more versions than this to count as a hot key, however small the log is.
ROW_VERSIONS = 1000


def text(column: str) -> Column:
    """Cast a binary column to string, keeping its name. Invalid UTF-8 passes through unchanged."""
    return F.col(column).cast("string").alias(column)


def filter_by_family(cells: DataFrame, prefix: str) -> DataFrame:
    """Filter cells by qualifier prefix, using a byte range to allow predicate pushdown."""
    prefix_bytes = prefix.encode()
    qualifier = F.col("qualifier")
    # UTF-8 never contains 0xFF, so every qualifier with the prefix sorts below this upper bound.
    return cells.filter(
        (qualifier >= F.lit(prefix_bytes)) & (qualifier < F.lit(prefix_bytes + b"\xff"))
    )


def latest_versions(
    versions: DataFrame,
    columns: Sequence[str] = ("cell_value",),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per cell, with `written_at` and `columns` from its latest version.

    Partial aggregation collapses frequently updated cells within each task before the shuffle.
    """
    return versions.groupBy(*CELL_KEY).agg(
        *[F.max_by(name, "written_at").alias(name) for name in columns],
        F.max("written_at").alias("written_at"),
        *extra,
    )


def with_integers(cells: DataFrame) -> DataFrame:
    """Add `live` (false for tombstones) and the parsed integer `value` (null if unparseable)."""
    return cells.withColumns(
        {
            "live": F.col("cell_value").isNotNull(),
            "value": parse_integer(text("cell_value")),
        }
    )


def latest_integers(cells: DataFrame, bad_bytes: bool = False) -> DataFrame:
    """Return the latest `live`, `value` and `written_at` for each cell, including tombstones.

    If `bad_bytes` is set, live cells that are not valid integers also keep their raw `cell_value`.
    """
    if not bad_bytes:
        # Parsing first leaves only fixed-width values, which Spark aggregates without sorting.
        return latest_versions(with_integers(cells), ["live", "value"])
    # Binary values force a sort, which compares string keys in place but copies binary keys each time.
    latest = with_integers(
        latest_versions(cells.withColumns({key: text(key) for key in CELL_KEY}))
    )
    restored_keys = {
        key: F.col(key).cast(cells.schema[key].dataType) for key in CELL_KEY
    }
    return latest.withColumns(
        restored_keys | {"cell_value": F.when(is_invalid_cell(), F.col("cell_value"))}
    )


def is_invalid_cell() -> Column:
    """Return a predicate matching live cells whose value is not a valid integer."""
    return F.col("live") & F.col("value").isNull()


def has_qualifier_in(qualifiers: Mapping[str, str]) -> Column:
    """Return a predicate matching cells with one of the given qualifiers."""
    return F.expr(f"{_qualifier_index_sql(qualifiers)} > 0")


def pivot_latest(versions: DataFrame, qualifiers: Mapping[str, str]) -> DataFrame:
    """Pivot cell versions parsed by `with_integers` into one row per row key.

    Each entry in `qualifiers` produces a `<name>` column with its latest integer, plus `<name>_live`
    and `<name>_at`. `versions` may contain multiple versions of those cells, but only the latest
    version of any other cell. Each row also has `last_written` and three counts: `live_cells`,
    `other_cells` (live, with an unlisted qualifier) and `bad_cells` (live, but not an integer).

    A row's cells are close together in a write log, so most are aggregated before the shuffle.
    """
    columns = {
        "other_cells": "count(*) FILTER (WHERE slot = 0 AND live)",
        "other_integers": "count(value) FILTER (WHERE slot = 0)",
        "last_written": "max(written_at)",
    }
    for slot, name in enumerate(qualifiers, start=1):
        latest_ts = f"max(written_at) FILTER (WHERE slot = {slot})"
        latest_live_ts = f"max(written_at) FILTER (WHERE slot = {slot} AND live)"
        columns[name] = f"max_by(value, written_at) FILTER (WHERE slot = {slot})"
        columns[f"{name}_live"] = f"coalesce({latest_live_ts} = {latest_ts}, false)"
        columns[f"{name}_at"] = latest_ts
    live_count = sql.total(
        ["other_cells", *(f"int({name}_live)" for name in qualifiers)]
    )
    integer_count = sql.total(
        ["other_integers", *(f"int({name} IS NOT NULL)" for name in qualifiers)]
    )
    return (
        versions.withColumn("slot", F.expr(_qualifier_index_sql(qualifiers)))
        .groupBy("row_key")
        .agg(*[F.expr(f"{agg_expr} AS {name}") for name, agg_expr in columns.items()])
        .selectExpr(
            "string(row_key) AS row_key",
            "* EXCEPT (row_key, other_integers)",
            f"{live_count} AS live_cells",
            f"{live_count} - ({integer_count}) AS bad_cells",
        )
    )


def unpivot_latest(pivoted: DataFrame, qualifiers: Mapping[str, str]) -> DataFrame:
    """Unpivot the output of `pivot_latest` into the latest integer cells for the given qualifiers."""
    stack_args = ", ".join(
        f"binary({sql.string(qualifier)}), {name}_live, {name}, {name}_at"
        for name, qualifier in qualifiers.items()
    )
    return pivoted.selectExpr(
        "binary(row_key) AS row_key",
        f"stack({len(qualifiers)}, {stack_args}) AS (qualifier, live, value, written_at)",
    ).filter("written_at IS NOT NULL")


def to_wide(cells: DataFrame, qualifiers: Mapping[str, str]) -> DataFrame:
    """Pivot raw cells with `pivot_latest`, keeping row keys that have at least one live cell."""
    selected_versions = with_integers(cells.filter(has_qualifier_in(qualifiers))).drop(
        "cell_value"
    )
    other_cells = latest_integers(cells.filter(~has_qualifier_in(qualifiers)))
    return pivot_latest(selected_versions.unionByName(other_cells), qualifiers).filter(
        "live_cells > 0"
    )


def live_integers(cells: DataFrame, bad_bytes: bool = False) -> DataFrame:
    """Return the current snapshot of the log: `latest_integers` without tombstones."""
    return latest_integers(cells, bad_bytes).filter("live")


def bad_cells(cells: DataFrame, live: DataFrame) -> DataFrame:
    """Return the non-integer cells from `live_integers` that have both keys, with their raw bytes.

    Unless `live` was built with `bad_bytes`, `cells` is rescanned. Only invalid cells are shuffled.
    """
    columns = [*CELL_KEY, "cell_value", "written_at"]
    invalid_cells = live.filter(is_invalid_cell())
    if "cell_value" in live.columns:
        return invalid_cells.dropna(subset=CELL_KEY).select(columns)
    versions = with_integers(cells).filter(is_invalid_cell()).select(columns)
    return (
        versions.distinct()
        .join(invalid_cells, [*CELL_KEY, "written_at"])
        .select(columns)
    )


def require_valid_cells(invalid_cells: DataFrame) -> None:
    """Raise `BadInputError` if the result of `bad_cells` is not empty."""
    if example := invalid_cells.first():
        cell_key = f"{example.row_key.decode()} {example.qualifier.decode()}"
        raise BadInputError(
            f"{invalid_cells.count()} cells are not integers, for example {cell_key}"
        )


def summarize_qualifiers(cells: DataFrame) -> DataFrame:
    """Return the coverage, version count, cell counts by status and value range per qualifier."""
    totals = materialize(
        _latest_cells_with_version_counts(cells)
        .groupingSets([["qualifier"], ["row_key"]], *CELL_KEY)
        .agg(
            (F.grouping("qualifier") == 1).alias("of_row"),
            F.sum("versions").alias("versions"),
            F.count_if("live").alias("live_cells"),
            F.count_if(~F.col("live")).alias("deleted_cells"),
            F.count_if(is_invalid_cell()).alias("bad_cells"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    live_row_count = (
        totals.filter("of_row AND live_cells > 0").agg(F.count("row_key")).scalar()
    )
    qualifier = F.col("qualifier")
    return totals.filter("NOT of_row").select(
        qualifier,
        F.when(qualifier.contains(":"), F.substring_index(qualifier, ":", 1)).alias(
            "family"
        ),
        "versions",
        "live_cells",
        "deleted_cells",
        "bad_cells",
        F.try_divide(F.col("live_cells"), live_row_count).alias("coverage"),
        "min_value",
        "max_value",
    )


def to_cells(df: DataFrame, row_key: Column, values: Mapping[str, Column]) -> DataFrame:
    """Unpivot each row into one UTF-8 encoded cell per qualifier, skipping null values."""

    def as_bytes(value: Column) -> Column:
        return value.cast("string").cast("binary")

    cells = [
        F.struct(
            as_bytes(F.lit(qualifier)).alias("qualifier"),
            as_bytes(value).alias("cell_value"),
        )
        for qualifier, value in values.items()
    ]
    cell_arrays = df.select(
        as_bytes(row_key).alias("row_key"), F.array(*cells).alias("cells")
    )
    return cell_arrays.select("row_key", F.inline_outer("cells")).filter(
        "cell_value IS NOT NULL"
    )


def to_integer_cells(
    df: DataFrame, key: str, qualifiers: Mapping[str, str]
) -> DataFrame:
    """Convert numeric columns to integer cells, skipping values that cannot be rounded to bigint."""

    def as_integer(name: str) -> Column:
        is_integral = isinstance(df.schema[name].dataType, IntegralType)
        return (
            named(name) if is_integral else round_to_bigint(named(name).cast("double"))
        )

    values = {qualifier: as_integer(name) for name, qualifier in qualifiers.items()}
    return to_cells(df, named(key), values)


def _latest_cells_with_version_counts(cells: DataFrame) -> DataFrame:
    """Return each cell's latest `live` and `value` and its number of distinct `versions`.

    Most versions are shuffled once, by row key. Hot row keys would skew that shuffle, so their
    versions are deduplicated across partitions and then aggregated in a second shuffle.
    """
    observation = Observation()
    versions = with_integers(cells).select(
        *map(text, CELL_KEY), "written_at", "live", "value"
    )
    # Detecting hot keys takes an extra pass, so materialize to read the source only once.
    versions = materialize(
        versions.observe(observation, F.count("*").alias("versions"))
    )
    skew_threshold = max(ROW_VERSIONS, int(observation.get["versions"] * HOT_SHARE))
    regular_versions, hot_versions, _ = split_by_size(
        versions, "row_key", skew_threshold
    )
    regular_cells = _counted_by_row(regular_versions)
    if hot_versions is None:
        return regular_cells
    hot_cells = latest_versions(
        hot_versions.distinct(), ["live", "value"], [F.count("*").alias("versions")]
    )
    return regular_cells.unionByName(hot_cells.drop("written_at"))


def _counted_by_row(versions: DataFrame) -> DataFrame:
    """Return each cell's latest `live` and `value` and its distinct version count in one shuffle.

    Partitioning by row key keeps a row's cells together, so the shuffle data compresses well.
    """
    window = Window.partitionBy(*CELL_KEY).orderBy("written_at", "live", "value")
    ranked = versions.repartition("row_key").withColumns(
        {
            "versions": F.dense_rank().over(window),
            "last": F.lead("live").over(window).isNull(),
        }
    )
    # As in `latest_versions`, a version with a null timestamp never supplies the cell's value.
    has_timestamp = F.col("written_at").isNotNull()
    latest_columns = [
        F.when(has_timestamp, F.col(name)).alias(name) for name in ("live", "value")
    ]
    return ranked.filter("last").select(*CELL_KEY, *latest_columns, "versions")


def _qualifier_index_sql(qualifiers: Mapping[str, str]) -> str:
    """Build SQL for the 1-based index of a cell's qualifier in `qualifiers`, or 0 if absent."""
    literals = ", ".join(map(sql.string, qualifiers.values()))
    return f"int(array_position(array({literals}), string(qualifier)))"
