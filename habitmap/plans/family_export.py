"""Export each column family of the cell store as a wide table, with arbitrary qualifiers."""

import hashlib
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmap.frames import create_local_dataframe
from habitmap.functions import sql
from habitmap.operators.skew import join_lookup
from habitmap.plans.cell_jobs import quarantine
from habitmap.sources import cells as cell_store
from habitmap.sources.tables import write_table
from habitmap.storage import materialize, read_json, write_json

ROW_SCHEMA = "family string, row_key string, width int, qualifiers array<string>, cell_values array<bigint>"
# Maximum number of columns per scan. Spark only uses columnar batches for up to 100 columns, and
# near that limit the generated scan method is too large for the JIT compiler.
COLUMNS_PER_SLICE = 64


def export_families(
    cells: DataFrame, output: str, families: Sequence[str] | None = None
) -> None:
    """Write one table per column family, with `row_key` and a bigint column per live qualifier.

    The family is the qualifier's prefix before the first colon, or empty if there is no colon.
    Qualifiers are not always valid column names, so `families.json` maps each table's columns to
    their original qualifiers. Live non-integer cells are exported as null and written to
    `quarantine`. Rerunning overwrites all of these outputs.
    """
    qualifier = cell_store.text("qualifier")
    family = F.when(
        qualifier.contains(":"), F.substring_index(qualifier, ":", 1)
    ).otherwise("")
    if families is not None:
        cells = cells.filter(family.isin(list(families)))
    live_cells = cell_store.live_integers(cells).withColumn("family", family)
    live_cells = live_cells.withColumn("part", F.sha2("family", 256)).hint(
        "rebalance", "part"
    )
    live_cells = materialize(live_cells, ["part"])
    quarantine(cells, live_cells, output)

    manifest = {}
    for family_name, partition in sorted(
        live_cells.select("family", "part").distinct().collect()
    ):
        table_path = f"families/{_sanitize_name(family_name)}"
        wide, columns = _pivot_family(live_cells.filter(F.col("part") == partition))
        write_table(wide, f"{output}/{table_path}")
        manifest[family_name] = {"table": table_path, "columns": columns}
    write_json(cells.sparkSession, f"{output}/families.json", manifest)


def read_families(spark: SparkSession, output: str) -> DataFrame:
    """Read all exported tables as `ROW_SCHEMA`, with non-null columns in qualifier byte order."""
    frames = [create_local_dataframe(spark, [], ROW_SCHEMA)]
    for family, metadata in read_json(spark, f"{output}/families.json").items():
        columns = metadata["columns"]
        qualifiers_sql = f"array({', '.join(map(sql.string, columns.values()))})"
        frames.append(
            _read_non_null_columns(
                spark, f"{output}/{metadata['table']}", list(columns)
            ).selectExpr(
                sql.string(family),
                "row_key",
                str(len(columns)),
                f"transform(places, place -> {qualifiers_sql}[place])",
                "cell_values",
            )
        )
    return _union(frames)


def _read_non_null_columns(
    spark: SparkSession, path: str, columns: list[str]
) -> DataFrame:
    """Read each `row_key` with the indexes (`places`) and `cell_values` of its non-null columns."""
    slices = [
        _read_column_slice(
            spark, path, columns[offset : offset + COLUMNS_PER_SLICE], offset
        )
        for offset in range(0, len(columns), COLUMNS_PER_SLICE)
    ]
    if len(slices) == 1:
        return slices[0]
    parts = F.sort_array(F.collect_list(F.struct("places", "cell_values"))).alias(
        "parts"
    )
    rows = _union(slices).groupBy("row_key").agg(parts)
    return rows.selectExpr(
        "row_key",
        "flatten(parts.places) AS places",
        "flatten(parts.cell_values) AS cell_values",
    )


def _read_column_slice(
    spark: SparkSession, path: str, columns: list[str], offset: int
) -> DataFrame:
    """Read adjacent columns starting at `offset`, in the format of `_read_non_null_columns`."""
    columns_sql = ", ".join(columns)
    columns_ddl = ", ".join(f"{name} bigint" for name in columns)
    wide = spark.read.schema(f"row_key string, {columns_ddl}").parquet(path)
    # Keep all-null rows in the first slice, so that rows without any integer value are not lost.
    rows = wide.filter(f"coalesce({columns_sql}) IS NOT NULL") if offset else wide
    non_null_indexes = F.expr(
        "filter(sequence(0, size(cells) - 1), i -> cells[i] IS NOT NULL)"
    )
    packed = rows.selectExpr("row_key", f"array({columns_sql}) AS cells")
    return packed.withColumn("filled", non_null_indexes).selectExpr(
        "row_key",
        f"transform(filled, i -> {offset} + i) AS places",
        "transform(filled, i -> cells[i]) AS cell_values",
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), frames)


def _sanitize_name(text: str) -> str:
    """Return a name safe for file systems and query engines, with a hash suffix for uniqueness."""
    slug = re.sub("[^a-z0-9]+", "_", text.lower())[:40]
    return f"q_{slug}_{hashlib.sha256(text.encode()).hexdigest()[:12]}"


def _pivot_family(live_cells: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Pivot one column family and return its wide rows and column-to-qualifier mapping."""
    qualifiers = sorted(
        bytes(row.qualifier)
        for row in live_cells.select("qualifier").distinct().collect()
    )
    columns = {
        _sanitize_name(qualifier.decode()): qualifier.decode()
        for qualifier in qualifiers
    }
    index_rows = [
        {"qualifier": qualifier, "place": index}
        for index, qualifier in enumerate(qualifiers)
    ]
    index_lookup = create_local_dataframe(
        live_cells.sparkSession, index_rows, "qualifier binary, place int"
    )

    # Shuffle rows in sparse form, and only pad the missing columns with nulls afterwards.
    cells = F.sort_array(F.collect_list(F.struct("place", "value"))).alias("cells")
    sparse_rows = (
        join_lookup(live_cells, index_lookup, ["qualifier"])
        .groupBy("row_key")
        .agg(cells)
    )
    gap_sql = "cell.place - coalesce(get(cells, i - 1).place, -1) - 1"
    padded_sql = f"concat(array_repeat(bigint(NULL), {gap_sql}), array(cell.value))"
    dense_rows = sparse_rows.selectExpr(
        "row_key", f"flatten(transform(cells, (cell, i) -> {padded_sql})) AS dense"
    )
    column_exprs = [
        f"get(dense, {index}) AS {name}" for index, name in enumerate(columns)
    ]
    return dense_rows.selectExpr("string(row_key) AS row_key", *column_exprs), columns
