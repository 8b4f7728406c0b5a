"""Profile and score CSV exports that have no declared schema.

A *layout* is the set of column names in a header, sorted and joined by commas. Files that share a
layout are profiled together, regardless of column order.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmap.errors import FitError, SchemaError, SizeLimitError
from habitmap.frames import create_local_dataframe
from habitmap.functions import sql
from habitmap.functions.numbers import parse_decimal
from habitmap.plans.model import ProfileModel, ProfileSettings
from habitmap.plans.scoring_jobs import SCORING_COLUMNS
from habitmap.plans.training import model_path, train
from habitmap.sources import csv_exports
from habitmap.sources.csv_exports import KEY_COLUMNS, QUARANTINE_SCHEMA
from habitmap.sources.tables import write_csv, write_table
from habitmap.storage import materialize, read_json, write_json

# A layout may have only a few distinct points, and one cluster per point would always score best.
LAYOUT_SETTINGS = ProfileSettings(spare_points=1)

PROFILE_SCHEMA = (
    "layout string, prediction int, features array<string>, min double, max double, mean double, "
    "density bigint, center array<double>, threshold double, k int, silhouettes array<double>"
)
SCORED_SCHEMA = (
    "file_name string, keys map<string, string>, scores array<double>, prediction int, "
    "center array<double>, dist double, threshold double, status string"
)


class _Layout(NamedTuple):
    """A layout's parsed lines. `values` is in layout order, or null on a field count mismatch."""

    name: str
    lines: DataFrame

    def folder(self, output_dir: str) -> str:
        return f"{output_dir}/layouts/{hashlib.sha256(self.name.encode()).hexdigest()[:16]}"

    def numeric_columns(self, keys: Sequence[str]) -> list[str]:
        values_df = self.lines.select(F.posexplode("values")).filter("col IS NOT NULL")
        numeric_positions = {
            pos for (pos,) in values_df.select("pos").distinct().collect()
        }
        names = enumerate(self.name.split(","))
        return [
            name for pos, name in names if pos in numeric_positions and name not in keys
        ]

    def split(self, features: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split into complete rows, named by `_column_aliases`, and rejects with a `reason`."""
        positions = {name: pos for pos, name in enumerate(self.name.split(","))}
        values = [f"get(`values`, {positions[name]})" for name in features]
        null_checks = " ".join(
            f"WHEN {value} IS NULL THEN {sql.string(f'no usable {name}')}"
            for name, value in zip(features, values)
        )
        reason = f"CASE WHEN `values` IS NULL THEN 'wrong field count' {null_checks} END AS reason"
        aliased = (
            f"{value} AS {alias}"
            for value, alias in zip(values, _column_aliases(features))
        )
        checked_df = self.lines.selectExpr(
            "file_name", "line", "keys", reason, *aliased
        )
        invalid_df = checked_df.filter("reason IS NOT NULL").select(
            "file_name", "line", "reason"
        )
        return checked_df.filter("reason IS NULL"), invalid_df


def profile_layouts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    keys: Sequence[str] = KEY_COLUMNS,
    settings: ProfileSettings = LAYOUT_SETTINGS,
) -> DataFrame:
    """Profile each layout under `source_dir` on its non-key columns that contain a numeric value.

    Each profiled layout gets a directory with `model.json` and the CSV outputs `scores` and
    `profile`. `layouts.json` maps each layout to that directory or to the reason it has no profile,
    and invalid lines go to `quarantine`. A rerun overwrites these outputs. Returns rows of
    `PROFILE_SCHEMA`.
    """
    profile_dfs, rejected_dfs, manifest = [], [], {}
    for layout in _parse_layouts(spark, source_dir, keys):
        features = layout.numeric_columns(keys)
        layout_dir = layout.folder(output_dir)
        valid_df, invalid_df = layout.split(features)
        rejected_dfs.append(invalid_df)
        try:
            model = train(valid_df, [], _column_aliases(features), settings)
            if all(cluster["threshold"] is None for cluster in model.clusters.stats):
                raise FitError("no cluster is dense")
        except (FitError, SchemaError, SizeLimitError) as error:
            manifest[layout.name] = {"reason": str(error)}
            continue
        scores_df = model.project(valid_df).select(model.components.score_columns())
        write_csv(scores_df, f"{layout_dir}/scores")
        write_csv(model.profile(spark), f"{layout_dir}/profile")
        model.renamed(features).save(spark, model_path(layout_dir))
        manifest[layout.name] = {"folder": layout_dir}
        labels = {"layout": F.lit(layout.name), "features": F.lit(features)}
        profile_dfs.append(model.profile(spark).withColumns(labels))
    write_table(
        _union_by_name(spark, rejected_dfs, QUARANTINE_SCHEMA),
        f"{output_dir}/quarantine",
    )
    write_json(spark, f"{output_dir}/layouts.json", manifest)
    return _union_by_name(spark, profile_dfs, PROFILE_SCHEMA)


def score_layouts(
    spark: SparkSession,
    source_dir: str,
    model_dir: str,
    output_dir: str,
    keys: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Score new exports with the models that `profile_layouts` saved in `model_dir`.

    Writes and returns the `scored` table (`SCORED_SCHEMA`), including each line's values for
    `keys`. Lines that are invalid or whose layout has no model go to `quarantine`.
    """
    manifest = read_json(spark, f"{model_dir}/layouts.json")
    scored_dfs = []
    rejected_dfs = []
    for layout in _parse_layouts(spark, source_dir, keys):
        if "folder" not in manifest.get(layout.name, {}):
            rejected_dfs.append(
                layout.lines.selectExpr("file_name", "line", "'no model' AS reason")
            )
            continue
        model = ProfileModel.load(spark, model_path(layout.folder(model_dir)))
        valid_df, invalid_df = layout.split(model.features)
        scored_df = model.renamed(_column_aliases(model.features)).score(valid_df)
        scored_dfs.append(scored_df.select("file_name", "keys", *SCORING_COLUMNS))
        rejected_dfs.append(invalid_df)
    write_table(
        _union_by_name(spark, rejected_dfs, QUARANTINE_SCHEMA),
        f"{output_dir}/quarantine",
    )
    return write_table(
        _union_by_name(spark, scored_dfs, SCORED_SCHEMA), f"{output_dir}/scored"
    )


def _parse_layouts(
    spark: SparkSession, source_dir: str, keys: Sequence[str]
) -> Iterator[_Layout]:
    """Parse all lines once and partition by layout, so each layout scans only its own rows."""

    def get_field(name: Column) -> Column:
        return F.trim(F.get("fields", F.array_position("header", name).cast("int") - 1))

    lines_df = csv_exports.with_single_header(
        csv_exports.read_exports(spark, source_dir)
    )
    names = F.sort_array(F.array_distinct("header"))
    fields = csv_exports.split_fields(F.col("line"))
    lines_df = lines_df.withColumns({"names": names, "fields": fields})
    key_names = F.lit(sorted(set(keys))).cast("array<string>")
    layout = F.array_join("names", ",")
    values = F.transform(F.transform("names", get_field), parse_decimal)
    parsed_df = lines_df.select(
        "file_name",
        "line",
        "is_header",
        F.map_from_arrays(key_names, F.transform(key_names, get_field)).alias("keys"),
        F.when(F.size("fields") == F.size("header"), values).alias("values"),
        layout.alias("layout"),
        F.sha2(layout, 256).alias("part"),
    )
    partitioned_df = materialize(parsed_df, ["part"])
    for name, partition in sorted(
        partitioned_df.select("layout", "part").distinct().collect()
    ):
        yield _Layout(
            name,
            partitioned_df.filter(F.col("part") == partition).filter("NOT is_header"),
        )


def _column_aliases(features: Sequence[str]) -> list[str]:
    """Return positional aliases, since header names may be empty or differ only in case."""
    return [f"feature_{index}" for index in range(len(features))]


def _union_by_name(spark: SparkSession, dfs: list[DataFrame], schema: str) -> DataFrame:
    return reduce(
        lambda acc, df: acc.unionByName(df),
        dfs,
        create_local_dataframe(spark, [], schema),
    )
