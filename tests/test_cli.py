"""End-to-end tests for every CLI subcommand, from argument parsing to written output."""

import shutil
from pathlib import Path

import pytest

from habitmap import cli
from habitmap.plans.model import ProfileModel, ProfileSettings
from habitmap.queries import inputs

SMALL_K_RANGE_ARGS = "--k-range 2 3"
CENTERS_ARGS = "--centers {given_centers}"
VECTOR_HISTORY_ARGS = "--history {day_vectors} --centers {given_centers}"

# Subcommand -> (source, options, glob that must match under the output directory).
CLI_CASES = {
    "profile-csv": ("{exports}", SMALL_K_RANGE_ARGS, "scores/*.csv"),
    "profile-any-csv": (
        "{days}",
        SMALL_K_RANGE_ARGS + " --keys Date",
        "layouts/*/scores/*.csv",
    ),
    "score-any-csv": ("{days}", "--models {layouts} --keys Date", "scored/*.parquet"),
    "profile-cells": (
        "{login_cells}",
        SMALL_K_RANGE_ARGS + " --store {output}/store",
        "store/*.parquet",
    ),
    "profile-each-account": (
        "{login_activity}",
        SMALL_K_RANGE_ARGS,
        "profiles/*.parquet",
    ),
    "label": ("{login_activity}", SMALL_K_RANGE_ARGS, "report.json"),
    "train": (
        "{login_activity}",
        SMALL_K_RANGE_ARGS + " --keys record_id account_id",
        "model.json",
    ),
    "score": ("{login_arrivals}", "--model {model}", "scored/*.parquet"),
    "check-csv": ("{exports}", "", "columns/*.parquet"),
    "load-csv": ("{exports}", "", "activity/load=0/*.parquet"),
    "load-cells": ("{login_cells}", "", "wide/*.parquet"),
    "load-families": (
        "{login_cells}",
        "--families login",
        "families/q_login_*/*.parquet",
    ),
    "export-cleaned": ("{login_activity}", "", "cleaned/*.parquet"),
    "export-scores": ("{login_activity}", "", "scores/*.csv"),
    "export-cells": ("{login_activity}", "", "cells/*.parquet"),
    "merge-arrivals": (
        "{login_arrivals}",
        "--history {login_activity}",
        "activity/**/*.parquet",
    ),
    "refresh": (
        "{login_arrivals}",
        "--history {login_activity}",
        "versions/1/model.json",
    ),
    "sweep": ("{day_vectors}", SMALL_K_RANGE_ARGS, "best/*.parquet"),
    "profile-vectors": (
        "{day_vectors}",
        CENTERS_ARGS + " --min-density 50",
        "review/*.parquet",
    ),
    "score-published": ("{vector_feed}", "--store {cluster_cells}", "scored/*.parquet"),
    "score-vectors": ("{vector_feed}", VECTOR_HISTORY_ARGS, "verdicts/**/*.parquet"),
    "merge-vectors": ("{vector_feed}", VECTOR_HISTORY_ARGS, "profile/*.parquet"),
    "stream-csv": ("{exports}", "", "totals/**/*.parquet"),
    "stream-cells": ("{login_cells}", "", "wide/**/*.parquet"),
    "stream-score": ("{login_arrivals}", "--model {model}", "scored/*.parquet"),
    "stream-retrain": (
        "{login_arrivals}",
        "--model {model} --history {login_activity}",
        "scored",
    ),
    "stream-breaches": ("{login_arrivals}", "--model {model}", "breaches/**/*.parquet"),
    "stream-quartiles": ("{login_arrivals}", "", "fences/**/*.parquet"),
    "stream-alerts": (
        "{vector_feed}",
        VECTOR_HISTORY_ARGS + " --accounts {accounts}",
        "alerts/load=0",
    ),
    "stream-windows": ("{vector_feed}", CENTERS_ARGS, "profiles/**/*.parquet"),
    "stream-components": ("{vector_feed}", "", "components/batch-0.json"),
    "stream-centers": (
        "{vector_feed}",
        CENTERS_ARGS + " --center-set k4",
        "centers/batch-0.json",
    ),
    "query": ("{tables}", "--name cluster_overlap", "cluster_overlap/*.parquet"),
}


def run(spark, command_line: str) -> None:
    cli.run(spark, cli.parse_arguments(command_line.split()))


def write_days_csv(output_dir: Path) -> str:
    # Synthetic daily totals: high activity on weekdays, low activity on weekends.
    days = [(day, day % 7 < 5) for day in range(1, 29)]
    lines = [
        f"{day:02}-02-2025,{is_weekday * 90 + day % 4},{is_weekday * 30.5 + day % 3}"
        for day, is_weekday in days
    ]
    (output_dir / "days.csv").write_text(
        "\n".join(["Date,desk logins,user's minutes", *lines])
    )
    return f"{output_dir}/days.csv"


@pytest.fixture(scope="module")
def paths(spark, awkward_tables, tmp_path_factory) -> dict[str, str]:
    tables = {path.stem: str(path) for path in Path(awkward_tables).iterdir()}
    model_dir = tmp_path_factory.mktemp("trained")
    run(spark, f"train {tables['login_activity']} {model_dir} {CLI_CASES['train'][1]}")
    exports_dir = inputs.export_folder(spark, awkward_tables)
    tables |= {"days": write_days_csv(model_dir), "layouts": f"{model_dir}/any"}
    run(
        spark,
        f"profile-any-csv {tables['days']} {tables['layouts']} {SMALL_K_RANGE_ARGS}",
    )
    return tables | {
        "model": f"{model_dir}/model.json",
        "exports": exports_dir,
        "tables": awkward_tables,
    }


@pytest.mark.parametrize(
    "name", [command.__name__.replace("_", "-") for command in cli.COMMANDS]
)
def test_subcommand_writes_expected_output(spark, paths, tmp_path, name):
    source, options, output_glob = CLI_CASES[name]
    if name == "refresh":
        shutil.copy(paths["model"], tmp_path)
    run(spark, f"{name} {source} {{output}} {options}".format(output=tmp_path, **paths))
    assert list(tmp_path.glob(output_glob))


def test_trains_and_scores_date_keyed_csv_with_custom_settings(spark, tmp_path):
    options = f"--csv --keys Date {SMALL_K_RANGE_ARGS} --seed 7 --alpha 2 --min-density 9 --distance euclidean"
    run(spark, f"train {write_days_csv(tmp_path)} {tmp_path}/out {options}")

    model = ProfileModel.load(spark, f"{tmp_path}/out/model.json")
    assert model.settings == ProfileSettings(
        [2, 3], 7, min_density=9, alpha=2, distance="euclidean"
    )
    assert model.features == ["desk logins", "user's minutes"]
    assert [
        row.density for row in spark.read.parquet(f"{tmp_path}/out/profile").collect()
    ] == [20]

    options = f"--csv --keys Date --model {tmp_path}/out/model.json"
    run(spark, f"score {tmp_path}/days.csv {tmp_path}/out {options}")
    statuses = dict(
        spark.read.parquet(f"{tmp_path}/out/scored").select("Date", "status").collect()
    )
    assert len(statuses) == 28
    assert (statuses["01-02-2025"], statuses["05-02-2025"]) == ("normal", "low_density")
