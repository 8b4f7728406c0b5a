"""Tests for CSV exports without a declared schema. The small inline files are synthetic test data."""

import json
import re
from collections import defaultdict
from pathlib import Path

import numpy as np

from habitmap.plans.layouts import profile_layouts, score_layouts
from habitmap.plans.model import ProfileModel
from habitmap.queries import jobs
from habitmap.queries.shared_sql import DECIMAL_PATTERN
from habitmap.sources.tables import read_csv
from tests import brute_force as brute
from tests.support import latest_output_path, collect_rows
from tests.test_jobs import assert_best_converged_profile


def read_numeric_rows_by_layout(folder: str) -> dict[str, list[dict]]:
    rows_by_layout = defaultdict(list)
    csv_lines = brute.table(folder, "login_csv_lines")
    for _, file_lines in csv_lines.sort_values("line_no").groupby("file_name"):
        header, *records = (
            [field.strip(" ") for field in line.split(",")] for line in file_lines.line
        )
        for fields in (fields for fields in records if len(fields) == len(header)):
            raw_values = {name: fields[header.index(name)] for name in header}
            numeric_values = {
                k: float(v)
                for k, v in raw_values.items()
                if re.fullmatch(DECIMAL_PATTERN, v)
            }
            finite_values = {
                name: value
                for name, value in numeric_values.items()
                if np.isfinite(value)
            }
            rows_by_layout[",".join(sorted(raw_values))].append(finite_values)
    return rows_by_layout


def test_each_layout_is_profiled_on_its_numeric_columns(spark, tables):
    rows = collect_rows(jobs.csv_any_columns_job(spark, tables))
    manifest = json.loads(
        Path(latest_output_path(spark, "csv-layouts"), "layouts.json").read_text()
    )
    assert rows
    for layout, records in read_numeric_rows_by_layout(tables).items():
        features = sorted(
            {name for record in records for name in record} - {"Date", "account_id"}
        )
        values = [
            [record[name] for name in features]
            for record in records
            if record.keys() >= {*features}
        ]
        layout_rows = [row for row in rows if row["layout"] == layout]
        if not layout_rows:
            assert manifest[layout]["reason"] and (len(values) <= 9 * 9 or not features)
            continue
        points = brute.pca_scores(np.array(values))
        output_dir = manifest[layout]["folder"]
        k_values = range(2, min(10, len(np.unique(points.round(9), axis=0))))
        model = ProfileModel.load(spark, f"{output_dir}/model.json")
        assert_best_converged_profile(layout_rows, points, model, k_values)
        assert all(row["features"] == features for row in layout_rows)
        assert read_csv(spark, f"{output_dir}/scores").count() == len(points)
        assert read_csv(spark, f"{output_dir}/profile").count() == len(layout_rows)


def test_arbitrary_columns_are_profiled_and_new_exports_are_scored(spark, tmp_path):
    def write_csv_files(folder: str, files: dict[str, list[str]]) -> str:
        (tmp_path / folder).mkdir()
        for name, lines in files.items():
            (tmp_path / folder / name).write_text("\n".join(lines))
        return str(tmp_path / folder)

    data_lines = [
        f"{day},{level},{level + 1},{-level},x"
        for day in range(12)
        for level in (0, 1, 50)
    ]
    files = {
        "first.csv": ["Day,a,A,b.c,note", *data_lines, "3,n/a,1,1,x", "4"],
        "flat.csv": ["Day,level", *["1,5"] * 30],
        "words.csv": ["Day,note", "1,none"],
        "bare.csv": ["only,header"],
    }
    models_dir = f"{tmp_path}/models"
    profile = collect_rows(
        profile_layouts(spark, write_csv_files("history", files), models_dir, ["Day"])
    )
    cluster_summaries = [
        (row["density"], row["features"], len(row["silhouettes"])) for row in profile
    ]
    assert sorted(cluster_summaries) == [
        (12, ["A", "a", "b.c"], 1),
        (24, ["A", "a", "b.c"], 1),
    ]
    manifest = json.loads(Path(models_dir, "layouts.json").read_text())
    assert "equal" in manifest["Day,level"]["reason"]
    assert (
        "numeric" in manifest["Day,note"]["reason"]
        and manifest["header,only"]["reason"]
    )
    reasons = (
        spark.read.parquet(f"{models_dir}/quarantine")
        .select("line", "reason")
        .collect()
    )
    assert dict(reasons) == {"3,n/a,1,1,x": "no usable a", "4": "wrong field count"}

    new_files = {"new.csv": ["b.c, A ,note,a,Day", "-1,2,y,1,20", "-20,21,y,20,21"]}
    new_files["odd.csv"] = ["z", "1"]
    scored = score_layouts(
        spark,
        write_csv_files("later", new_files),
        models_dir,
        f"{tmp_path}/out",
        ["Day"],
    )
    status_by_day = {row["keys"]["Day"]: row.status for row in scored.collect()}
    assert status_by_day == {"20": "normal", "21": "anomaly"}
    quarantined = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert quarantined == [("odd.csv", "1", "no model")]
