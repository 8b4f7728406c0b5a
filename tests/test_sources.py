import math
from datetime import date
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from habitmap.errors import NoProfileError
from habitmap.frames import create_local_dataframe
from habitmap.functions.dates import parse_export_date
from habitmap.functions.numbers import round_to_bigint, parse_decimal, parse_integer
from habitmap.operators.centers import assign
from habitmap.operators.profile import cluster_profile
from habitmap.plans.csv_jobs import check_exports, load_exports
from habitmap.queries import (
    alerting,
    inputs,
    jobs,
    loading,
    loading_sql,
    profiles_sql,
    streams,
)
from habitmap.sources import csv_exports, profile_cells
from habitmap.sources.incremental import BatchAppendTable
from habitmap.sources.tables import read_csv, read_table, write_csv
from habitmap.streaming.ingest import start_export_ingest
from tests.support import SimulatedCrash, assert_same_rows, run_sql, crash_on_call
from tests.test_queries_match_sql import SQL_BY_QUERY

# The malformed strings and lines in this module are synthetic test data.
PARSER_CASES = {
    parse_integer: {
        **{" 5 ": 5, "+5": 5, "005": 5, "-9223372036854775808": -(2**63)},
        **dict.fromkeys(
            ["5.0", "", "5\n", "\t5", "５", "1e3", "+", "9223372036854775808"]
        ),
    },
    parse_decimal: {
        **{"12.0": 12.0, " -1e-2 ": -0.01, "+3E2": 300.0, "9" * 25: 1e25},
        **dict.fromkeys(
            ["NaN", "Infinity", "1e999", "7d", "7f", "0x1p3", ".", "1e", "1 2", ""]
        ),
    },
    parse_export_date: {
        **{"2024-02-29": date(2024, 2, 29), "13-01-2020": date(2020, 1, 13)},
        **dict.fromkeys(
            ["2025-02-29", "01-13-2020", "2025-1-5", "2025-01-05T00", "0000-01-01"]
        ),
    },
}


@pytest.mark.parametrize("parse", PARSER_CASES)
def test_text_is_parsed_strictly(spark, parse):
    df = create_local_dataframe(
        spark, [{"text": text} for text in PARSER_CASES[parse]], "text string"
    )
    assert (
        dict(df.select("text", parse(F.col("text"))).collect()) == PARSER_CASES[parse]
    )


def test_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    expected = {
        2.5: 3,
        -2.5: -3,
        -0.4: 0,
        0.49999999999999994: 0,
        2.0**52 + 1: 2**52 + 1,
    }
    expected |= {-(2.0**63): -(2**63), 2.0**63: None, math.inf: None}
    df = create_local_dataframe(spark, [{"x": value} for value in expected], "x double")
    assert dict(df.select("x", round_to_bigint(F.col("x"))).collect()) == expected


def test_arrays_round_trip_through_csv(spark, tmp_path):
    rows = [{"id": 1, "center": [0.1, -1e-300, 1 / 3, 1e22]}, {"id": 2, "center": None}]
    df = create_local_dataframe(spark, rows, "id int, center array<double>")
    write_csv(df, str(tmp_path / "csv"))
    assert (
        sorted(read_csv(spark, str(tmp_path / "csv"), df.schema).collect())
        == df.collect()
    )


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Date,day_first,logins,minutes\n2020-01-01,13-01-2020,3,2.5\n"
    )
    dtypes = [dtype for _, dtype in read_csv(spark, str(tmp_path)).dtypes]
    assert dtypes == ["date", "string", "int", "double"]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_restored_exports_match_archived_lines(
    spark, awkward_tables, tmp_path, small_splits
):
    archive_df = read_table(spark, awkward_tables, "login_csv_lines")
    folder = str(tmp_path / "exports")
    csv_exports.restore_exports(archive_df, folder)
    lines_df = csv_exports.from_archive(archive_df).drop("path")
    second_part_header_df = lines_df.filter("is_header AND file_name = 'usual.csv'")
    assert (
        len(list(tmp_path.glob(f"exports/export={sha256(b'usual.csv').hexdigest()}/*")))
        == 2
    )
    restored_df = csv_exports.with_single_header(
        csv_exports.read_exports(spark, folder)
    ).drop("path")
    assert_same_rows(restored_df, lines_df.union(second_part_header_df))


def test_handles_arbitrary_export_names_and_byte_order_mark(spark, tmp_path):
    header = ",".join(csv_exports.EXPORT_COLUMNS)
    names = "", "n" * 300, "ログイン記録" * 4 + ".csv", "a/../%2F=_*.csv"
    headers = dict.fromkeys(names, header)
    rows = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, first_line in (headers | {"marked.csv": f"\ufeff{header}"}).items()
        for line_no, line in enumerate(
            [first_line, *(f"2025-01-01{f',{n % 2}' * 11}" for n in range(6))]
        )
    ]
    archive_df = create_local_dataframe(
        spark, rows, "file_name string, line_no bigint, line string"
    )
    archive_df.write.parquet(f"{tmp_path}/login_csv_lines.parquet")
    folder = str(tmp_path)
    for query in (
        loading.csv_activity_load,
        loading.csv_file_audit,
        streams.stream_csv_ingest,
    ):
        assert_same_rows(query(spark, folder), run_sql(folder, SQL_BY_QUERY[query]))
    assert set(
        run_sql(folder, loading_sql.ACCEPTED_LINES)["file_name"].to_pylist()
    ) == set(headers)
    assert [row.density for row in jobs.csv_profile_job(spark, folder).collect()] == [
        15,
        15,
    ]


def test_ingest_cleans_up_temporary_tables(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "day.csv").write_text("Date\n2025-01-01\n")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    start_export_ingest(
        spark, f"{tmp_path}/landing", f"{tmp_path}/out"
    ).awaitTermination()
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_check_exports_matches_reference_sql_on_archived_lines(
    spark, awkward_tables, tmp_path
):
    check_exports(spark, inputs.export_folder(spark, awkward_tables), str(tmp_path))
    for name, sql in ("audit", loading_sql.FILE_AUDIT), (
        "columns",
        loading_sql.INFERRED_COLUMNS,
    ):
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{name}"), run_sql(awkward_tables, sql)
        )


def test_reloading_file_replaces_its_accepted_and_quarantined_rows(
    spark, tmp_path, monkeypatch
):
    def load_files(dir_name: str, files: dict[str, list[str]]):
        (tmp_path / dir_name).mkdir()
        for file_name, lines in files.items():
            (tmp_path / dir_name / file_name).write_text(
                "\r\n".join(["Date,lockouts", *lines])
            )
        return load_exports(spark, str(tmp_path / dir_name), str(tmp_path / "store"))

    def read_contents(store):
        activity_df = store.activity().select("file_name", "lockouts")
        return sorted(activity_df.collect()), sorted(store.quarantine().collect())

    malformed_files = {
        "a b+.csv": ["2025-01-01,1", "2025-01-02,x"],
        "b.csv": ["", "2025-01-01,2"],
    }
    store = load_files("first", malformed_files | {"c.csv": ["2025-01-01,3"]})
    initial_contents = read_contents(store)
    assert initial_contents == (
        [("a b+.csv", 1), ("b.csv", 2), ("c.csv", 3)],
        [
            ("a b+.csv", "2025-01-02,x", "bad lockouts"),
            ("b.csv", "", "wrong field count"),
        ],
    )

    corrected_files = {"a b+.csv": ["2025-01-01,1", "2025-01-02,7"], "c.csv": []}
    monkeypatch.setattr(
        BatchAppendTable, "write", crash_on_call(BatchAppendTable.write, 3)
    )
    with pytest.raises(SimulatedCrash):
        load_files("stopped", corrected_files)
    assert read_contents(store) == initial_contents
    assert read_contents(load_files("again", corrected_files)) == (
        [("a b+.csv", 1), ("a b+.csv", 7), ("b.csv", 2)],
        [("b.csv", "", "wrong field count")],
    )
    assert sorted(store.files().collect()) == [
        ("a b+.csv", 2, 0),
        ("b.csv", 1, 1),
        ("c.csv", 0, 0),
    ]


def test_same_file_name_in_different_subfolders_does_not_collide(spark, tmp_path):
    for site in "north", "south":
        folder = tmp_path / f"from {site}" / site
        folder.mkdir(parents=True)
        (folder / "day.csv").write_text("Date\n2025-01-01\n")
        store = load_exports(spark, str(folder.parent), str(tmp_path / "store"))
    load_exports(spark, str(folder / "day.csv"), store.folder)
    names = sorted(row.file_name for row in store.activity().collect())
    assert names == ["day.csv", "north/day.csv", "south/day.csv"]


def test_republishing_profile_preserves_current_values(spark, awkward_tables, tmp_path):
    centers = inputs.given_centers(spark, awkward_tables)
    store = str(tmp_path / "store")
    history_df = assign(
        read_table(spark, awkward_tables, "day_vectors"), centers, squared=False
    )
    expected = run_sql(awkward_tables, profiles_sql.REPUBLISHED_PROFILE).drop_columns(
        "rewritten"
    )
    for _ in range(2):
        profile_cells.initialize_store(
            read_table(spark, awkward_tables, "cluster_cells"), store
        )
        cells_df, _ = profile_cells.publish(cluster_profile(history_df, centers), store)
        assert_same_rows(
            profile_cells.read_published(cells_df).select(expected.column_names),
            expected,
        )


def test_initialize_store_preserves_existing_cells(spark, awkward_tables, tmp_path):
    cells_df = read_table(spark, awkward_tables, "cluster_cells")
    pq.write_table(cells_df.toArrow(), tmp_path / "from another writer.parquet")
    profile_cells.initialize_store(cells_df.limit(1), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == cells_df.count() + 1


def test_scoring_raises_without_valid_published_profile(spark, empty_tables):
    with pytest.raises(NoProfileError):
        alerting.published_profile_scoring(spark, empty_tables)
