"""Tests for the cell store jobs: results on edge-case logs, and scan and shuffle behavior."""

import re
from datetime import UTC, datetime, timedelta

import pytest

from habitmap.frames import create_local_dataframe
from habitmap.plans.cell_jobs import export_wide
from habitmap.plans.family_export import export_families, read_families
from habitmap.schemas import CELL_SCHEMA
from habitmap.sources import cells
from habitmap.storage import materialize
from tests.support import assert_same_rows

# All cells in this module, including the malformed ones, are synthetic test data.
START = datetime(2025, 1, 1, tzinfo=UTC)
EDGE_CASE_VERSIONS = [
    ("mended", "login:lockouts", b" 5 ", 2),
    ("mended", "login:lockouts", b"n/a", 1),
    ("spoilt", "login:lockouts", b"\xff\x00", 3),
    ("spoilt", "login:lockouts", b"\xff\x00", 3),
    ("spoilt", "login:lockouts", b"5.0", 2),
    ("spoilt", "login:lockouts", b"9", 1),
    ("spoilt", "app:mail", b"", 1),
    ("deleted", "app:mail", None, 2),
    ("deleted", "app:mail", b"n/a", 1),
    ("undated", "app:mail", b"n/a", None),
    ("half dated", "app:mail", b"8", None),
    ("half dated", "app:mail", b"-1", 1),
    (None, "login:lockouts", b"n/a", 1),
    ("", None, b"n/a", 1),
]


def make_cell_log(spark, versions):
    """Build a cell log from (row key, qualifier, bytes, seconds after START); all are nullable."""
    rows = [
        {
            "row_key": None if key is None else key.encode(),
            "qualifier": None if qualifier is None else qualifier.encode(),
            "cell_value": value,
            "written_at": None if offset is None else START + timedelta(seconds=offset),
        }
        for key, qualifier, value, offset in versions
    ]
    return create_local_dataframe(spark, rows, CELL_SCHEMA)


def test_wide_column_family_round_trips_with_vectorized_reads(spark, tmp_path, capsys):
    qualifiers = [f"app:{i:03}" for i in range(129)]
    versions = [
        ("full", qualifier, b"%d" % -i, 0) for i, qualifier in enumerate(qualifiers)
    ]
    versions += [("edges", qualifiers[i], b"7", 0) for i in (128, 64, 63, 63)]
    versions += [
        ("last", qualifiers[128], b"1", 0),
        ("no integer", qualifiers[70], b"n/a", 0),
    ]
    versions += [
        ("deleted", qualifiers[70], b"1", 0),
        ("deleted", qualifiers[70], None, 1),
    ]
    versions += [
        (None, qualifiers[100], b"2", 0),
        (None, qualifiers[1], b"3", 0),
        ("", "plain", b"4", 0),
    ]
    export_families(make_cell_log(spark, versions), str(tmp_path))

    families_df = read_families(spark, str(tmp_path))
    families_df.explain(mode="formatted")
    assert {row.row_key: (row.family, *row[2:]) for row in families_df.collect()} == {
        "full": ("app", 129, qualifiers, [-i for i in range(129)]),
        "edges": (
            "app",
            129,
            [qualifiers[63], qualifiers[64], qualifiers[128]],
            [7, 7, 7],
        ),
        "last": ("app", 129, [qualifiers[128]], [1]),
        "no integer": ("app", 129, [], []),
        None: ("app", 129, [qualifiers[1], qualifiers[100]], [3, 2]),
        "": ("", 1, ["plain"], [4]),
    }
    assert families_df.count() == 6
    assert set(re.findall(r"Batched: (\w+)", capsys.readouterr().out)) == {"true"}


def test_quarantines_only_current_bad_cells_without_duplicates(spark, tmp_path):
    log = make_cell_log(spark, EDGE_CASE_VERSIONS)
    wide_df = export_wide(log, str(tmp_path)).select(
        "row_key", "lockouts", "other_cells", "bad_cells"
    )
    assert sorted(map(tuple, wide_df.collect()), key=str) == [
        ("", None, 0, 0),
        ("half dated", None, 1, 0),
        ("mended", 5, 0, 0),
        ("spoilt", None, 1, 2),
        (None, None, 0, 1),
    ]
    bad_cells = [
        ("spoilt", "login:lockouts", b"\xff\x00", 3),
        ("spoilt", "app:mail", b"", 1),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), make_cell_log(spark, bad_cells)
    )
    assert_same_rows(
        cells.bad_cells(log, cells.live_integers(log)), make_cell_log(spark, bad_cells)
    )


@pytest.mark.parametrize(
    "row_versions", [1000, 2, 0], ids=["none hot", "one hot", "all hot"]
)
def test_qualifier_summary_is_independent_of_hot_key_threshold(
    spark, monkeypatch, row_versions
):
    monkeypatch.setattr(cells, "ROW_VERSIONS", row_versions)
    summary_df = cells.summarize_qualifiers(make_cell_log(spark, EDGE_CASE_VERSIONS))
    assert sorted(map(tuple, summary_df.collect()), key=str) == [
        ("app:mail", "app", 6, 2, 1, 1, 0.5, -1, -1),
        ("login:lockouts", "login", 6, 3, 0, 2, 0.75, 5, 5),
        (None, None, 1, 1, 0, 1, 0.25, None, None),
    ]


def test_qualifier_summary_shuffles_non_hot_keys_once(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(cells, "materialize", explain_and_materialize)
    cells.summarize_qualifiers(make_cell_log(spark, EDGE_CASE_VERSIONS))
    plan_below_expand = capsys.readouterr().out.split("Expand")[-1]
    assert plan_below_expand.count("Exchange") == 1


def test_qualifier_summary_never_groups_hot_key_into_one_task(spark, monkeypatch):
    grouped_keys = set()
    original_count = cells._counted_by_row

    def count_spy(versions):
        grouped_keys.update(row.row_key for row in versions.collect())
        return original_count(versions)

    monkeypatch.setattr(cells, "_counted_by_row", count_spy)
    versions = [("kiosk", "app:mail", b"%d" % n, n) for n in range(2000)]
    summary_df = cells.summarize_qualifiers(
        make_cell_log(spark, [*versions, ("desk", "app:mail", b"3", 0)])
    )
    assert summary_df.collect() == [("app:mail", "app", 2001, 2, 0, 0, 1.0, 3, 1999)]
    assert grouped_keys == {"desk"}
