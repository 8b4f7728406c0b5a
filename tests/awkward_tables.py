"""Small versions of all tables, with as much skew and dirty data as their key constraints allow.

All values, including the malformed lines and cells, are synthetic. One account owns a third of
the rows, a third of the day vectors are duplicates, and each table is a directory of part files.
"""

import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from habitmap.schemas import COUNT_MEASURES, MEASURES

HOT_ACCOUNT = 1
START = datetime(2025, 1, 1, tzinfo=UTC)
UTC_TIMESTAMP = pa.timestamp("us", "UTC")

EDGE_CASE_COUNTS = [None, -1, 4294967295, 2**53 + 1]
EDGE_CASE_DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    -0.4,
    2.5,
    -2.5,
    2.0**63,
    -(2.0**63),
    1e30,
]
EDGE_CASE_CELLS = [
    *(
        None,
        None,
        b" 5 ",
        b"+5",
        b"005",
        b"-7",
        b"5.0",
        b"",
        b"n/a",
        b"5\n",
        b"\t5",
        b"1e3",
    ),
    *(b"9223372036854775808", b"\x00\x00\x00\x80", "５".encode()),
]
RARE_QUALIFIERS = [
    "login:badge.swipes",
    "login:Lockouts",
    "login:`'\\${x}",
    "bare",
    ":",
    "App:x",
]
EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        "NaN",
        " 7 ",
        "+7",
        "1e2",
        "-.5",
        "7.",
        "nan",
        "Infinity",
        "1e999",
        "7d",
        "0x1p3",
    ),
    *("\t7", "７", '"7"', "n/a", "9223372036854775808"),
]
EDGE_CASE_DATES = [
    "2025-02-30",
    "31-04-2025",
    "2025-1-5",
    "",
    "NaN",
    "29-02-2024",
    " 2024-02-29 ",
]
EDGE_CASE_VECTORS = [
    *(None, [], [1.0] * 11, [1.0] * 13),
    *([invalid, *[1.0] * 11] for invalid in (None, math.nan, math.inf, -math.inf)),
]
SHIFTS = np.array([np.roll([100.0] * 4 + [0.0] * 8, 3 * shift) for shift in range(4)])


def write_edge_case_tables(data_dir: Path) -> str:
    for name, table in _make_tables().items():
        shuffled = table.take(np.random.default_rng(0).permutation(len(table)))
        (data_dir / f"{name}.parquet").mkdir()
        rows_per_file = -(-len(table) // 3)
        for part in range(3):
            pq.write_table(
                shuffled.slice(part * rows_per_file, rows_per_file),
                data_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write every table with no rows, except `given_centers`, which keeps its data."""
    for name, table in _make_tables().items():
        pq.write_table(
            table if name == "given_centers" else table[:0],
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


class _TestDataGenerator:
    def __init__(self) -> None:
        self.random = np.random.default_rng(7)

    def pick(self, options):
        return options[self.random.integers(len(options))]

    def spoil(self, value, replacements, probability):
        return self.pick(replacements) if self.random.random() < probability else value

    def account(self):
        return self.spoil(self.pick([None, *range(2, 14)]), [HOT_ACCOUNT], 1 / 3)

    def day(self, start_date, day_offsets):
        return self.spoil(
            start_date + timedelta(days=self.pick(day_offsets)), [None], 0.03
        )

    def instant(self):
        return START + timedelta(days=120, hours=self.pick(range(0, 30 * 24, 11)))

    def measures(self):
        level = self.pick([5, 20, 45])
        counts = self.random.poisson(
            [level, 50 - level, 20, level / 5, 3, 6, 0.05]
        ).tolist()
        return dict(
            zip(MEASURES, [*counts, *self.random.gamma(9, [level / 4, 2, 3]).tolist()])
        )

    def record(self, record_id, start_date):
        dirty_measures = {
            name: self.spoil(
                value,
                EDGE_CASE_COUNTS if name in COUNT_MEASURES else EDGE_CASE_DOUBLES,
                0.02,
            )
            for name, value in self.measures().items()
        }
        return {
            "record_id": record_id,
            "account_id": self.account(),
            "workstation": self.pick([None, "", "desk-é", "kiosk"]),
            "login_date": self.day(start_date, [*range(20), *range(60, 70)]),
        } | dirty_measures

    def vector(self, vector_id, start_date, noise_std):
        features = np.round(
            self.pick(SHIFTS) + self.random.normal(0, noise_std, 12), 2
        ).tolist()
        features = self.spoil(
            self.spoil(features, [[0.0] * 12], 1 / 3), [[400.0] * 12], 0.005
        )
        return {
            "vector_id": vector_id,
            "account_id": self.account(),
            "login_date": self.day(start_date, range(40)),
            "features": self.spoil(features, EDGE_CASE_VECTORS, 0.05),
        }

    def activity(self):
        rows = [self.record(i - 5, date(2025, 1, 1)) for i in range(700)]
        template = self.record(0, date(2025, 1, 1)) | self.measures()
        rows += [
            template | {"record_id": 2**40 + i, "account_id": 20} for i in range(12)
        ]
        rows.append(
            template | {"record_id": 2**62, "account_id": 21, "idle_minutes": math.inf}
        )
        return pa.Table.from_pylist(rows)

    def arrivals(self):
        rows = [
            {"delivery_id": i}
            | self.record(self.pick(range(650, 900)), date(2025, 5, 1))
            | {
                "sent_at": self.spoil(
                    self.instant(), [START + timedelta(days=140)], 0.3
                )
            }
            for i in range(400)
        ]
        return pa.Table.from_pylist(rows + rows[:40] + rows[:1] * 100)

    def feed(self):
        rows = [
            self.vector(i, date(2025, 1, 25), self.pick([8, 8, 30]))
            | {"sent_at": self.instant()}
            for i in range(900)
        ]
        duplicate_fields = {"features": [150.0] * 12, "login_date": date(2025, 2, 1)}
        rows += [rows[i] | duplicate_fields | {"vector_id": -i} for i in range(1, 14)]
        return pa.Table.from_pylist(rows + rows[-200:])

    def centers(self):
        outlier_center = [400.0] * 12
        center_sets = {
            "main": [
                *SHIFTS.tolist(),
                SHIFTS[0].tolist(),
                [1.0] * 12,
                outlier_center,
                [-900.0] * 12,
                [1.0],
            ]
        }
        for k in range(2, 10):
            noise = self.random.normal(0, 20, (k, 12))
            center_sets[f"k{k}"] = (np.resize(SHIFTS, (k, 12)) + noise).tolist()
        center_sets |= {
            "lonely": [[0.0] * 12, [-900.0] * 12],
            "broken": [[math.nan] * 12],
        }
        rows = [
            {"center_set": name, "center": center}
            for name in center_sets
            for center in center_sets[name]
        ]
        return pa.Table.from_pylist(
            [{"center_id": 99 - i} | row for i, row in enumerate(rows)]
        )

    def cells(self):
        rows = []
        for i in range(450):
            key = f"{self.pick(range(9))}|{date(2025, 1, 1) + timedelta(days=self.pick(range(50)))}"
            key = self.spoil(self.spoil(key, ["", "é|x"], 0.02), ["1|current"], 1 / 3)
            values = {
                f"login:{name}": round(value) for name, value in self.measures().items()
            }
            values[self.pick(RARE_QUALIFIERS)] = self.pick(range(9))
            values |= {
                f"app:{self.pick('abcdefghijklmnABé. ')}": self.pick(range(30))
                for _ in "abc"
            }
            for qualifier, value in values.items():
                cell = self.spoil(str(value).encode(), EDGE_CASE_CELLS, 0.05)
                rows.append((key, qualifier, cell, START + timedelta(minutes=i)))
        rows = [row for row in rows if self.random.random() > 0.03]
        rows += [
            ("gone", "login:lockouts", b"1", START),
            ("gone", "login:note", b"x", START),
        ]
        rows += [
            ("gone", name, None, self.instant())
            for name in ("login:lockouts", "login:note")
        ]
        rows += [
            ("noted", "login:note", b"words", START),
            ("bad", "login:lockouts", b"?", START),
        ]
        return _make_cell_table(rows + rows[:300])

    def export_lines(self):
        default_header = ["Date", "account_id", *MEASURES]
        headers = {
            "usual.csv": default_header,
            "_é +%20=/x.csv": default_header[::-1],
            "extra.csv": [*default_header, "note", "lockouts", "note", ""],
            "no_account.csv": [name for name in default_header if name != "account_id"],
            "no_date.csv": ["date", *default_header[1:]],
            "no_idle.csv": [name for name in default_header if name != "idle_minutes"],
        }
        files = {
            "only_header.csv": [",".join(default_header)],
            "blank.csv": ["", "", "x"],
        }
        files["types.csv"] = [
            "a,b,c,d,e,f",
            "1,2147483648,NaN,2025-01-31,,1",
            "-2,1,1,,,2025-01-31",
        ]
        for name, header in headers.items():
            lines = [" , ".join(header)]
            for _ in range(300 if name == "usual.csv" else 60):
                day = date(2025, 1, 25) + timedelta(days=self.pick(range(15)))
                values = self.measures() | {"account_id": self.pick(range(9))}
                values = {
                    key: self.spoil(value, EDGE_CASE_FIELDS, 0.02)
                    for key, value in values.items()
                }
                values["Date"] = self.spoil(
                    self.pick([day, f"{day:%d-%m-%Y}"]), EDGE_CASE_DATES, 0.08
                )
                line = ",".join(str(values.get(column, "x")) for column in header)
                lines.append(
                    self.spoil(
                        line, ["", lines[0], lines[-1], line + ",", line[:20]], 0.1
                    )
                )
            files[name] = lines
        return pa.Table.from_pylist(
            [
                {"file_name": name, "line_no": 7 + 3000 * i, "line": line}
                for name, lines in files.items()
                for i, line in enumerate(lines)
            ]
        )

    def events(self):
        event_types = ["click", "error", "purchase", "signup", "view"]
        rows = [
            {
                "event_id": i // 2,
                "ts": self.spoil(self.instant().replace(tzinfo=None), [None], 0.02),
                "user_id": self.account(),
                "event_type": self.spoil(
                    self.pick(event_types), [None, "Click", "view "], 0.05
                ),
                "value": self.spoil(
                    self.random.gamma(2, 20), [None, math.nan, math.inf], 0.05
                ),
            }
            for i in range(3000)
        ]
        return pa.Table.from_pylist(rows + rows[:50])

    def embeddings(self):
        labels = [self.pick([0, 0, 0, 1, 2, -3, None]) for _ in range(150)] + [9]
        vectors = [
            (self.random.normal(size=64) + (label or 0) / 4).tolist()
            for label in labels
        ]
        vectors[:30] = [vectors[0]] * 26 + [None, [], [math.nan] * 64, [None] * 64]
        return pa.table(
            {
                "vec_id": range(len(labels)),
                "embedding": pa.array(vectors, pa.list_(pa.float32())),
                "label": pa.array(labels, pa.int32()),
            }
        )


def _make_cell_table(rows) -> pa.Table:
    keys, qualifiers, values, timestamps = zip(*rows)
    return pa.table(
        {
            "row_key": [key.encode() for key in keys],
            "qualifier": [qualifier.encode() for qualifier in qualifiers],
            "cell_value": values,
            "written_at": pa.array(timestamps, UTC_TIMESTAMP),
        }
    )


def _make_published_cells() -> pa.Table:
    def format_center(center):
        return f" [ {'  '.join(f'{x:e}' for x in center[:6])}\n {' '.join(map(str, center[6:]))}] "

    valid_cells = {
        "CLUSTER_ID": " +3",
        "MAX_DIST": "9e1",
        "MIN_DIST": "0",
        "MEAN_DIST": " 2.5 ",
    }
    valid_cells |= {
        "CLUSTER_DENSITY": "12",
        "THRESHOLD": "40.5",
        "CLUSTER_CENTER": format_center(SHIFTS[0]),
    }
    updates_by_key = {
        "2": {},
        "10": {"THRESHOLD": "35"},
        "0": {
            "CLUSTER_CENTER": format_center(SHIFTS[1]),
            "CLUSTER_ID": "3.0",
            "MIN_DIST": "nan",
        },
        "1": {"CLUSTER_CENTER": format_center(SHIFTS[2]), "THRESHOLD": None},
        "11": {"CLUSTER_CENTER": "[1.0 ... 3.0]"},
        "12": {"CLUSTER_CENTER": "[]", "THRESHOLD": "1e999"},
        "13": {"CLUSTER_CENTER": "[1, 2]"},
        "14": {"CLUSTER_CENTER": "[-7]"},
        "15": {"CLUSTER_CENTER": "1 2"},
        "16": dict.fromkeys(valid_cells),
    }
    rows = [
        (
            key,
            f"cluster_info:{name}",
            value and value.encode(),
            START + timedelta(days=days),
        )
        for key, updates in updates_by_key.items()
        for days, cells in ((0, valid_cells), (40_000, updates))
        for name, value in cells.items()
    ]
    return _make_cell_table([*rows, *rows[:9], ("17", "other:cell", b"\xff", START)])


def _make_tables() -> dict[str, pa.Table]:
    generator = _TestDataGenerator()
    departments = [
        "ops",
        "ops",
        "Ops",
        "ops ",
        None,
        "unknown",
        "qualité",
        "legal",
        "legal",
        "idle",
    ]
    account_ids = [*range(1, 10), 99]
    day_vectors = [generator.vector(i, date(2025, 1, 1), 8) for i in range(900)]
    return {
        "accounts": pa.table(
            {
                "account_id": account_ids,
                "account_name": [f"user{account_id}" for account_id in account_ids],
                "department": departments,
            }
        ),
        "cluster_cells": _make_published_cells(),
        "day_vectors": pa.Table.from_pylist(day_vectors),
        "embeddings": generator.embeddings(),
        "events": generator.events(),
        "given_centers": generator.centers(),
        "login_activity": generator.activity(),
        "login_arrivals": generator.arrivals(),
        "login_cells": generator.cells(),
        "login_csv_lines": generator.export_lines(),
        "vector_feed": generator.feed(),
    }
