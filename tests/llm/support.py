"""Small test corpora and reference implementations. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmap.frames import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for their temporary columns.
CONFLICTING_COLUMNS = "row version part line lines words spans removed count size first identity draw stem"


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns to test name collisions."""
    columns = [field.split()[0] for field in schema.split(", ")]
    df = create_local_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], schema
    ).coalesce(3)
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS.split()}
    )


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert all(
        row[name] == f"own {name}"
        for row in rows
        for name in CONFLICTING_COLUMNS.split()
    )


def to_multiset(rows: Iterable[dict], *columns: str) -> Counter:
    return Counter(tuple(row[column] for column in columns) for row in rows)


def prose(num_words: int, seed: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with null, blank and very long texts, null and extreme IDs, and duplicates."""
    shared_text = prose(70, seed=900)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c \n"),
        (9004, "one"),
        (9005, "Ünï\u00a0CODE İ 日本語のテキスト 😀\u2003x\r\nsecond  line\n"),
        (9006, prose(30_000, seed=901) + "\n" + shared_text),
        (9007, "same " * 3000),
        (9008, "x" * 20_000),
        (9009, shared_text),
        (9009, shared_text),
        (9009, "another text under that id\n" + shared_text),
        (None, shared_text),
        (None, None),
        (-(2**63), "lowest\n" + prose(60, seed=902)),
        (2**63 - 1, "highest\n" + prose(60, seed=902)),
    ]


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
