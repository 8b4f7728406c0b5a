"""Shared operator conventions for document keys and pass-through columns.

A document consists of a `doc_id` and a `text`; rows that match on both are the same document. Rows
with the same id but different text are distinguished by `version`, a hash of the text.
Operator output columns overwrite input columns of the same name; the rest pass through unchanged.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = ["doc_id", "version"]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, matching `bytes.split` in Python workers."""
    return F.array_remove(F.split(text, r"\s"), "")


def document_key() -> dict[str, Column]:
    return {
        "doc_id": F.col("doc_id").cast("bigint"),
        "version": F.hash(text_or_empty()),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `version` and `text` (empty if null) from rows with a non-null id."""
    key_columns = [column.alias(name) for name, column in document_key().items()]
    return docs.filter(F.col("doc_id").isNotNull()).select(
        *key_columns, text_or_empty().alias("text")
    )


def estimate_partition_count(docs: DataFrame, partition_bytes: int) -> int:
    """Estimate how many partitions of `partition_bytes` the texts need, with per-row overhead."""
    total_bytes = docs.agg(
        F.sum(F.octet_length(text_or_empty()).cast("bigint") + 64)
    ).first()[0]
    return math.ceil((total_bytes or 1) / partition_bytes)


def nest_input_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def restore_input_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Unnest the `row` struct. `columns` replace fields of the same name or are appended."""
    names = rows.schema["row"].dataType.names
    restored = [
        columns.pop(name.lower(), F.col("row")[name]).alias(name) for name in names
    ]
    return rows.select(
        *restored, *(column.alias(name) for name, column in columns.items())
    )
