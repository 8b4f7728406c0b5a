"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages
except the last preserve their input columns. See each stage's operator for how it handles null or
empty text, null ids, duplicate rows and empty tables.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmap.llm.line_dedup import drop_duplicate_lines
from habitmap.llm.mixing import sample_mixture
from habitmap.llm.packing import pack_documents
from habitmap.llm.queries import (
    END_ID,
    MIXTURE_CONFIG,
    VOCABULARY,
    load_training_labels,
)
from habitmap.llm.rows import restore_input_columns, nest_input_columns
from habitmap.llm.simhash import drop_near_duplicates
from habitmap.llm.tokens import resolve_tokenizer_path
from habitmap.llm.toxicity import train_toxicity
from habitmap.sources.tables import read_with_inferred_schema
from habitmap.storage import materialize, scratch_tables

# Sample most of the corpus in a single epoch. No document repeats, so ids stay unique for packing.
SINGLE_PASS = replace(MIXTURE_CONFIG, corpus_share=0.75, max_epochs=1)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labels in `sf_dir` and drop toxic documents. Without labels, drop nothing."""
    return train_toxicity(docs, load_training_labels(spark, sf_dir)).drop_toxic(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and recompute `n_chars`. Documents that become empty are kept."""
    deduped_df = drop_duplicate_lines(_select_columns(docs, "doc_id", "text"))
    return restore_input_columns(
        deduped_df, text=F.col("text"), n_chars=F.length("text").cast("bigint")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each SimHash group. Null and empty texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the target mixture without replacement, excluding documents with no words."""
    return restore_input_columns(
        sample_mixture(
            _select_columns(docs, "doc_id", "text", "lang", "source"), SINGLE_PASS
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in the packed sequences."""
    chunks_df = pack_documents(
        docs, resolve_tokenizer_path(VOCABULARY), END_ID, by_word=True
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents` in `sf_dir`, storing intermediate results as Parquet."""
    *cleaning_stages, (_, mixing_stage), (_, packing_stage) = STAGES
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    with scratch_tables(spark) as write_scratch:
        for _, stage in cleaning_stages:
            docs = write_scratch(stage(spark, docs, sf_dir))
        docs = materialize(mixing_stage(spark, docs, sf_dir))
    return packing_stage(spark, docs, sf_dir)


def _select_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Select `names` and nest the input columns so that an operator cannot overwrite them."""
    return nest_input_columns(docs, **{name: F.col(name) for name in names})
