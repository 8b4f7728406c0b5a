"""Queries that run each operator with production settings on its full input table in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmap.llm.embedding_dedup import group_similar_embeddings
from habitmap.llm.html_extraction import extract_main_text
from habitmap.llm.line_dedup import drop_duplicate_lines
from habitmap.llm.mixing import MixtureConfig, sample_mixture
from habitmap.llm.packing import pack_documents
from habitmap.llm.rows import text_or_empty, words
from habitmap.llm.simhash import group_near_duplicates
from habitmap.llm.substring_dedup import drop_duplicate_passages
from habitmap.llm.tokens import resolve_tokenizer_path
from habitmap.llm.toxicity import train_toxicity
from habitmap.llm.url_filter import apply_url_rules
from habitmap.sources.tables import read_with_inferred_schema

# URL filter rules as (verdict, host, path) tuples.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# The training mixture. Unmapped sources default to the "web" domain.
_DOMAIN_SOURCES = {
    "news": range(8, 13),
    "books": range(13, 17),
    "science": range(17, 20),
}
MIXTURE_CONFIG = MixtureConfig(
    domain_of_source={
        f"src{source_id}": domain
        for domain, source_ids in _DOMAIN_SOURCES.items()
        for source_id in source_ids
    },
    other_domain="web",
    domain_weights={"web": 40, "news": 20, "books": 20, "science": 20},
    lang_weights={"en": 52, "de": 16, "es": 16, "fr": 16},
    max_epochs=2,
)

VOCABULARY = "word_bpe_49k.json"
END_ID = 1


def is_held_out() -> Column:
    """Return a predicate for the third of documents whose labels are held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_with_inferred_schema(spark, folder, "labels").filter(~is_held_out())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, excluding its site's template."""
    texts = extract_main_text(read_with_inferred_schema(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_with_inferred_schema(spark, folder, "documents")
    scored = train_toxicity(docs, load_training_labels(spark, folder)).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules_df = spark.range(1).select(F.inline(rules)).toDF("verdict", "host", "path")
    verdicts = apply_url_rules(
        read_with_inferred_schema(spark, folder, "pages").select("page_id", "url"),
        rules_df,
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether to keep it."""
    return group_similar_embeddings(
        read_with_inferred_schema(spark, folder, "embeddings")
    )


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near duplicates of earlier lines from each document and count the removed lines."""
    return drop_duplicate_lines(
        read_with_inferred_schema(spark, folder, "documents").select("doc_id", "text")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    groups = group_near_duplicates(
        read_with_inferred_schema(spark, folder, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    docs = read_with_inferred_schema(spark, folder, "documents")
    pieces = pack_documents(
        docs, resolve_tokenizer_path(VOCABULARY), END_ID, by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a corpus-sized mixture, with one row per sampled document and epoch."""
    return sample_mixture(
        read_with_inferred_schema(spark, folder, "documents"), MIXTURE_CONFIG
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that duplicate earlier passages and hash the remaining words."""
    docs = drop_duplicate_passages(
        read_with_inferred_schema(spark, folder, "documents")
    )
    n_removed = F.expr(
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    with_counts = docs.withColumns(
        {"n_removed": n_removed, "kept": words(text_or_empty())}
    )
    return with_counts.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )
