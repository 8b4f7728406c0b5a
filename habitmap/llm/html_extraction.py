"""Main text extraction by per-host template inference (Arasu and Garcia-Molina, 2003).

A token's *occurrence vector* holds its count on each page of its host. Tokens from the same part
of a template share this vector and form an equivalence class. The vector is never materialized: it
is represented by a sum of hashes, which supports partial aggregation, tolerates any host skew and
requires no HTML shuffle. A page contains all of a class's tokens or none, and its set of classes is
its *layout*. A second pass joins each page to only those classes and strips them, so a template is
never larger than its page, regardless of how many layouts the host has.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitmap.frames import ddl_to_arrow_schema
from habitmap.llm.arrays import split_batches_by_size
from habitmap.llm.markup import Page, parse
from habitmap.llm.templates import Template, extract_slots
from habitmap.llm.url_filter import extract_host
from habitmap.operators.skew import join_lookup
from habitmap.storage import Materializer, materialize, scratch_tables

# Minimum support: a template token must appear on at least this many of its host's pages.
MIN_PAGES = 3

_TOKEN_SCHEMA = (
    "host string, page bigint, role bigint, occurrences int, position int,"
    " tag string, parent bigint, prose bigint, links bigint"
)
_HTML_BATCH_BYTES = 2**21


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Extract the article from each page's full `html`, returning `page_id`, `url` and `text`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Menus, headers, footers, sidebars, notices, ads, forms,
    scripts and reader comments are removed.

    Null or empty HTML produces empty text. If a page has no host, or its layout has too few pages
    to infer a template, extraction falls back to the page's own structure, with ties going to the
    first region. Duplicate rows and rows with null ids are preserved. Other columns are ignored,
    and empty input produces an empty result.
    """
    keyed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        extract_host(F.col("url")).alias("host"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("page", F.xxhash64("host", "page_id", "html"))
    layouts, templates = infer_layout_templates(keyed_pages, min_pages)
    with_layouts = join_lookup(keyed_pages, layouts, ["page"], "left")
    with_templates = join_lookup(with_layouts, templates, ["layout"], "left")
    return with_templates.mapInArrow(
        _extract_partition, "page_id bigint, url string, text string"
    )


def infer_layout_templates(
    pages: DataFrame, min_pages: int
) -> tuple[DataFrame, DataFrame]:
    """Return lookup tables from `page` to `layout` and from `layout` to equivalence `classes`.

    Pages without a layout are omitted.
    """
    schema = ddl_to_arrow_schema(_TOKEN_SCHEMA)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "html", _HTML_BATCH_BYTES):
            page_rows = zip(*batch.to_pydict().values())
            token_rows = [
                (*key, *token)
                for *key, html in page_rows
                for token in _summarize_tokens(parse(html))
            ]
            yield pa.record_batch(
                [list(column) for column in zip(*token_rows)], schema=schema
            )

    pages_with_host = pages.filter("host != ''").select("host", "page", "html")
    with scratch_tables(pages.sparkSession) as store:
        tokens = store(pages_with_host.mapInArrow(tokenize_partition, _TOKEN_SCHEMA))
        classes = store(_build_equivalence_classes(tokens, min_pages, store))

        tags = tokens.filter("tag IS NOT NULL").select(
            "host", "page", F.col("role").alias("lead")
        )
        matched_tags = join_lookup(
            tags, classes.select("host", "lead"), ["host", "lead"]
        )
        page_classes = matched_tags.groupBy("host", "page").agg(
            F.sort_array(F.collect_set("lead")).alias("leads")
        )
        layouts = store(page_classes.withColumn("layout", F.xxhash64("host", "leads")))

        layout_classes = (
            layouts.drop("page")
            .distinct()
            .withColumn("lead", F.explode("leads"))
            .drop("leads")
        )
        classes_by_layout = join_lookup(
            layout_classes, classes, ["host", "lead"]
        ).groupBy("layout")
        ranked_classes = F.sort_array(
            F.collect_list(F.struct("support", "tags", "tokens")), asc=False
        )
        return (
            materialize(layouts.select("page", "layout")),
            materialize(
                classes_by_layout.agg(ranked_classes["tokens"].alias("classes"))
            ),
        )


def _build_equivalence_classes(
    tokens: DataFrame, min_pages: int, store: Materializer
) -> DataFrame:
    """Group each host's tokens into equivalence classes, keyed by `lead`, the smallest tag role."""
    token_stats = tokens.groupBy("host", "role", "tag", "parent").agg(
        F.count("*").alias("support"),
        F.sum(F.hash("page", "occurrences")).alias("vector"),
        (F.max("occurrences") > 1).alias("repeats"),
        F.sum("prose").alias("prose"),
        *(F.avg(name).alias(name) for name in ("position", "links")),
    )
    frequent_tokens = store(token_stats.filter(F.col("support") >= min_pages))
    class_key = ["host", "support", "vector"]
    # A class without any tags is duplicated content rather than part of the template.
    members = store(
        frequent_tokens.join(
            frequent_tokens.filter("tag IS NOT NULL").select(class_key),
            class_key,
            "left_semi",
        )
    )

    # A shared slot's static text can vary by layout, so subtract the static text of all layouts.
    text_tokens = members.filter("tag IS NULL AND parent IS NOT NULL")
    static_lengths = text_tokens.groupBy("host", F.col("parent").alias("role")).agg(
        F.sum("prose").alias("fixed")
    )
    avg_content_length = (F.col("prose") - F.zeroifnull("fixed")) / F.col("support")
    members = members.join(static_lengths, ["host", "role"], "left").withColumn(
        "prose", avg_content_length
    )

    token = F.struct("position", "role", "tag", "parent", "repeats", "prose", "links")
    return members.groupBy(class_key).agg(
        F.sort_array(F.collect_list(token)).alias("tokens"),
        F.count("tag").alias("tags"),
        F.min(F.when(F.isnotnull("tag"), F.col("role"))).alias("lead"),
    )


def _summarize_tokens(page: Page) -> Iterator[tuple]:
    """Yield each distinct token with its occurrence count, first position and metadata."""
    metadata = {
        role: (slot.tag, slot.parent, slot.prose, slot.links)
        for role, slot in extract_slots(page).items()
    }
    for block in page.blocks:
        content_length = (
            0 if block.element.is_furniture else len(block.text) - block.link_chars
        )
        metadata[block.role] = None, block.element.role, content_length, 0
    first_positions = {
        token: position for position, token in reversed(list(enumerate(page.tokens)))
    }
    for role, count in Counter(page.tokens).items():
        yield role, count, first_positions[role], *metadata.get(
            role, (None, None, 0, 0)
        )


def _extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "html", 4 * _HTML_BATCH_BYTES):
        template_cache = {}
        texts = []
        layouts = batch["layout"].to_pylist()
        for layout, classes, html in zip(layouts, batch["classes"], batch["html"]):
            if layout not in template_cache:
                template_cache[layout] = Template(classes.as_py() or [])
            texts.append(template_cache[layout].main_text(parse(html.as_py())))
        yield batch.select(["page_id", "url"]).append_column("text", pa.array(texts))
