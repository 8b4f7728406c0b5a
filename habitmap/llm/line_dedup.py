"""Near-duplicate line removal using an exact set-similarity join.

Each line is represented as a set of words, ordered from rare to common. Two sets can only reach the
threshold if their *prefixes* (first few words) overlap, so prefix words are the join keys. Length,
positional and bitmap filters prune nearly all candidate pairs within the join, and the Jaccard
similarity of the rest is verified on the actual words (Xiao et al., 2008; Sandes et al., 2017).

Exact duplicates are found first, by hashing whole lines, and are never tokenised. Large clusters of
near duplicates come next: each line is compared with one earlier leader to avoid an all-pairs join.
Uses Spark SQL functions only.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitmap.llm.rarity import (
    AGGREGATION_CONF,
    has_words,
    may_recur,
    pieces,
    with_ranks,
)
from habitmap.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    select_keyed_texts,
    restore_input_columns,
    nest_input_columns,
)
from habitmap.operators.skew import broadcast_if_small, join_lookup
from habitmap.session import unless_set
from habitmap.storage import Materializer, materialize, scratch_tables

THRESHOLD = 0.8
# Number of sequential batches (waves) in the prefix join. More waves use less disk space.
WAVES = 1

# Defines the line order. `place` packs the text's version (high bits) and the line number.
_LINE_KEY = ["doc_id", "place"]
_LINE_NUMBER_BITS = 32
# Parity bitmaps of a line's words over 64 hash buckets. When there are more words than buckets, a
# second bitmap over a hash-selected half of the words splits each bucket in two.
_BITMAP_COLUMNS = ["bits_of_all", "bits_of_half"]
_BITMAP_BITS = 64
_SUMMARY_COLUMNS = [*_LINE_KEY, "size", *_BITMAP_COLUMNS]
# Two 64-bit hashes of a line's text. Lines that match on both are treated as exact duplicates.
_DIGEST_COLUMNS = ["digest", "second_digest"]
# Anchors are blocking keys for finding a leader: short word runs starting at the end of the prefix.
_ANCHORS, _ANCHOR_WORDS = 2, 3
# Anchor groups smaller than this produce few enough pairs to leave to the prefix join.
_ANCHOR_GROUP_THRESHOLD = 5
# Floating-point tolerance, so that a similarity exactly at the threshold is not rejected.
_EPSILON = 1e-7
# Scratch tables are mostly hashes, which do not benefit from Parquet dictionary encoding.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}


def drop_duplicate_lines(
    docs: DataFrame, threshold: float = THRESHOLD, waves: int = WAVES
) -> DataFrame:
    """Remove the `repeated_lines` from each row's `text` and add their count as `n_removed`.

    Texts are split on line feeds, and retained lines are unchanged. Null and empty texts pass
    through; a text that loses all of its lines becomes empty. Rows with a null id are excluded from
    matching and pass through. Duplicate rows count as one document and get the same result. Empty
    input gives empty output.
    """
    with scratch_tables(docs.sparkSession) as store, unless_set(
        docs.sparkSession, _NO_DICTIONARY_OPTIONS
    ):
        duplicates_by_doc = repeated_lines(docs, threshold, waves, store).groupBy(
            *DOCUMENT_KEY
        )
        removed = materialize(
            duplicates_by_doc.agg(F.collect_set("line_no").alias("removed"))
        )

    rows = nest_input_columns(docs, **document_key(), text=F.col("text"))
    rows = rows.join(broadcast_if_small(removed), DOCUMENT_KEY, "left")
    rows = rows.withColumn(
        "lines", F.when(F.isnotnull("removed"), F.split("text", "\n"))
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    n_removed = F.zeroifnull(F.array_size("removed")).cast("bigint")
    return restore_input_columns(
        rows, text=F.coalesce(deduped_text, "text"), n_removed=n_removed
    )


def repeated_lines(
    docs: DataFrame, threshold: float, waves: int, store: Materializer
) -> DataFrame:
    """Find lines whose word set has a Jaccard similarity >= `threshold` with an earlier line's.

    An earlier line is one in a document with a smaller id, or further up in the same document, even
    if it is itself a duplicate. Words are not normalised. Blank lines never match.
    """
    if not 0 < threshold <= 1 or waves < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and there must be at least one wave"
        )
    texts = select_keyed_texts(docs)
    exact_duplicates = _find_exact_duplicates(_explode_lines(texts), store)
    unique_lines = _explode_lines(texts).join(
        broadcast_if_small(exact_duplicates), _LINE_KEY, "left_anti"
    )
    with unless_set(docs.sparkSession, AGGREGATION_CONF):
        lines = store(_summarize_lines(unique_lines, threshold))

    def verify_candidates(*candidate_dfs: DataFrame) -> DataFrame:
        candidates = reduce(lambda acc, df: acc.union(df), map(store, candidate_dfs))
        return store(_verify_pairs(candidates, texts, store))

    # A matched line needs no further probing, but later lines must still be able to match it.
    leader_matches = verify_candidates(
        _pair_with_leaders(_explode_frequent_anchors(lines, store), threshold, store)
    )
    resolved_keys = broadcast_if_small(leader_matches)
    remaining = lines.join(resolved_keys, _LINE_KEY, "left_anti")
    prefix_matches = verify_candidates(
        *(_self_join_wave(remaining, threshold, wave, waves) for wave in range(waves))
    )
    near_duplicates = leader_matches.union(prefix_matches)
    unmatched = lines.join(broadcast_if_small(near_duplicates), _LINE_KEY, "left_anti")
    resolved_postings = store(
        _build_postings(lines.join(resolved_keys, _LINE_KEY, "left_semi"))
    )
    is_earlier = _line_key_struct("other") < _line_key_struct("own")
    remaining_pairs = _join_postings(
        _build_postings(unmatched),
        broadcast_if_small(resolved_postings),
        is_earlier,
        threshold,
    )
    return (
        exact_duplicates.union(near_duplicates)
        .union(verify_candidates(remaining_pairs))
        .select(*_unpack_line_key())
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    packed_position = F.shiftleft(
        F.col("version").cast("bigint"), _LINE_NUMBER_BITS
    ) + F.col("number")
    return lines.select("doc_id", packed_position.alias("place"), "line")


def _unpack_line_key() -> list[Column]:
    """Unpack the line key into `doc_id`, `version` and `line_no`."""
    version = F.shiftright("place", _LINE_NUMBER_BITS).cast("int")
    line_no = F.col("place").bitwiseAND(2**_LINE_NUMBER_BITS - 1).cast("int")
    return [F.col("doc_id"), version.alias("version"), line_no.alias("line_no")]


def _find_exact_duplicates(lines: DataFrame, store: Materializer) -> DataFrame:
    """Return the keys of non-blank lines that are identical to an earlier line."""
    digests = (F.xxhash64(F.lit(name), "line").alias(name) for name in _DIGEST_COLUMNS)
    lines = store(lines.filter(has_words(F.col("line"))).select(*_LINE_KEY, *digests))
    key = F.struct(*_LINE_KEY)
    groups = lines.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(key).alias("first"), F.count("*").alias("count")
    )
    first_keys = store(groups.filter("count > 1").drop("count"))
    return store(
        join_lookup(lines, first_keys, _DIGEST_COLUMNS)
        .filter(key > F.col("first"))
        .select(_LINE_KEY)
    )


def _min_overlap(size: str, other_size: str, threshold: float) -> Column:
    """Return the minimum overlap for two sets of these sizes to reach the threshold."""
    return (F.col(size) + F.col(other_size)) * (threshold / (1 + threshold)) - _EPSILON


def _prefix_length(overlap: Column) -> Column:
    return (F.col("size") - F.ceil(overlap) + 1).cast("int")


def _parity_bitmap(one_in: int) -> Column:
    """Build a bitmap by XORing the bucket bits of a hash-selected 1/`one_in` of the `ranks`."""
    # Spark interprets higher-order functions, so looking a bit up is cheaper than computing it.
    bit_exprs = (
        f"shiftleft({int(n < _BITMAP_BITS)}L, {n})"
        for n in range(_BITMAP_BITS * one_in)
    )
    bit_lookup = F.expr(f"array({', '.join(bit_exprs)})")

    def toggle_bit(bitmap: Column, rank: Column) -> Column:
        return bitmap.bitwiseXOR(bit_lookup[rank.bitwiseAND(_BITMAP_BITS * one_in - 1)])

    return F.aggregate("ranks", F.lit(0).cast("bigint"), toggle_bit)


def _summarize_lines(lines: DataFrame, threshold: float) -> DataFrame:
    """Compute each line's filter inputs: size, bitmaps, prefix and anchors for leader lookup."""
    prefix_length = _prefix_length(F.col("size") * threshold - _EPSILON)
    anchor_runs = (
        F.slice("ranks", prefix_length + n * _ANCHOR_WORDS, _ANCHOR_WORDS)
        for n in range(_ANCHORS)
    )
    ranked = with_ranks(lines).withColumn("size", F.size("ranks"))
    return ranked.select(
        *_LINE_KEY,
        "size",
        _parity_bitmap(one_in=1).alias("bits_of_all"),
        F.when(F.col("size") > _BITMAP_BITS, _parity_bitmap(one_in=2)).alias(
            "bits_of_half"
        ),
        F.slice("ranks", 1, prefix_length).alias("prefix"),
        F.array(
            *(F.when(F.size(run) > 0, F.xxhash64(run)) for run in anchor_runs)
        ).alias("anchors"),
    )


def _line_key_struct(side: str) -> Column:
    return F.struct(*(f"{side}.{name}" for name in _LINE_KEY))


def _explode_frequent_anchors(lines: DataFrame, store: Materializer) -> DataFrame:
    """Return one row per line and frequent anchor. Blank lines have no anchors."""
    line_anchors = lines.select(*_SUMMARY_COLUMNS, F.explode("anchors").alias("anchor"))
    frequent_anchors = (
        line_anchors.groupBy("anchor")
        .count()
        .filter(F.col("count") >= _ANCHOR_GROUP_THRESHOLD)
        .select("anchor")
    )
    return store(
        join_lookup(line_anchors, store(frequent_anchors), ["anchor"], "left_semi")
    )


def _is_candidate_pair(min_overlap: Column) -> Column:
    """Build the bitmap and length filters. Each differing parity bit implies a differing word.

    The first condition rejects nearly every pair, so the join rarely evaluates the others.
    """
    size = F.col("own.size")
    other_size = F.col("other.size")
    full_xor, half_xor = (
        F.col(f"own.{name}").bitwiseXOR(F.col(f"other.{name}"))
        for name in _BITMAP_COLUMNS
    )
    split_distance = F.zeroifnull(
        F.bit_count(half_xor) + F.bit_count(full_xor.bitwiseXOR(half_xor))
    )
    max_distance = size + other_size - 2 * min_overlap
    passes_bitmap_filter = (F.bit_count(full_xor) <= max_distance) & (
        split_distance <= max_distance
    )
    return passes_bitmap_filter & (F.least(size, other_size) >= min_overlap)


def _select_distinct_pairs(joined: DataFrame, min_overlap: Column) -> DataFrame:
    keys = _line_key_struct("own"), _line_key_struct("other")
    later = F.greatest(*keys).alias("later")
    earlier = F.least(*keys).alias("earlier")
    return joined.select(later, earlier, min_overlap.alias("needed")).distinct()


def _pair_with_leaders(
    line_anchors: DataFrame, threshold: float, store: Materializer
) -> DataFrame:
    """Return candidate pairs of each line and the leader (earliest line) of each of its anchors."""
    lines = line_anchors.select(F.struct(*_SUMMARY_COLUMNS).alias("own"), "anchor")
    leaders = store(lines.groupBy("anchor").agg(F.min("own").alias("other")))
    min_overlap = _min_overlap("own.size", "other.size", threshold)
    joined = join_lookup(lines, leaders, ["anchor"])
    return _select_distinct_pairs(
        joined.filter(
            _is_candidate_pair(min_overlap)
            & (_line_key_struct("other") < _line_key_struct("own"))
        ),
        min_overlap,
    )


def _build_postings(lines: DataFrame) -> DataFrame:
    postings = lines.select(
        *_SUMMARY_COLUMNS, F.posexplode("prefix").alias("position", "word")
    )
    return postings.filter(may_recur(F.col("word")))


def _join_postings(
    own: DataFrame, other: DataFrame, pair_filter: Column, threshold: float
) -> DataFrame:
    """Join postings on word, keeping pairs that pass `pair_filter` and all similarity filters."""
    min_overlap = _min_overlap("own.size", "other.size", threshold)
    positional_filter = (
        F.expr("least(own.size - own.position, other.size - other.position)")
        >= min_overlap
    )
    join_condition = (
        F.expr("own.word = other.word")
        & _is_candidate_pair(min_overlap)
        & positional_filter
        & pair_filter
    )
    return _select_distinct_pairs(
        own.alias("own").join(other.alias("other"), join_condition), min_overlap
    )


def _self_join_wave(
    lines: DataFrame, threshold: float, wave: int, waves: int
) -> DataFrame:
    """Build one wave of the self-join. Larger lines probe smaller ones, whose prefix can be shorter.

    The short prefixes and the remaining postings are joined separately, so that Spark shuffles the
    short prefixes once and reuses the exchange for all three join sides that read them.
    """
    postings = _build_postings(lines).filter(F.col("word") % waves == wave)
    in_short_prefix = F.col("position") < _prefix_length(
        _min_overlap("size", "size", threshold)
    )
    short_prefix = postings.filter(in_short_prefix)
    remaining = postings.filter(~in_short_prefix)
    tie_breaker = F.when(
        F.expr("other.size = own.size"),
        _line_key_struct("other") < _line_key_struct("own"),
    )
    is_smaller = tie_breaker.otherwise(F.expr("other.size < own.size"))
    short_pairs, remaining_pairs = (
        _join_postings(own, short_prefix, is_smaller, threshold)
        for own in (short_prefix, remaining)
    )
    return short_pairs.union(remaining_pairs)


def _verify_pairs(pairs: DataFrame, texts: DataFrame, store: Materializer) -> DataFrame:
    """Return the later line's key for each pair whose actual word overlap meets the minimum."""
    candidate_keys = store(
        pairs.select(F.inline(F.array("later", "earlier"))).distinct()
    )
    candidate_keys = broadcast_if_small(candidate_keys)
    lines = _explode_lines(texts.join(candidate_keys, "doc_id", "left_semi"))
    lines = lines.join(candidate_keys, _LINE_KEY, "left_semi").distinct()
    lines = store(lines.select(F.struct(*_LINE_KEY).alias("key"), "line"))

    pair_texts = pairs.distinct().join(lines.toDF("later", "line"), "later")
    pair_texts = pair_texts.join(lines.toDF("earlier", "earlier_line"), "earlier")
    shared_words = F.array_intersect(
        pieces(F.col("line")), pieces(F.col("earlier_line"))
    )
    is_match = F.size(F.array_remove(shared_words, "")) >= F.col("needed")
    return pair_texts.filter(is_match).select("later.*").distinct()
