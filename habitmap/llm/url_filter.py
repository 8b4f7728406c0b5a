"""URL allowlists and blocklists with a blocked Bloom prefilter, using only Spark SQL functions.

Each URL is normalized to a host and path, then expanded into the few lookup keys that a rule could
match. The Bloom filter discards most keys without a shuffle. The rest go through an exact hash
join with the rules, which removes the filter's false positives.
"""

import math
import string
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitmap.llm.rows import restore_input_columns, nest_input_columns
from habitmap.operators.skew import join_lookup
from habitmap.storage import materialize, scratch_tables

VERDICTS = ("allow", "block")
# Each key sets one bit in each 64-bit word of a single block.
BLOCK_WORDS = 8
# The filter is broadcast, so its bit array is capped at 32 MB. An oversized rule list only
# lets more false positives through to the exact join.
MAX_BLOCKS = 2**19

_RULE_KEY = ["rule_host", "rule_path"]
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first `://` to `/`, `?` or `#`; empty if absent."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Return the path up to `?` or `#`; empty if the URL is null or has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    unlisted: str = "allow",
    bits_per_rule: float = 16,
) -> DataFrame:
    """Add the `host`, `path`, matching `rule` and `verdict` for each page's `url`.

    `rules` has the columns `verdict` (allow or block), `host` and `path`. A rule matches its host
    and all subdomains when its path is a prefix of the URL's path. The longest match wins; ties
    go to the longer host, then to block. If no rule matches, as for a null or malformed URL,
    `rule` is null and the verdict defaults to `unlisted`.

    A null rule path is treated as empty, and rules without a host or a known verdict are ignored.
    Rules are deduplicated; duplicate pages are preserved. Either table may be empty.
    """
    if unlisted not in VERDICTS:
        raise ValueError(f"unlisted must be one of {VERDICTS}, not {unlisted!r}")
    with scratch_tables(pages.sparkSession) as store:
        normalized_rules = store(_normalize_rules(rules))
        num_rules, host_depths, path_lengths = normalized_rules.agg(
            F.count("*"),
            F.collect_set(F.size(F.split("rule_host", r"\."))),
            F.collect_set(F.length("rule_path")),
        ).first()
        blocks = min(
            max(math.ceil(num_rules * bits_per_rule / (64 * BLOCK_WORDS)), 1),
            MAX_BLOCKS,
        )

        # Truncate paths to the longest rule path and deduplicate, so equivalent URLs share a lookup.
        urls = nest_input_columns(
            pages, host=extract_host(F.col("url")), path=extract_path(F.col("url"))
        )
        urls = urls.withColumn(
            "stem", F.left("path", F.lit(max(path_lengths, default=0)))
        )
        lookup_keys = _generate_lookup_keys(
            urls.select("host", "stem").distinct(), host_depths, path_lengths
        )
        candidates = probe_bloom_filter(
            lookup_keys, build_bloom_filter(normalized_rules, blocks), blocks
        )
        matches = join_lookup(
            candidates, normalized_rules.hint("shuffle_hash"), _RULE_KEY
        )
        longest_matches = materialize(_select_longest_match(matches))

    return restore_input_columns(
        join_lookup(urls, longest_matches, ["host", "stem"], "left"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule"),
        verdict=F.coalesce("verdict", F.lit(unlisted)),
    )


def build_bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """Build a blocked Bloom filter with one row per non-empty block."""
    words = [F.bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items()]
    return keys.groupBy(_bloom_block_index(blocks).alias("block")).agg(*words)


def probe_bloom_filter(keys: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """Return the keys that pass the filter: all true matches plus a few false positives."""
    all_bits_set = reduce(
        and_,
        (
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in _bloom_bit_masks().items()
        ),
    )
    in_block = _bloom_block_index(blocks) == F.col("block")
    return keys.join(F.broadcast(bloom), in_block & all_bits_set, "left_semi")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(F.col("verdict").isin(*VERDICTS) & (F.col("host") != ""))
    key_columns = _ascii_lower(F.col("host")).alias("rule_host"), F.nvl(
        "path", F.lit("")
    ).alias("rule_path")
    return valid_rules.groupBy(*key_columns).agg(F.max("verdict").alias("verdict"))


def _generate_lookup_keys(
    urls: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode URLs into host suffixes and path prefixes, limited to sizes used by the rules."""
    depth_array, length_array = (
        F.lit(sorted(sizes)).cast("array<int>") for sizes in (host_depths, path_lengths)
    )
    dot = F.lit(".")
    domains = F.transform(
        depth_array, lambda n: F.call_function("substring_index", "host", dot, -n)
    )
    prefixes = F.transform(length_array, lambda n: F.left("stem", n))
    with_domains = urls.withColumn("rule_host", F.explode(F.array_distinct(domains)))
    return with_domains.withColumn("rule_path", F.explode(F.array_distinct(prefixes)))


def _bloom_block_index(blocks: int) -> Column:
    return F.pmod(F.xxhash64(*_RULE_KEY), F.lit(blocks))


def _bloom_bit_masks() -> dict[str, Column]:
    digest = f"xxhash64('bits', {', '.join(_RULE_KEY)})"
    return {
        f"word_{word}": F.expr(
            f"shiftleft(1L, int(shiftright({digest}, {6 * word}) & 63))"
        )
        for word in range(BLOCK_WORDS)
    }


def _select_longest_match(matches: DataFrame) -> DataFrame:
    rule = F.concat(*_RULE_KEY)
    sort_key = F.struct(
        F.length(rule), F.length("rule_host"), rule.alias("rule"), "verdict"
    )
    longest_matches = matches.groupBy("host", "stem").agg(F.max(sort_key).alias("best"))
    return longest_matches.select("host", "stem", "best.rule", "best.verdict")
