"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003). Spark SQL only.

Each n-gram of `ngram_size` words gets a rolling hash. The minimum of every `window_size`
consecutive hashes is kept with its position, with ties going to the rightmost. Two texts that share
a passage of `ngram_size + window_size - 1` words therefore share a hash from that passage,
regardless of its offset in either text.

These are column expressions: they need no shuffle and run in time linear in the text length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAM_WORDS = 5
WINDOW_NGRAMS = 8

# Thai, Lao, kana and Chinese are written without spaces, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = "\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff"
# Other runs without whitespace, such as encoded data, are split into words of up to 32 characters.
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,32}}|[{_UNSPACED_SCRIPT_RANGES}]"
# Spark copies an array on append, so rolling hashes are computed in chunks of this many n-grams.
_STRETCH = 24


def fingerprint_documents(
    docs: DataFrame, ngram_size: int = NGRAM_WORDS, window_size: int = WINDOW_NGRAMS
) -> DataFrame:
    """Add the `fingerprint` of each row's `text`, preserving duplicate rows. See `winnow`."""
    return docs.withColumn(
        "fingerprint", winnow(F.col("text"), ngram_size, window_size)
    )


def winnow(
    text: Column, ngram_size: int = NGRAM_WORDS, window_size: int = WINDOW_NGRAMS
) -> Column:
    """Return a fingerprint: an array of `position` (0-based word offset, ascending) and `hash`.

    Case and whitespace differences are ignored. A text shorter than an n-gram is treated as one
    n-gram, and a text shorter than a window as one window. Null and blank texts produce an empty
    fingerprint.
    """
    if not 1 <= ngram_size < 64 or window_size < 1:
        raise ValueError("a gram has 1 to 63 words, and a window at least one gram")

    def select_min_hashes(hashes: Column) -> Column:
        return F.transform(
            _window_minima(hashes, window_size),
            lambda position: F.struct(
                position.alias("position"), hashes[position].alias("hash")
            ),
        )

    def build_fingerprint(word_hashes: Column) -> Column:
        fingerprint = _bind_once(
            _rolling_hashes(word_hashes, ngram_size), select_min_hashes
        )
        return F.when(F.size(word_hashes) > 0, fingerprint).otherwise(F.array())

    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    return _bind_once(
        F.transform(words, lambda word: F.xxhash64(word)), build_fingerprint
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated `position:hash` pairs with hexadecimal hashes."""
    pairs = F.transform(
        fingerprint, lambda x: F.concat_ws(":", x["position"], F.hex(x["hash"]))
    )
    return F.concat_ws(" ", pairs)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of per element that references it."""
    return F.transform(F.array(value), func)[0]


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _rolling_hashes(word_hashes: Column, ngram_size: int) -> Column:
    """Compute cyclic polynomial hashes: rotate the last hash, XOR one word out and the next in."""
    last_start = F.greatest(F.size(word_hashes) - ngram_size, F.lit(0))

    def append_next_hash(hashes: Column, position: Column) -> Column:
        delta = _rotate_left(word_hashes[position], ngram_size).bitwiseXOR(
            word_hashes[position + ngram_size]
        )
        return F.array_append(
            hashes, _rotate_left(F.element_at(hashes, -1), 1).bitwiseXOR(delta)
        )

    def hash_chunk(start: Column) -> Column:
        initial_hash = F.aggregate(
            F.slice(word_hashes, start + 1, ngram_size),
            F.lit(0).cast("bigint"),
            lambda acc, word_hash: _rotate_left(acc, 1).bitwiseXOR(word_hash),
        )
        positions = F.slice(
            F.sequence(start, start + (_STRETCH - 2)), 1, last_start - start
        )
        return F.aggregate(positions, F.array(initial_hash), append_next_hash)

    return F.flatten(
        F.transform(F.sequence(F.lit(0), last_start, F.lit(_STRETCH)), hash_chunk)
    )


def _window_minima(hashes: Column, window_size: int) -> Column:
    """Return distinct sliding-window minimum positions, roughly doubling the width each step."""

    def argmin(left: Column, right: Column) -> Column:
        return F.when(hashes[right] <= hashes[left], right).otherwise(left)

    def widen_windows(min_positions: Column, step: int) -> Column:
        return _bind_once(
            min_positions,
            lambda arr: F.zip_with(arr, F.slice(arr, step + 1, F.size(arr)), argmin),
        )

    min_positions, width = F.sequence(F.lit(0), F.size(hashes) - 1), 1
    while width < window_size:
        step = min(width, window_size - width)
        min_positions, width = widen_windows(min_positions, step), width + step
    return F.array_distinct(
        F.slice(
            min_positions, 1, F.greatest(F.size(hashes) - window_size + 1, F.lit(1))
        )
    )
