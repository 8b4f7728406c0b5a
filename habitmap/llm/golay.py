"""Locality-sensitive bucket keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, and within distance 4 of one
or six. For two words at most 2 bits apart, some midpoint word is within 1 bit of both and decodes
to a codeword within 4 bits of both. The two words therefore share the index of a nearby codeword.

A fingerprint is split into three segments. For any distribution of bit errors, each segment matches
exactly, shares a nearby codeword, or has too many errors to use. A hash *table* is one such
combination, and its keys concatenate the segments' bits or codeword indices. Distance 4 requires
seven tables, with keys of 33 to 36 bits and about 180 keys per fingerprint in total.
"""

from itertools import combinations, product

import numpy as np

# Above this Hamming distance, all three segments can have too many bit errors to use.
MAX_DISTANCE = 8
# Bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Segment match modes. Each value is the maximum number of bit errors that the mode tolerates.
INTACT, NEARBY, UNUSED = 0, 2, 64

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_CHECK_BITS, _INDEX_BITS = 11, 12

Table = tuple[int, int, int]


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_error_patterns() -> np.ndarray:
    """Build a lookup table of each syndrome's error patterns of weight up to 4, sorted by weight.

    If a syndrome has only one pattern, it is repeated to fill the row.
    """
    error_positions = [
        bits for weight in range(5) for bits in combinations(range(23), weight)
    ]
    errors = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions], np.uint64
    )
    rows = [[] for _ in range(2**_CHECK_BITS)]
    for syndrome, error in zip(_compute_syndromes(errors).tolist(), errors.tolist()):
        rows[syndrome].append(error)
    return np.array([row * (6 // len(row)) for row in rows], np.uint64)


_ERROR_PATTERNS = _build_error_patterns()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of the six codewords within distance 4 of each word, nearest first.

    If there is only one such codeword, its index is repeated six times.
    """
    return (words[:, None] ^ _ERROR_PATTERNS[_compute_syndromes(words)]) >> _CHECK_BITS


def select_tables(distance: int) -> list[Table]:
    """Select hash tables that cover every distribution of `distance` bit errors across segments."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE} bits")
    distributions = (
        counts
        for counts in product(range(distance + 1), repeat=3)
        if sum(counts) == distance
    )
    candidates = {
        tuple(
            min(mode for mode in (INTACT, NEARBY, UNUSED) if mode >= count)
            for count in counts
        )
        for counts in distributions
    }
    return sorted(
        table
        for table in candidates
        if not any(np.less_equal(table, other).all() for other in candidates - {table})
    )


def generate_bucket_keys(
    fingerprints: np.ndarray, tables: list[Table]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket keys of unsigned fingerprints and the source row index of each key."""
    segments = _split_segments(fingerprints)
    codeword_indices = [find_nearby_codewords(segment) for segment in segments]
    results = []
    for table_id, table in enumerate(tables):
        keys = np.full(len(fingerprints), table_id, np.uint64)
        source_rows = np.arange(len(fingerprints))
        for mode, (_, width), segment, indices in zip(
            table, SEGMENTS, segments, codeword_indices
        ):
            if mode == INTACT:
                keys = keys << width | segment[source_rows]
            elif mode == NEARBY:
                is_distinct = (indices != indices[:, :1]) | (np.arange(6) == 0)
                rows, columns = np.nonzero(is_distinct[source_rows])
                source_rows = source_rows[rows]
                keys = keys[rows] << _INDEX_BITS | indices[source_rows, columns]
        results.append((keys, source_rows))
    keys, source_rows = zip(*results)
    return np.concatenate(keys), np.concatenate(source_rows)


def canonical_pair_keys(
    left: np.ndarray, right: np.ndarray, tables: list[Table]
) -> np.ndarray:
    """Return one canonical shared bucket key for each pair within the distance `tables` covers."""
    segments = _split_segments(np.minimum(left, right))
    differences = _split_segments(left ^ right)
    midpoint_indices = [
        find_nearby_codewords(segment ^ (difference & -difference))[:, 0]
        for segment, difference in zip(segments, differences)
    ]
    error_counts = np.bitwise_count(differences).T
    canonical_keys = np.zeros(len(left), np.uint64)
    for table_id, table in enumerate(tables):
        keys = np.full(len(left), table_id, np.uint64)
        for mode, (_, width), segment, index in zip(
            table, SEGMENTS, segments, midpoint_indices
        ):
            if mode != UNUSED:
                keys = (
                    keys << width | segment
                    if mode == INTACT
                    else keys << _INDEX_BITS | index
                )
        canonical_keys = np.where(
            (error_counts <= table).all(axis=1), keys, canonical_keys
        )
    return canonical_keys


def _split_segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    return [fingerprints >> offset & (2**width - 1) for offset, width in SEGMENTS]
