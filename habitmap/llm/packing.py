"""Pack tokenised documents into full sequences with balanced training cost.

With attention restricted to each document, a piece of n tokens has a linear cost for the dense
layers and a quadratic cost for attention. Pieces are placed longest first, each in the lowest-cost
sequence with enough free space. Only the minimum number of sequences is allocated, so a piece that
fits in none is split to fill the largest gap.

Pieces are hash-partitioned into pools of bounded size, which are packed independently. Each pool
needs less than one sequence's worth of padding.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitmap.llm.rows import estimate_partition_count
from habitmap.llm.tokens import ID_TYPE, tokenize

CAPACITY = 2048
# A layer of width d takes 24 d^2 n operations in its dense parts and 4 d n^2 in attention.
ATTENTION_COST_WEIGHT = 1 / (6 * 1024)
POOL_BYTES = 2**22

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, ids binary"
)


class Placement(NamedTuple):
    """Assignment of `length` tokens of a piece, beginning at `start`, to `offset` in a sequence."""

    piece: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    eos_id: int,
    capacity: int = CAPACITY,
    attention_weight: float = ATTENTION_COST_WEIGHT,
    by_word: bool = False,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenise and pack documents, returning one `PIECE_SCHEMA` row per piece.

    A piece holds `length` of a document's `doc_tokens` token ids, beginning at `start`. Every token
    from `tokenize` belongs to exactly one piece. Sequences are filled contiguously from `offset` 0.
    The result does not depend on row order or partitioning: ties in piece length are broken by
    document id, and ties in sequence cost by sequence number.

    A null or empty text yields only the EOS token. Duplicate rows and rows with a null id are each
    packed. Other columns are ignored, and empty input yields no pieces.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    n_pools = estimate_partition_count(docs, pool_bytes)
    id_bytes = ID_TYPE.itemsize
    tokens = tokenize(docs, vocabulary, eos_id, by_word)
    tokens = tokens.withColumn("doc_tokens", F.expr(f"length(ids) DIV {id_bytes}"))
    chunks = F.transform(
        F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity)),
        lambda start: F.struct(
            start, F.substring("ids", start * id_bytes + 1, capacity * id_bytes)
        ),
    )
    pieces = tokens.select(
        "doc_id", "doc_tokens", F.inline(chunks).alias("start", "ids")
    )
    pooled = pieces.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(n_pools))
    )
    return pooled.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, n_pools, capacity, attention_weight), PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Build one training row per `sequence_id`: concatenated `ids` and ordered piece `lengths`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.length").alias("lengths")
    )


def place_pieces(
    lengths: Sequence[int], capacity: int, attention_weight: float
) -> Iterator[Placement]:
    """Pack pieces into the fewest sequences, longest first, choosing the lowest-cost one that fits."""
    pending = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    heapq.heapify(pending)
    # A min-heap of sequences by cost, and a max-heap by free space of those too full for an
    # earlier piece.
    cost_heap = [
        (0.0, sequence_id, capacity)
        for sequence_id in range(math.ceil(sum(lengths) / capacity))
    ]
    space_heap = []

    while pending:
        neg_length, piece, start = heapq.heappop(pending)
        length = -neg_length
        while space_heap and -space_heap[0][0] >= length:
            heapq.heappush(cost_heap, heapq.heappop(space_heap)[1])
        while cost_heap and cost_heap[0][2] < length:
            skipped = heapq.heappop(cost_heap)
            heapq.heappush(space_heap, (-skipped[2], skipped))

        cost, sequence_id, free_space = (
            heapq.heappop(cost_heap) if cost_heap else heapq.heappop(space_heap)[1]
        )
        if free_space < length:
            heapq.heappush(pending, (free_space - length, piece, start + free_space))
            length = free_space
        yield Placement(piece, start, length, sequence_id, capacity - free_space)
        if free_space > length:
            cost += length + attention_weight * length**2
            heapq.heappush(cost_heap, (cost, sequence_id, free_space - length))


def _pack_pool(
    pool: pa.Table, n_pools: int, capacity: int, attention_weight: float
) -> pa.Table:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    id_bytes = ID_TYPE.itemsize
    ids = pool["ids"].to_pylist()
    placements = list(
        place_pieces(
            [len(piece) // id_bytes for piece in ids], capacity, attention_weight
        )
    )
    piece_indices, starts, lengths, sequence_ids, offsets = map(
        pa.array, zip(*placements)
    )
    columns = [
        pool["doc_id"].take(piece_indices),
        pc.add(pool["start"].take(piece_indices), starts),
        lengths,
        pool["doc_tokens"].take(piece_indices),
        pc.add(pc.multiply(sequence_ids, n_pools), pool["pool"][0]),
        offsets,
        [
            ids[p.piece][p.start * id_bytes : (p.start + p.length) * id_bytes]
            for p in placements
        ],
    ]
    return pa.table(
        columns, names=[field.split()[0] for field in PIECE_SCHEMA.split(",")]
    )
