"""Find the k nearest history vectors for each query vector without a cross join.

A k-d tree built on a bounded sample partitions the history into cells, whose bounding boxes are
then computed from all rows. Each query first searches the nearest box to get a search radius. It
then searches only the boxes within that radius and, inside those, only the rings of points within
it. Both sides are packed into blocks of bounded size, so a cell skewed by duplicate vectors or a
large number of queries is spread across tasks.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitmap.frames import ddl_to_arrow_schema, create_local_dataframe, spread
from habitmap.functions.blocks import to_matrix
from habitmap.functions.rings import find_nearest_within_radius
from habitmap.storage import materialize, scratch_tables

CELL_ROWS = 1024
# An outlier query overlaps a fixed fraction of the cells and is replicated to each. So beyond 2^10
# cells, they grow in size rather than in number until they hold `LARGE_CELL_ROWS` rows.
DEFAULT_DEPTH = 10
LARGE_CELL_ROWS = 2**19
# Every task holds all bounding boxes in memory, so their number is capped at 2^16.
MAX_DEPTH = 16
BLOCK_ROWS = 10_000
NEIGHBOUR_SCHEMA = "id bigint, neighbour_id bigint, dist double, position int"

_SAMPLE_PER_CELL = 8
_ROUTING_BATCH_ROWS = 2048
_ROUTED_SCHEMA = "id bigint, features array<double>, radius double, cell bigint"
_BLOCK_SCHEMA = "cell bigint, ids binary, points binary, radii binary, low array<double>, high array<double>"
_MATCH_SCHEMA = "id bigint, neighbour_id bigint, dist double"

# Maps a batch to parallel arrays of row indices and their target cells.
Router = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def nearest_neighbours(
    queries: DataFrame,
    history: DataFrame,
    count: int,
    approx_factor: float = 1,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return each query's `count` nearest history rows (all if fewer) as `NEIGHBOUR_SCHEMA`.

    Both inputs must have a unique `id` and valid `features`. An `approx_factor` above 1 searches
    fewer cells, and the distance at each position may then be up to that factor times the true
    distance. Ties go to the lower id.
    """
    spark = history.sparkSession
    num_rows = history.count()
    if not num_rows:
        return create_local_dataframe(spark, [], NEIGHBOUR_SCHEMA)
    base_depth = min((num_rows // cell_rows).bit_length(), DEFAULT_DEPTH)
    depth = min(max(base_depth, (num_rows // LARGE_CELL_ROWS).bit_length()), MAX_DEPTH)
    sample = (
        history.orderBy(F.xxhash64("id")).limit(_SAMPLE_PER_CELL << depth).toArrow()
    )
    tree = _build_kd_tree(to_matrix(sample["features"]), depth)

    with scratch_tables(spark) as store:
        blocks = store(
            _partition_into_blocks(
                history.withColumn("radius", F.lit(0.0)),
                partial(_route_to_leaves, *tree),
            )
        )
        boxes = _boxes(blocks, len(sample["features"][0]))

        def search(query_df: DataFrame, is_first: bool) -> DataFrame:
            query_blocks = _partition_into_blocks(
                query_df, partial(_route_queries, *boxes, is_first)
            )
            query_blocks = query_blocks.selectExpr(
                "cell", "ids AS query_ids", "points AS queries", "radii"
            )
            block_pairs = query_blocks.join(
                blocks.select("cell", "ids", "points").hint("merge"), "cell"
            )
            return block_pairs.mapInArrow(partial(_search_blocks, count), _MATCH_SCHEMA)

        query_df = store(queries.select("id", "features"))
        initial_matches = store(
            _top_k_neighbours(
                search(query_df.withColumn("radius", F.lit(math.inf)), True), count
            )
        )
        radii = initial_matches.filter(F.col("position") == count).select(
            "id", F.col("dist") / approx_factor
        )
        bounded_queries = query_df.join(
            radii.toDF("id", "radius"), "id", "left"
        ).fillna(math.inf, "radius")
        extra_matches = search(spread(bounded_queries, "features"), False)
        return materialize(
            _top_k_neighbours(
                initial_matches.drop("position").union(extra_matches), count
            )
        )


def _build_kd_tree(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the split axis and threshold of each internal node.

    The root is node 1, and node n has children 2n and 2n + 1.
    """
    axes = np.zeros(2**depth, int)
    cuts = np.full(2**depth, np.inf)
    node_points = {1: sample}
    for node in range(1, 2**depth):
        if len(points := node_points.pop(node)):
            axes[node] = points.std(axis=0).argmax()
            cuts[node] = points[:, axes[node]].mean()
        is_above = points[:, axes[node]] > cuts[node]
        node_points[2 * node], node_points[2 * node + 1] = (
            points[~is_above],
            points[is_above],
        )
    return axes, cuts


def _route_to_leaves(
    axes: np.ndarray, cuts: np.ndarray, batch: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    points = to_matrix(batch["features"])
    rows = np.arange(len(batch))
    nodes = np.ones(len(batch), int)
    while nodes[0] < len(axes):
        nodes = 2 * nodes + (points[rows, axes[nodes]] > cuts[nodes])
    return rows, nodes


def _boxes(blocks: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    corners = [
        F.array(*(agg_fn(F.col(corner)[axis]) for axis in range(width))).alias(corner)
        for agg_fn, corner in ((F.min, "low"), (F.max, "high"))
    ]
    boxes = blocks.groupBy("cell").agg(*corners).toArrow()
    return boxes["cell"].to_numpy(), to_matrix(boxes["low"]), to_matrix(boxes["high"])


def _route_queries(
    cells: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    is_first: bool,
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Route each query to its nearest box if `is_first`, else to all others within its `radius`."""
    target_cells = []
    for row, point in enumerate(to_matrix(batch["features"])):
        distances = np.linalg.norm(point - point.clip(low, high), axis=1)
        mask = np.arange(len(cells)) == distances.argmin()
        if not is_first:
            mask = ~mask & (distances <= batch["radius"][row].as_py() * (1 + 1e-12))
        target_cells.append(cells[mask])
    return np.repeat(
        np.arange(len(batch)), [len(row_cells) for row_cells in target_cells]
    ), np.concatenate(target_cells)


def _partition_into_blocks(vectors: DataFrame, router: Router) -> DataFrame:
    """Shuffle vectors to their target cells and pack them into rows of `_BLOCK_SCHEMA`."""
    arrow_schema = ddl_to_arrow_schema(_BLOCK_SCHEMA)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, _ROUTING_BATCH_ROWS):
            routes = pa.record_batch(list(router(batch)), names=["row", "cell"])
            for chunk in _split_batches([routes], BLOCK_ROWS):
                yield batch.take(chunk["row"]).append_column("cell", chunk["cell"])

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, BLOCK_ROWS):
            cells, offsets = np.unique(batch["cell"], return_index=True)
            columns = batch["id"], to_matrix(batch["features"]), batch["radius"]
            column_slices = (
                np.split(np.asarray(column), offsets[1:]) for column in columns
            )
            block_rows = [
                {"cell": cell, "ids": ids.tobytes(), "points": points.tobytes()}
                | {
                    "radii": radii.tobytes(),
                    "low": points.min(axis=0),
                    "high": points.max(axis=0),
                }
                for cell, ids, points, radii in zip(cells, *column_slices)
            ]
            yield pa.RecordBatch.from_pylist(block_rows, arrow_schema)

    routed_df = vectors.select("id", "features", "radius").mapInArrow(
        assign_cells, _ROUTED_SCHEMA
    )
    partitioned_df = routed_df.hint("rebalance", "cell").sortWithinPartitions("cell")
    return partitioned_df.mapInArrow(pack_blocks, _BLOCK_SCHEMA)


def _split_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def _search_blocks(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pair in (
        row for batch in _split_batches(batches, 1) for row in batch.to_pylist()
    ):
        ids, query_ids = (
            np.frombuffer(pair[name], np.int64) for name in ("ids", "query_ids")
        )
        points = np.frombuffer(pair["points"]).reshape(len(ids), -1)
        queries = np.frombuffer(pair["queries"]).reshape(len(query_ids), -1)
        rows, *match_cols = find_nearest_within_radius(
            ids, points, queries, np.frombuffer(pair["radii"]), count
        )
        yield pa.record_batch(
            [query_ids[rows], *match_cols], names=["id", "neighbour_id", "dist"]
        )


def _top_k_neighbours(matches: DataFrame, count: int) -> DataFrame:
    position = F.row_number().over(
        Window.partitionBy("id").orderBy("dist", "neighbour_id")
    )
    return matches.withColumn("position", position).filter(F.col("position") <= count)
