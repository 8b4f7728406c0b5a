"""Near-duplicate embedding detection using product quantization (PQ) and exact cosine reranking.

Identical vectors are deduplicated first. Each distinct vector is stored in an inverted list with
the PQ code of its residual, and probes its own list and nearby ones. Distances to the codes come
from lookup tables. Every candidate that could meet the threshold, allowing for its quantization
error, is reranked exactly, so a match is only missed if its list is not probed.

Skewed lists, such as those with many near duplicates, are split into tiles for separate tasks. A
tile emits match counts and the edges needed to preserve connectivity, rather than all pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitmap.frames import spread
from habitmap.llm.arrays import (
    flatten_lists,
    runs_to_list_array,
    lists_to_matrix,
    run_bounds,
)
from habitmap.llm.components import connected_components, contract_edges
from habitmap.llm.quantizers import InvertedIndex
from habitmap.operators.skew import join_lookup
from habitmap.storage import Materializer, materialize, scratch_tables

_MEMBER_SCHEMA = (
    "node bigint, copies bigint, vector array<double>, list bigint,"
    " code array<tinyint>, error float, probed array<bigint>"
)
# Tile output: each row holds either a node's match count (`links`) or an edge to `root`.
_MATCH_SCHEMA = "node bigint, links bigint, root bigint"
_QUERY_BATCH_SIZE = 256
# Allows for rounding error in the single-precision lookup tables.
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SearchSettings:
    """Similarity threshold, target recall and partition sizes for the search."""

    cosine: float = 0.95
    # Target probe recall for pairs exactly at the cosine threshold. It is higher for closer pairs.
    recall: float = 0.995
    list_rows: int = 1024
    # Maximum number of members, and of probes, from one list that a task processes at a time.
    tile_rows: int = 4096
    # Training sample size in scalar values: 65,536 distinct 64-dimensional vectors, chosen by hash.
    sample_values: int = 2**22

    def __post_init__(self) -> None:
        if not (0 < self.cosine <= 1 and 0 < self.recall <= 1):
            raise ValueError("cosine and recall must lie in (0, 1]")


def group_similar_embeddings(
    embeddings: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns `vec_id`, `n_links` (the match count), `component_id` (the smallest id in the component)
    and `kept` (whether `vec_id` equals `component_id`) for each input row.

    Two rows match if the cosine similarity of their `embedding` values, in double precision, is at
    least `settings.cosine`. Null, empty and zero vectors never match, nor do vectors with a null or
    non-finite element. Rows with a null id never match and are kept. Vectors of different
    dimensions never match. Duplicate rows match each other and each produce an output row. Other
    columns are ignored, and empty input produces an empty result.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    # Two hashes form the deduplication key. Identical vectors share a single `node`.
    content_hash = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
    hashed = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.when(is_valid, content_hash).alias("content"),
        vector.alias("vector"),
    )

    with scratch_tables(embeddings.sparkSession) as store:
        agg_exprs = F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
        deduplicated = (
            hashed.filter("content IS NOT NULL")
            .groupBy("content", "vector")
            .agg(*agg_exprs)
        )
        nodes = store(
            store(deduplicated).withColumn("node", F.monotonically_increasing_id())
        )

        matches = embeddings.sparkSession.createDataFrame([], _MATCH_SCHEMA)
        for dim, num_vectors in (
            nodes.groupBy(F.size("vector")).count().filter("count > 1").collect()
        ):
            same_dim_nodes = nodes.filter(F.size("vector") == dim)
            matches = matches.union(
                store(
                    _search_similar_vectors(
                        same_dim_nodes, dim, num_vectors, settings, store
                    )
                )
            )
        assignments = materialize(
            _assign_components(nodes.drop("vector"), matches, store)
        )

    component_id = F.coalesce("component_id", "vec_id")
    return join_lookup(hashed.drop("vector"), assignments, ["content"], "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _search_similar_vectors(
    nodes: DataFrame,
    dim: int,
    num_vectors: int,
    settings: SearchSettings,
    store: Materializer,
) -> DataFrame:
    sampled_nodes = nodes.orderBy("content").limit(
        max(settings.sample_values // dim, 2)
    )
    sample = _to_unit_vectors(sampled_nodes.select("vector").toArrow()["vector"])
    index = InvertedIndex.fit(
        sample,
        math.ceil(num_vectors / settings.list_rows),
        settings.cosine,
        settings.recall,
    )

    vectors = nodes.select("node", "copies", "vector")
    members = store(vectors.mapInArrow(partial(_index_vectors, index), _MEMBER_SCHEMA))
    # Alias the columns to avoid ambiguous references between the two sides of the cogroup.
    aliases = (f"{name} AS {name}" for name in vectors.columns)
    probes = members.selectExpr(*aliases, "list AS home", "explode(probed) AS list")

    def count_blocks(df: DataFrame, output: str) -> DataFrame:
        return df.groupBy("list").agg(
            F.ceil(F.count("*") / settings.tile_rows).alias(output)
        )

    grid_sizes = store(
        count_blocks(members, "rows").join(count_blocks(probes, "columns"), "list")
    )

    def group_by_tile(df: DataFrame, salt_column: str, replica_column: str):
        salted = join_lookup(df, grid_sizes, ["list"]).withColumn(
            salt_column, F.pmod(F.hash("node"), salt_column)
        )
        salted = salted.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.col(replica_column) - 1))
        )
        return spread(salted, *grid_sizes.columns).groupBy(*grid_sizes.columns)

    tiles = group_by_tile(members, "rows", "columns").cogroup(
        group_by_tile(probes, "columns", "rows")
    )
    return tiles.applyInArrow(
        lambda tile_members, tile_queries: _search_tile(
            index, settings.cosine, tile_members, tile_queries
        ),
        _MATCH_SCHEMA,
    )


def _to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = lists_to_matrix(column)
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    vectors = vectors / abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _index_vectors(
    index: InvertedIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each vector's list id, residual PQ code, quantization error and lists to probe."""
    for batch in batches:
        vectors = _to_unit_vectors(batch["vector"])
        list_ids = index.lists_of(vectors)
        residuals = index.residuals(vectors, list_ids)
        codes = index.fine.encode(residuals)
        errors = np.linalg.norm(residuals - index.fine.decode(codes), axis=1)
        code_array = runs_to_list_array(
            np.arange(len(codes) + 1) * codes.shape[1], codes.astype(np.int8).ravel()
        )
        names = [*batch.schema.names, "list", "code", "error", "probed"]
        probe_lists = _get_probe_lists(index, vectors)
        yield pa.record_batch(
            [*batch.columns, list_ids, code_array, errors, probe_lists], names=names
        )


def _get_probe_lists(index: InvertedIndex, vectors: np.ndarray) -> pa.ListArray:
    """Return the inverted lists that each vector probes, including its own."""
    starts = range(0, len(vectors), _QUERY_BATCH_SIZE)
    probes = (
        index.probes(vectors[start : start + _QUERY_BATCH_SIZE]) for start in starts
    )
    return pa.concat_arrays(
        [runs_to_list_array(run_bounds(rows), list_ids) for rows, list_ids in probes]
    )


def _search_tile(
    index: InvertedIndex, min_cosine: float, members: pa.Table, queries: pa.Table
) -> pa.Table:
    tables = members, queries
    nodes, copy_counts = (
        [table[name].to_numpy() for table in tables] for name in ("node", "copies")
    )
    match_counts = [np.zeros(len(table), np.int64) for table in tables]

    def count_and_yield_edges() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for member_indices, query_indices in _find_similar_pairs(
            index, min_cosine, members, queries
        ):
            np.add.at(match_counts[0], member_indices, copy_counts[1][query_indices])
            np.add.at(match_counts[1], query_indices, copy_counts[0][member_indices])
            yield nodes[0][member_indices], nodes[1][query_indices]

    forest = pa.table(
        contract_edges(count_and_yield_edges() if len(members) and len(queries) else [])
    )
    count_table = pa.table(
        {"node": np.concatenate(nodes), "links": np.concatenate(match_counts)}
    )
    count_table = count_table.filter(np.concatenate(match_counts) > 0)
    return pa.concat_tables([count_table, forest], promote_options="default")


def _find_similar_pairs(
    index: InvertedIndex, min_cosine: float, members: pa.Table, queries: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the member and query row indices of pairs that meet the cosine threshold.

    When two vectors probe each other's lists, only the one with the lower node id acts as the
    query, so the pair is counted once.
    """
    query_list_ids, query_list_indices = np.unique(
        queries["home"].to_numpy(), return_inverse=True
    )
    has_reverse_probe = _probe_mask(members, query_list_ids)
    member_vectors = _to_unit_vectors(members["vector"])
    codes = lists_to_matrix(members["code"]).view(np.uint8)
    max_squared_distance = (
        math.sqrt(2 - 2 * min_cosine)
        + members["error"].to_numpy()[:, None]
        + _ROUNDING_TOLERANCE
    ) ** 2
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_vectors = _to_unit_vectors(batch["vector"])
        residuals = index.residuals(query_vectors, batch["list"].to_numpy())
        is_candidate = (
            index.fine.asymmetric_distances(codes, residuals) <= max_squared_distance
        )
        member_id_is_higher = (
            members["node"].to_numpy()[:, None] > batch["node"].to_numpy()
        )
        is_candidate &= (
            member_id_is_higher
            | ~has_reverse_probe[:, query_list_indices[start : start + len(batch)]]
        )

        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        meets_threshold = member_vectors[rows] @ query_vectors[columns].T >= min_cosine
        match_rows, match_columns = np.nonzero(
            is_candidate[np.ix_(rows, columns)] & meets_threshold
        )
        yield rows[match_rows], start + columns[match_columns]


def _probe_mask(members: pa.Table, list_ids: np.ndarray) -> np.ndarray:
    """Return a mask of which members (rows) probe which of the sorted `list_ids` (columns)."""
    probed_ids = flatten_lists(members["probed"])
    rows = np.repeat(
        np.arange(len(members)), pc.list_value_length(members["probed"]).to_numpy()
    )
    mask = np.zeros((len(members), len(list_ids)), bool)
    is_requested = np.isin(probed_ids, list_ids)
    mask[rows[is_requested], np.searchsorted(list_ids, probed_ids[is_requested])] = True
    return mask


def _assign_components(
    nodes: DataFrame, matches: DataFrame, store: Materializer
) -> DataFrame:
    """Return `n_links` and `component_id` for each content hash with exact or near duplicates."""
    roots = connected_components(
        matches.filter("root IS NOT NULL").select("node", "root"), store
    )
    match_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    matched_nodes = (
        nodes.join(match_counts, "node", "left")
        .join(roots, "node", "left")
        .withColumn("n_links", F.col("copies") - 1 + F.zeroifnull("links"))
        .withColumn("root", F.coalesce("root", "node"))
        .filter("n_links > 0")
    )
    components = matched_nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return matched_nodes.join(components, "root").select(
        "content", "n_links", "component_id"
    )
