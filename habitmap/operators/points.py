"""Feature vectors for iterative model fitting, processed in blocks of rows on the executors."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from habitmap.frames import ddl_to_arrow_schema, cached
from habitmap.functions import sql
from habitmap.functions.blocks import to_matrix
from habitmap.operators.aggregate import aggregate_batches

Model = TypeVar("Model")


class Candidate(NamedTuple):
    """The name and cohort that identify one of the models evaluated in a shared pass."""

    name: Hashable
    cohort: int = 0


class Block(NamedTuple):
    """Up to one Arrow batch of a cohort's points, each with a sampling draw in [0, 1)."""

    cohort: int
    points: np.ndarray
    draws: np.ndarray

    def evaluate(
        self,
        metric: Callable[[np.ndarray, Model], Any],
        models: Mapping[Candidate, Model],
        *_,
    ) -> dict[Candidate, Any]:
        """Evaluate models on a single-block cohort. Like `Points.evaluate`, with no merge step."""
        return {
            candidate: metric(self.points, model) for candidate, model in models.items()
        }


@dataclass(frozen=True)
class Points:
    """A DataFrame of vectors with a reader that converts its Arrow batches to blocks.

    Cohorts are independent populations fitted in the same passes; often there is only one.
    """

    frame: DataFrame
    read: Callable[[pa.RecordBatch], Iterator[Block]]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = (),
        column: str = "features",
        seed: int = 1,
        by_cohort: bool = False,
    ) -> Points:
        """Wrap the finite, equal-length vectors in `column`, optionally grouped by `cohort`.

        Each point's sampling draw is a hash of its keys, so samples do not depend on row order,
        partitioning or task retries.
        """
        rows = df.selectExpr(
            f"{sql.quoted(column)} AS features",
            "cohort" if by_cohort else "0 AS cohort",
            f"{sampling_hash_sql(keys or [column], seed)} AS draw",
        )
        return cls(
            rows.sortWithinPartitions("cohort") if by_cohort else rows, _read_row_blocks
        )

    def transformed(self, func: Callable[[Block], np.ndarray]) -> Points:
        """Return points with each block's coordinates lazily replaced by `func(block)`."""
        read = self.read
        return Points(
            self.frame,
            lambda batch: (block._replace(points=func(block)) for block in read(batch)),
        )

    @contextmanager
    def cached(self) -> Iterator[Points]:
        """Cache the points as one serialized row per block to avoid row conversion on each pass."""
        with cached(
            self.map(_packed, "cohort int, points binary, draws binary")
        ) as packed_df:
            yield Points(packed_df, _read_packed_blocks)

    def map(self, func: Callable[[Block], dict[str, Any]], schema: str) -> DataFrame:
        """Apply `func` to each block and build a DataFrame from the columns it returns."""
        read = self.read
        arrow_schema = ddl_to_arrow_schema(schema)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                for block in read(batch):
                    yield pa.RecordBatch.from_pydict(func(block), arrow_schema)

        return self.frame.mapInArrow(map_partition, schema)

    def evaluate(
        self,
        metric: Callable[[np.ndarray, Model], Any],
        models: Mapping[Candidate, Model],
        merge: Callable[[Any, Any], Any] = np.add,
    ) -> dict[Candidate, Any]:
        """Evaluate every model on its cohort's points in a single pass.

        `metric` computes a partial result per block and `merge` combines the partial results.
        Models whose cohort is empty are omitted.
        """
        read, candidates = self.read, list(models)
        by_cohort = defaultdict(list)
        for index, candidate in enumerate(candidates):
            by_cohort[candidate.cohort].append((index, models[candidate]))

        def evaluate_batch(batch: pa.RecordBatch) -> dict[int, Any]:
            acc = {}
            for cohort, points, _ in read(batch):
                combine(
                    acc,
                    {
                        index: metric(points, model)
                        for index, model in by_cohort[cohort]
                    },
                )
            return acc

        def combine(acc: dict[int, Any], partials: dict[int, Any]) -> dict[int, Any]:
            for index, partial in partials.items():
                acc[index] = merge(acc[index], partial) if index in acc else partial
            return acc

        if not candidates:
            return {}
        totals = aggregate_batches(self.frame, evaluate_batch, combine) or {}
        return {candidates[index]: totals[index] for index in sorted(totals)}


def sampling_hash_sql(keys: Sequence[str], seed: int) -> str:
    """Build a SQL expression that deterministically hashes the seed and row keys into [0, 1)."""
    hash_expr = f"xxhash64({seed}, {', '.join(map(sql.quoted, keys))})"
    return f"shiftrightunsigned({hash_expr}, 11) / {sql.double(2**53)}"


def _read_row_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    points = to_matrix(batch["features"])
    cohorts = batch["cohort"].to_numpy()
    draws = batch["draw"].to_numpy()
    starts = np.flatnonzero(np.diff(cohorts, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(points)]):
        yield Block(int(cohorts[start]), points[start:end], draws[start:end])


def _packed(block: Block) -> dict[str, list]:
    points = block.points.tobytes(order="F")
    draws = block.draws.tobytes()
    return {"cohort": [block.cohort], "points": [points], "draws": [draws]}


def _read_packed_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    for cohort, *packed in zip(
        batch["cohort"].to_pylist(), batch["points"], batch["draws"]
    ):
        coordinates, draws = (np.frombuffer(value.as_buffer()) for value in packed)
        yield Block(cohort, coordinates.reshape(len(draws), -1, order="F"), draws)
