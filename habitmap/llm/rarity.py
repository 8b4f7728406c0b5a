"""Global word ordering by ascending frequency, available to each row without a join.

Word frequencies across all lines are estimated with a fixed-size hash sketch. Collisions
overestimate frequencies. This can slow down a similarity join but never drops a match, because the
join only requires a consistent ordering.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The sketch uses one byte per cell, or 4 MB per task.
SKETCH_CELLS = 2**22
# Spark config for computing ranks. Each task sees far more cells than the default 2**16 capacity
# of Spark's fast aggregation hash map.
AGGREGATION_CONF = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20"}

_BLOCK_CELLS = 2**16
_LEVELS_PER_DOUBLING = 3
_HASH_BITS = 40
_OTHER_WHITESPACE = "\t\v\f\r"


def has_words(line: Column) -> Column:
    return F.ltrim(line, F.lit(f" {_OTHER_WHITESPACE}")) != ""


def pieces(line: Column) -> Column:
    """Split a line into words. Leading, trailing or repeated whitespace yields empty strings."""
    # Splitting on a literal space is three times as fast as a regex, and Spark searches binary
    # values much faster than strings.
    checks = (
        F.contains(line.cast("binary"), F.lit(char.encode()))
        for char in _OTHER_WHITESPACE
    )
    return F.when(reduce(or_, checks), F.split(line, r"\s")).otherwise(
        F.split(line, " ")
    )


def _word_hashes(line: Column) -> Column:
    """Return the 64-bit hashes of a line's distinct words."""
    hashes = F.transform(pieces(line), lambda token: F.xxhash64(token))
    return F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))


def may_recur(rank: Column) -> Column:
    """Return false only if the word occurs once overall, so no two lines can share it."""
    return rank >= 2**_HASH_BITS


def with_ranks(lines: DataFrame) -> DataFrame:
    """Add the sorted `ranks` of each `line`'s distinct words: frequency level, then hash bits."""

    def compute_rank(word_hash: Column) -> Column:
        level = F.zeroifnull(
            F.col("levels")[word_hash.bitwiseAND(SKETCH_CELLS - 1)].cast("bigint")
        )
        hash_bits = F.shiftrightunsigned(word_hash, 64 - _HASH_BITS)
        return F.shiftleft(level, _HASH_BITS).bitwiseOR(hash_bits)

    # A higher-order function cannot reference a subquery, but Spark inlines this column into it.
    # This relies on the projections being collapsed; otherwise the sketch is copied into every row.
    with_levels = lines.withColumn("levels", _build_frequency_levels(lines).scalar())
    ranks = F.sort_array(F.transform(_word_hashes(F.col("line")), compute_rank))
    return with_levels.select(*lines.columns, ranks.alias("ranks"))


def _build_frequency_levels(lines: DataFrame) -> DataFrame:
    """Return a single row with an array of log-scaled word counts per cell, capped at 127."""
    cell = F.xxhash64("col").bitwiseAND(SKETCH_CELLS - 1).alias("cell")
    counts = (
        lines.select(F.explode(pieces(F.col("line"))))
        .groupBy(cell)
        .count()
        .filter("count > 1")
    )
    level = F.least(F.ceil(F.log2("count") * _LEVELS_PER_DOUBLING), F.lit(127))
    block = F.expr(f"cell DIV {_BLOCK_CELLS}").alias("block")
    entries = counts.select(
        block, (F.col("cell") % _BLOCK_CELLS * 128 + level).alias("entry")
    )

    # A sentinel entry just past the end of each block ensures it exists and is padded with zeros.
    block_ids = lines.sparkSession.range(
        0, SKETCH_CELLS // _BLOCK_CELLS, numPartitions=1
    )
    entries = entries.union(block_ids.withColumn("entry", F.lit(_BLOCK_CELLS * 128)))
    blocks = entries.groupBy("block").agg(
        F.sort_array(F.collect_list("entry")).alias("filled")
    )
    gap = "int(shiftright(entry, 7) - coalesce(shiftright(get(filled, i - 1), 7), -1) - 1)"
    run = f"concat(array_repeat(0Y, {gap}), array(tinyint(entry & 127)))"
    levels = f"slice(flatten(transform(filled, (entry, i) -> {run})), 1, {_BLOCK_CELLS}) AS levels"
    dense = blocks.selectExpr("block", levels)
    return dense.selectExpr(
        "flatten(sort_array(collect_list(struct(block, levels))).levels)"
    )
