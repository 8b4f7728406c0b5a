"""Sample a corpus to target weights by hierarchical budget allocation. Uses Spark SQL functions only.

A token budget is allocated top-down over a domain > language > source tree. A node's shortfall is
redistributed to its siblings by weight, and only what they cannot supply either goes to the
siblings of its ancestors. Each leaf then samples its documents in a seeded order, reshuffled every
epoch, until its budget is met.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitmap.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    restore_input_columns,
    nest_input_columns,
    text_or_empty,
    words,
)
from habitmap.operators.skew import join_lookup
from habitmap.storage import Materializer, materialize, scratch_tables

LEVELS = ["domain", "lang", "source"]


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture settings. Weights are relative among sibling nodes that have documents."""

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    # Defaults for sources and names not listed above. Nodes with weight 0 are never sampled.
    other_domain: str = "other"
    other_weight: float = 1.0
    # Mixture size: an absolute token count or, if unset, a multiple of the corpus's token count.
    total_tokens: int | None = None
    corpus_share: float = 1.0
    # Maximum number of passes over a leaf.
    max_epochs: float = 1.0
    seed: int = 1

    def __post_init__(self) -> None:
        values = [
            self.other_weight,
            self.total_tokens or 0,
            self.corpus_share,
            self.max_epochs,
        ]
        values += [
            weight for level in LEVELS for weight in self.weights(level).values()
        ]
        if not all(0 <= value < float("inf") for value in values):
            raise ValueError(
                "weights, sizes and epochs must be finite and not negative"
            )

    def weights(self, level: str) -> Mapping[str, float]:
        return getattr(self, f"{level}_weights")


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return sampled rows with `domain` and `n_tokens`, once per 0-based `epoch` they appear in.

    `docs` must have `doc_id`, `text`, `lang` and `source`. `tokens` is the document size and
    defaults to the word count. Documents are never split, so a leaf may exceed its budget by less
    than one document. A corpus too small for the budget is exhausted. The sample depends on the
    seed and the data, not on row order or partitioning.

    A null language or source is treated as "". Rows without tokens, such as null and empty texts,
    are never sampled. A null id is sampled like any other. Duplicate rows each count towards the
    budget and are sampled together. Empty input gives an empty mixture.
    """
    rows = _assign_leaves(docs, config, tokens)
    with scratch_tables(docs.sparkSession) as store:
        doc_sizes = store(rows.drop("row")).filter("n_tokens > 0")
        leaves = store(
            _allocate_budgets(store(_aggregate_leaf_totals(doc_sizes)), config)
        )
        epochs = leaves.selectExpr(
            *LEVELS,
            "documents",
            "budget DIV tokens AS whole_epochs",
            "budget % tokens AS wanted",
        )
        cutoffs = _find_sampling_cutoffs(doc_sizes, epochs, config.seed, store)
        sampling_plan = materialize(
            epochs.select(*LEVELS, "whole_epochs").join(cutoffs, LEVELS, "left")
        )

    in_last_epoch = F.when(
        _sampling_key(config.seed) <= F.col("last_draw"), 1
    ).otherwise(0)
    n_epochs = (F.col("whole_epochs") + in_last_epoch).cast("int")
    epoch_ids = F.when(
        (n_epochs > 0) & (F.col("n_tokens") > 0), F.sequence(F.lit(0), n_epochs - 1)
    )
    sampled = join_lookup(rows, sampling_plan, LEVELS).withColumn(
        "epoch", F.explode(epoch_ids)
    )
    return restore_input_columns(
        sampled, **{name: F.col(name) for name in ("domain", "n_tokens", "epoch")}
    )


def compute_leaf_budgets(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return each leaf's `documents`, `tokens` and the `budget` that `sample_mixture` will use."""
    doc_sizes = _assign_leaves(docs, config, tokens).filter("n_tokens > 0")
    return _allocate_budgets(materialize(_aggregate_leaf_totals(doc_sizes)), config)


def _lookup_with_default(
    key: Column, mapping: Mapping[str, str | float], default: str | float
) -> Column:
    if not mapping:
        return F.lit(default)
    lookup = F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry))
    return F.coalesce(lookup[key], F.lit(default))


def _assign_leaves(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None
) -> DataFrame:
    source = F.coalesce("source", F.lit(""))
    n_tokens = F.size(words(text_or_empty())) if tokens is None else tokens
    return nest_input_columns(
        docs,
        **document_key(),
        domain=_lookup_with_default(
            source, config.domain_of_source, config.other_domain
        ),
        lang=F.coalesce("lang", F.lit("")),
        source=source,
        n_tokens=n_tokens.cast("bigint"),
    )


def _aggregate_leaf_totals(doc_sizes: DataFrame) -> DataFrame:
    totals = F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    return doc_sizes.groupBy(*LEVELS).agg(*totals)


def _allocate_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Aggregate capacities bottom-up, then allocate the token budget top-down."""
    weights = [
        _lookup_with_default(
            F.col(level), config.weights(level), config.other_weight
        ).cast("double")
        for level in LEVELS
    ]
    capacity = F.when(
        F.least(*weights) > 0, F.floor(F.col("tokens") * config.max_epochs)
    )
    eligible_leaves = leaves.withColumn("capacity", capacity).filter("capacity > 0")

    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = config.corpus_share * (
            leaves.agg(F.sum("tokens")).first()[0] or 0
        )
    parents = None
    for depth, weight in enumerate(weights):
        parent_path = LEVELS[:depth]
        path = LEVELS[: depth + 1]
        nodes = eligible_leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        nodes = (
            nodes.join(parents, parent_path)
            if depth
            else nodes.withColumn("budget", F.lit(total_budget))
        )
        parents = nodes.withColumn("weight", weight).select(
            *path, _budget_share(path).alias("budget")
        )
    budget = F.zeroifnull(F.round("budget")).cast("bigint")
    return leaves.join(parents, LEVELS, "left").withColumn("budget", budget)


def _budget_share(path: list[str]) -> Column:
    """Compute a node's share of its parent's budget by water-filling: min(capacity, weight * rate).

    Siblings saturate in order of capacity / weight. Assuming that all siblings before a given one
    saturate never overestimates the rate for the rest, so the highest such rate is the true one.
    """
    sibling_window = Window.partitionBy(*path[:-1] or [F.lit(0)])
    asc_window = sibling_window.orderBy(F.col("capacity") / F.col("weight"), path[-1])
    preceding_capacity = F.sum("capacity").over(
        asc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    desc_window = sibling_window.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc(path[-1])
    )
    rate = (F.col("budget") - F.zeroifnull(preceding_capacity)) / F.sum("weight").over(
        desc_window
    )
    return F.least(F.col("capacity"), F.col("weight") * F.max(rate).over(full_window))


def _sampling_key(seed: int) -> Column:
    """Return a document's sort key for its leaf's last epoch. Full epochs need no ordering."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "whole_epochs", *DOCUMENT_KEY), 1
    )


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, epochs: DataFrame, seed: int, store: Materializer
) -> DataFrame:
    """Find the sampling key at which each leaf's last epoch ends.

    A leaf of n documents is split into sqrt(n) buckets by key range. Bucket totals identify where
    the budget is met, and only that bucket is sorted, so no task processes an entire large leaf.
    """
    keyed_docs = join_lookup(doc_sizes, epochs.filter("wanted > 0"), LEVELS).withColumn(
        "draw", _sampling_key(seed)
    )
    keyed_docs = keyed_docs.withColumn(
        "slice", F.floor(F.col("draw") / 2.0**63 * F.sqrt("documents"))
    )
    boundary_buckets = store(_find_budget_boundary(keyed_docs, "slice"))
    boundary_docs = join_lookup(
        keyed_docs.drop("wanted"), boundary_buckets, [*LEVELS, "slice"]
    )
    return _find_budget_boundary(boundary_docs, "draw").select(
        *LEVELS, F.col("draw").alias("last_draw")
    )


def _find_budget_boundary(df: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value at which each leaf's running token total reaches `wanted`.

    In the result, `wanted` is the number of tokens still needed from the rows with that value.
    """
    totals = df.groupBy(*LEVELS, "wanted", order_col).agg(
        F.sum("n_tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy(*LEVELS).orderBy(order_col)
    ) - F.col("tokens")
    remaining = totals.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return remaining.filter("wanted BETWEEN 1 AND tokens").drop("tokens")
