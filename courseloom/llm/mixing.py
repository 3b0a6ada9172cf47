"""Mixes sources to target weights by hierarchical budgeting, using only built-in Spark functions.

The token budget is allocated top-down over a domain > language > source tree. Siblings split their parent's
budget by weight. Budget that exceeds a node's capacity is redistributed to its siblings, and moves up to the
parent's siblings only once all are exhausted. Each leaf then samples its documents epoch by epoch, with a
separate seeded order per epoch, until it reaches its quota.

The plan is computed from token counts alone and then joined to the documents by leaf.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courseloom.llm.frames import row_hash, text_or_empty
from courseloom.operators.keyed import lookup_join
from courseloom.sources.scratch import materialise

LEVELS = ("domain", "lang", "source")

# Number of sampling key bits resolved per pass when searching for a partial epoch's cutoff.
_DIGIT_BITS = 8
_ORDER_BITS = 63


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings. Weights are relative to siblings and default to 1 for unlisted or null names; 0 excludes a branch."""

    # The token budget, as a multiple of the corpus's token count.
    size: float = 1.0
    max_epochs: int = 1
    # Maps each source to its domain. Unlisted sources belong to the domain "other".
    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    seed: int = 0

    def __post_init__(self):
        if (
            min(
                self.size,
                self.max_epochs - 1,
                *chain.from_iterable(weights.values() for weights in self.weights)
            )
            < 0
        ):
            raise ValueError(
                "a recipe needs at least one epoch, and no negative size or weight"
            )

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        return self.domain_weights, self.lang_weights, self.source_weights


def count_word_tokens() -> Column:
    """Count a text's words, split on ASCII whitespace, plus one end-of-text token."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")) + 1


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    tokens: Column | None = None,
    domain: Column | None = None,
) -> DataFrame:
    """Build the mixture, with one row per document and epoch in which it is sampled.

    Returns the input row as the struct `document`, to avoid column name collisions, along with its `domain`,
    zero-based `epoch`, `n_tokens`, and its leaf's `quota`. `tokens` gives a row's token count and defaults to
    `count_word_tokens`; every row counts as at least one token, including null and empty texts. `domain`
    overrides `config.domains`.

    A leaf includes every document that starts within its quota, so it overshoots by less than one document. Rows
    with the same id and text are all counted, and are included or excluded together. A null language or source is
    treated as a regular node. The budget is capped at `max_epochs` of the corpus. Empty input gives an empty result.
    """
    tokens = count_word_tokens() if tokens is None else tokens
    domain = (
        _lookup_by_name("source", config.domains, "other") if domain is None else domain
    )
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        domain.alias("domain"),
        "lang",
        "source",
        F.greatest(tokens, F.lit(1)).cast("long").alias("n_tokens"),
        row_hash().alias("hash"),
    )
    doc_sizes = materialise(keyed_docs.drop("document"))
    leaves = materialise(
        doc_sizes.groupBy(*LEVELS).agg(
            F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")
        )
    )
    max_leaf_rows = leaves.agg(F.max("rows")).first()[0] or 1

    plan = allocate_leaf_quotas(leaves, config).selectExpr(
        *LEVELS, "quota", "quota DIV tokens AS whole_epochs", "quota % tokens AS rest"
    )
    plan = _with_partial_epoch_cutoffs(
        materialise(plan), doc_sizes, config.seed, max_leaf_rows
    )
    epochs = F.col("whole_epochs") + F.when(
        _sampling_key(config.seed) <= F.col("end"), 1
    ).otherwise(0)
    epoch = F.explode(F.sequence(F.lit(0), epochs.cast("int") - 1)).alias("epoch")
    return (
        lookup_join(keyed_docs, plan, LEVELS)
        .where(epochs > 0)
        .select("document", "domain", epoch, "n_tokens", "quota")
    )


def allocate_leaf_quotas(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each leaf's `quota` from its `LEVELS` and `tokens` columns. Branches with weight 0 are excluded."""
    weights = [
        _lookup_by_name(level, level_weights, 1.0)
        for level, level_weights in zip(LEVELS, config.weights)
    ]
    capacity = F.when(
        F.least(*weights) > 0, F.col("tokens") * config.max_epochs
    ).otherwise(0)
    nodes = leaves.agg((F.sum("tokens") * float(config.size)).alias("quota"))
    for depth, weight in enumerate(weights):
        parent, path = LEVELS[:depth], LEVELS[: depth + 1]
        children = leaves.groupBy(*path).agg(
            F.sum("tokens").alias("tokens"), F.sum(capacity).alias("capacity")
        )
        parent_key = F.struct(F.lit("root").alias("root"), *parent).alias("family")
        children = children.where(F.col("capacity") > 0).select(
            "*", parent_key, weight.alias("weight")
        )
        rates = materialise(
            _compute_allocation_rates(
                children, nodes.select(parent_key, F.col("quota").alias("budget"))
            )
        )
        quota = F.least("capacity", F.col("weight") * F.col("rate")).alias("quota")
        nodes = lookup_join(children, rates, "family").select(*path, "tokens", quota)
    return nodes.withColumn("quota", F.round("quota").cast("long"))


def _compute_allocation_rates(children: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compute the `rate` per `family` that uses up its `budget` when each child gets `min(weight * rate, capacity)`.

    This is water-filling: children saturate in order of capacity per weight. Each distinct ratio (`step`) gives a
    candidate rate that assumes all earlier steps are saturated, and the largest candidate is the true rate. The
    window runs only over distinct steps: n tokens allow at most sqrt(2n) distinct capacities, regardless of the
    number of sources.
    """
    steps = children.groupBy(
        "family", (F.col("capacity") / F.col("weight")).alias("step")
    )
    steps = lookup_join(
        steps.agg(*(F.sum(name).alias(name) for name in ("capacity", "weight"))),
        budgets,
        "family",
    )
    asc_window, desc_window = (
        Window.partitionBy("family").orderBy(order)
        for order in (F.asc("step"), F.desc("step"))
    )
    remaining_budget = (
        F.col("budget") - F.sum("capacity").over(asc_window) + F.col("capacity")
    )
    candidate_rates = steps.withColumn(
        "rate", remaining_budget / F.sum("weight").over(desc_window)
    )
    return candidate_rates.groupBy("family").agg(F.max("rate").alias("rate"))


def _with_partial_epoch_cutoffs(
    plan: DataFrame, doc_sizes: DataFrame, seed: int, max_leaf_rows: int
) -> DataFrame:
    """Add `end`, the sampling key at which a leaf's partial epoch reaches `rest` tokens, or null if `rest` is 0.

    Uses radix selection to avoid sorting a whole leaf. Each pass sums tokens by the next digit of the sampling key
    and keeps the bucket that contains the cutoff. The last pass has a few hundred documents left and uses full keys.
    """
    digits = max(0, math.ceil(math.log2(max_leaf_rows) / _DIGIT_BITS) - 1)
    shifts = [_ORDER_BITS - _DIGIT_BITS * digit for digit in range(digits + 1)] + [0]
    running_window = (
        Window.partitionBy(*LEVELS)
        .orderBy("end")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    cutoffs = plan.where(F.col("rest") > 0).select(
        *LEVELS, "whole_epochs", "rest", F.lit(0).alias("end")
    )
    for shift, next_shift in zip(shifts, shifts[1:]):
        candidates = lookup_join(doc_sizes, cutoffs, LEVELS, "inner").where(
            F.shiftright(_sampling_key(seed), shift) == F.col("end")
        )
        buckets = candidates.groupBy(
            *LEVELS,
            "whole_epochs",
            "rest",
            F.shiftright(_sampling_key(seed), next_shift).alias("end")
        )
        buckets = buckets.agg(F.sum("n_tokens").alias("tokens"))
        buckets = buckets.withColumn(
            "rest",
            F.col("rest") - F.sum("tokens").over(running_window) + F.col("tokens"),
        )
        cutoffs = materialise(
            buckets.where(F.col("rest").between(1, F.col("tokens"))).drop("tokens")
        )
    return materialise(lookup_join(plan, cutoffs.select(*LEVELS, "end"), LEVELS))


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that orders a document within its leaf's partial epoch."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "whole_epochs", "hash"), 64 - _ORDER_BITS
    )


def _lookup_by_name(
    column: str, values: Mapping[str, str | float], default: str | float
) -> Column:
    if not values:
        return F.lit(default)
    return F.coalesce(
        F.create_map(*map(F.lit, chain.from_iterable(values.items())))[F.col(column)],
        F.lit(default),
    )
