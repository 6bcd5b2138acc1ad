"""Mix sources by target weight, matching each source's token budget as closely as whole documents allow.

Each source is first repeated for as many full epochs as fit in its budget. To fill the remainder, documents are counted
by exact length, a bounded knapsack solver sets a quota for each length, and seeded sampling selects the documents.

The solver receives one row per distinct length in a source, and n tokens allow at most sqrt(2n) distinct lengths.
Sampling ranks documents over range partitions, so a large source or a common length does not cause task skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    xxhash64,
)

from riskframe.llm.documents import document_key, replicate_rows
from riskframe.llm.knapsack import fit_budget
from riskframe.llm.staging import stage
from riskframe.operators.ordering import add_row_numbers, running_totals

QUOTA_SCHEMA = "origin struct<source: string>, length long, source_size long, target double, epochs long, quota long"


@dataclass(frozen=True)
class TokenBudget:
    """Budget of ``share`` times the corpus token count, with at most ``max_epochs`` copies of each document."""

    share: float = 1.5
    max_epochs: int = 2
    seed: int = 42

    def __post_init__(self):
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "the share must not be negative, and max_epochs must be at least 1"
            )


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text.cast("string"), lit(r"\S+")), lit(0))


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle`` round-robin, ordered by source name with nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [], [col("source").asc_nulls_last()]
    )
    weight_index = ((col("sort_pos") - 1) % len(weight_cycle)).cast("int")
    return sources.select(
        "source",
        lit([float(weight) for weight in weight_cycle])[weight_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: TokenBudget = TokenBudget(),
    size: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, the source's ``source_size`` and ``target``, and ``copies``.

    ``weights`` has columns ``source`` and ``weight``. The budget is allocated in proportion to weight. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources. ``size`` is
    an expression for a row's token count and defaults to the word count of its full ``text``.

    Null is treated as a regular source. Sources without a positive weight and documents without tokens get no copies.
    Duplicate rows are sampled together as one longer document. Documents of equal length are ranked by a hash of the
    seed, ID and text, so results are deterministic regardless of partitioning, and IDs may be null. Empty input gives
    an empty result.
    """
    plan = _build_mix_plan(docs, weights, budget, size).select(
        "key.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "copies",
        "n_rows",
    )
    return replicate_rows(plan, "n_rows")


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget: TokenBudget = TokenBudget(),
    size: Column | None = None,
) -> DataFrame:
    """Replicate each row according to its ``copies`` in :func:`plan_mix`, preserving all columns."""
    plan = (
        _build_mix_plan(docs, weights, budget, size)
        .filter("copies > 0")
        .select("key", "origin", "size", "copies")
    )
    keyed_rows = docs.select(*_identity_columns(size), struct("*").alias("row"))
    sampled = keyed_rows.join(stage(plan, "mix-plan"), ["key", "origin", "size"])
    return replicate_rows(sampled.select("row", "copies"), "copies").select("row.*")


def _identity_columns(size: Column | None) -> list[Column]:
    """Return the join key columns. The source is wrapped in an ``origin`` struct to make joins null-safe."""
    size = word_count(col("text")) if size is None else size
    origin = struct(col("source").cast("string").alias("source"))
    return [
        document_key(),
        origin.alias("origin"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    ]


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, budget: TokenBudget, size: Column | None
) -> DataFrame:
    unique_docs = docs.groupBy(*_identity_columns(size)).agg(
        F.count("*").alias("n_rows")
    )
    unique_docs = stage(
        unique_docs.withColumn("length", col("size") * col("n_rows")), "mix-sizes"
    )
    lengths = stage(unique_docs.groupBy("origin", "length").count(), "mix-lengths")

    targets = stage(_compute_source_targets(lengths, weights, budget), "mix-targets")
    quota_inputs = lengths.join(targets, "origin").withColumn(
        "seed", xxhash64(lit(budget.seed), "origin")
    )
    quotas = stage(
        quota_inputs.groupBy("origin").applyInArrow(
            _compute_source_quotas, QUOTA_SCHEMA
        ),
        "mix-quotas",
    )

    ranked = add_row_numbers(
        unique_docs,
        ["origin", "length"],
        [xxhash64(lit(budget.seed), "key"), "key", "size"],
    )
    copies = col("epochs") + (col("sort_pos") <= col("quota")).cast("long")
    return ranked.join(quotas, ["origin", "length"]).withColumn("copies", copies)


def _compute_source_targets(
    lengths: DataFrame, weights: DataFrame, budget: TokenBudget
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets the same tokens per unit of weight, up to its cap."""
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    weights_by_source = valid_weights.groupBy(
        struct(col("source").cast("string").alias("source")).alias("origin")
    )
    source_sizes = lengths.groupBy("origin").agg(
        F.sum(col("length") * col("count")).alias("source_size")
    )
    sources = source_sizes.join(
        weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
        "origin",
        "left",
    )
    sources = sources.fillna({"weight": 0.0}).withColumn(
        "cap", col("source_size") * budget.max_epochs
    )

    # Sort sources by when they reach their cap, and estimate tokens per unit of weight assuming all earlier sources
    # are capped. This never overestimates and is exact for one source, so take the maximum.
    sort_keys = [col("weight") == 0, try_divide("cap", "weight"), "origin"]
    cumulative = running_totals(
        sources, [], sort_keys, ["source_size", "cap", "weight"]
    )
    remaining_tokens = col("total_source_size") * budget.share - (
        col("running_cap") - col("cap")
    )
    remaining_weight = col("total_weight") - col("running_weight") + col("weight")
    tokens_per_weight = (
        cumulative.filter("weight > 0")
        .agg(F.max(try_divide(remaining_tokens, remaining_weight)))
        .first()[0]
        or 0.0
    )
    return cumulative.select(
        "origin",
        "source_size",
        least("cap", col("weight") * tokens_per_weight).alias("target"),
    )


def _compute_source_quotas(lengths: pa.Table) -> pa.Table:
    """For each length in one source, compute the full ``epochs`` and the ``quota`` of documents given an extra copy."""
    lengths = lengths.sort_by("length")
    source = lengths.slice(0, 1).to_pylist()[0]
    length = lengths["length"].to_numpy()
    count = lengths["count"].to_numpy()
    epochs = np.zeros_like(count)
    quota = np.zeros_like(count)
    if source["source_size"]:
        has_tokens = length > 0
        epochs[has_tokens], remainder = divmod(
            round(source["target"]), source["source_size"]
        )
        rng = np.random.default_rng(source["seed"] % 2**64)
        quota[has_tokens] = fit_budget(
            length[has_tokens], count[has_tokens], remainder, rng
        )
    base_table = lengths.select(["origin", "length", "source_size", "target"])
    return base_table.append_column("epochs", [epochs]).append_column("quota", [quota])
