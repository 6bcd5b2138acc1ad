from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from riskframe.llm.knapsack import solve_bounded_knapsack, fit_budget
from riskframe.llm.mixing import (
    TokenBudget,
    mix_documents,
    plan_mix,
    assign_round_robin_weights,
)
from riskframe.llm.queries import source_mix
from tests.llm.corpus import EDGE_CASE_ROWS, words_of
from tests.support import assert_same_rows, collect_sorted_rows


def reference_capped_allocation(sizes, weights, budget_ratio=1.5, max_epochs=2):
    """Allocate the budget by weight, capping sources and redistributing the excess until none exceeds its limit."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (budget_ratio * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        new_caps = {source: max_epochs * sizes[source] for source in uncapped}
        new_caps = {
            source: cap
            for source, cap in new_caps.items()
            if scale * weights[source] > cap
        }
        if not new_caps:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= new_caps


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 200),
)
def test_knapsack_finds_total_closest_to_budget(counts_by_length, budget):
    lengths = np.array(list(counts_by_length))
    counts = np.array(list(counts_by_length.values()))
    selected = solve_bounded_knapsack(lengths, counts, budget, np.random.default_rng(0))
    totals = {
        int(lengths @ choice) for choice in product(*(range(n + 1) for n in counts))
    }
    assert all(selected <= counts) and lengths @ selected == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(3, 30_000, 7)
    counts = np.random.default_rng(0).integers(10**5, 10**7, 4_286)
    budget = int(lengths @ counts) // 3
    selected = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ selected == budget and selected / counts == pytest.approx(
        1 / 3, abs=0.01
    )


def test_query_meets_per_source_targets(spark, medium_dir):
    plan = source_mix(spark, medium_dir).toPandas()
    sources = plan.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    targets = reference_capped_allocation(
        dict(sources["size"]),
        {name: (5, 2, 1)[i % 3] for i, name in enumerate(sources.index)},
    )
    assert dict(sources.target) == pytest.approx(targets) and all(
        sources["size"] == sources.source_size
    )
    assert all(abs(sources.taken - sources.target) <= 0.5) and all(
        plan.taken <= 2 * plan["size"]
    )


def test_edge_case_plan_is_partition_independent_and_matches_mixed_output(
    awkward, many_partitions
):
    weights_df = assign_round_robin_weights(awkward, [5, 2, 1])
    assert_same_rows(
        weights_df.collect(), [("books", 5.0), ("long", 2.0), ("web", 1.0), (None, 5.0)]
    )
    plan_df = plan_mix(awkward, weights_df)
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        plan_mix(awkward.repartition(5), weights_df)
    )
    expected = [
        (doc_id, source, len(words_of(text)))
        for doc_id, text, _, source, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(plan_df.select("doc_id", "source", "size").collect(), expected)

    mixed_rows = mix_documents(awkward, weights_df).collect()
    assert set(map(tuple, mixed_rows)) <= set(EDGE_CASE_ROWS) and all(
        words_of(row.text) for row in mixed_rows
    )
    planned_rows = [
        (row.doc_id, row.size) for row in plan_df.collect() for _ in range(row.copies)
    ]
    assert_same_rows(
        [(row.doc_id, len(words_of(row.text))) for row in mixed_rows], planned_rows
    )


def test_seed_controls_sampling_of_equal_length_documents(
    spark, table, many_partitions
):
    docs_df = spark.range(3_000).selectExpr(
        "id AS doc_id", "'same' AS text", "if(id < 2000, 'hot', 'other') AS source"
    )
    weights_df = table(
        "source string, weight double", [("hot", 1.0), ("other", None), ("absent", 9.0)]
    )
    samples = [
        {
            row.doc_id
            for row in plan_mix(
                docs_df, weights_df, TokenBudget(0.25, seed=seed), lit(4)
            )
            .where("copies > 0")
            .collect()
        }
        for seed in (1, 2)
    ]
    assert (
        len(samples[0]) == len(samples[1]) == 750
        and samples[0] != samples[1]
        and max(samples[0]) < 2_000
    )


def test_handles_empty_input(no_documents):
    assert (
        mix_documents(
            no_documents, assign_round_robin_weights(no_documents, [1])
        ).count()
        == 0
    )
