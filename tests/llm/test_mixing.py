import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, make_df
from tunetill.llm.mixing import (
    cycling_weights,
    fit_budget,
    mix_sources,
    named_weights,
    plan_mixture,
    compute_source_targets,
)


def make_sized_docs(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, source string, n long")
    )


@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 6), min_size=1, max_size=4),
    st.data(),
)
def test_fit_budget_selects_closest_possible_total(histogram, data):
    lengths, counts = map(np.array, zip(*histogram.items()))
    budget = data.draw(st.integers(0, int(lengths @ counts)))
    totals = [lengths @ choice for choice in itertools.product(*map(range, counts + 1))]
    selected_counts = fit_budget(lengths, counts, budget, seed=0)
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert lengths @ selected_counts == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(0, 20_000, 7)
    lengths[1], counts = 3, 10**10 // (1 + lengths)
    budget = int(0.37 * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget, seed=-1)
    assert lengths @ selected_counts == budget
    assert selected_counts[1:] / counts[1:] == pytest.approx(0.37, abs=0.001)


def test_redistributes_excess_until_no_target_exceeds_epoch_cap(spark):
    sources_df = make_df(
        spark, [(10, 1), (100, 1), (890, 1), (0, 1)], "source_size long, weight double"
    )
    targets_df = compute_source_targets(sources_df, budget_share=1.0, max_epochs=3)
    assert [row.target for row in sorted(targets_df.collect())] == [0, 30, 300, 670]


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(19)
    source_names = (
        ["hot"] * 900 + ["B"] * 300 + ["é"] * 300 + ["tiny"] * 3 + [None] * 300
    )
    rows = [
        (*id_and_source, rng.choice([50, rng.randrange(400)]))
        for id_and_source in enumerate(source_names)
    ]

    def build_plan(partitions, seed=0):
        docs = make_sized_docs(spark, rows).repartition(partitions)
        plan_df = plan_mixture(docs, F.col("n"), cycling_weights([1, 2, 3]), seed=seed)
        return plan_df.select(
            "row.doc_id", "row.source", "size", "source_size", "target", "copies"
        )

    plan_rows = build_plan(2).collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in plan_rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    size_per_weight = (source_sizes.total() - 3 * source_sizes["tiny"]) / 6
    targets = {
        name: size_per_weight * weight
        for name, weight in {"B": 1, "hot": 2, "é": 1, None: 2}.items()
    }
    targets["tiny"] = 3 * source_sizes["tiny"]
    assert sorted(row.doc_id for row in plan_rows) == list(range(len(rows)))
    assert sampled_sizes == {
        source: round(target) for source, target in targets.items()
    }
    for row in plan_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.copies - row.target / row.source_size) < 1
    assert (
        to_multiset(build_plan(7))
        == to_multiset(plan_rows)
        != to_multiset(build_plan(2, seed=1))
    )


def test_mixing_treats_edge_case_rows_as_separate_documents_and_preserves_columns(
    spark,
):
    rows = [(1, "a", 10)] * 6 + [(None, None, 10), (2, None, None), (3, "unwanted", 10)]
    weight_fn = named_weights({"a": 5, None: 3})
    expected = [(1, "a", 10)] * 5 + [(None, None, 10), (2, None, None)] * 3
    assert to_multiset(
        mix_sources(make_sized_docs(spark, rows), F.col("n"), weight_fn)
    ) == to_multiset(make_sized_docs(spark, expected))
