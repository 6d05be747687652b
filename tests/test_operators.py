"""Test the skew-safe operators against native Spark and brute-force results."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import to_multiset, make_df, get_physical_plan
from tunetill.operators import baskets, graphs, ranking, skew
from tunetill.operators.similarity import likely_similar_sets, similar_sets
from tunetill.session import settings
from tunetill.sources.scratch import checkpoint


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    """Force large-data code paths on small inputs: many partitions, salting and no broadcasts."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_SAMPLED_ROWS", 5)
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_input_conf):
        yield


def get_largest_partition_share(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [1] * 60 + [None] * 40 + [99] * 40 + list(range(20))
    fact_df = make_df(
        spark, [(key, n % 7) for n, key in enumerate(keys)], "key long, value int"
    )
    dim_df = make_df(
        spark,
        [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d")],
        "key int, s string",
    )
    assert skew.compute_hot_key_fanout(fact_df, ["key"]) is not None
    assert to_multiset(skew.salted_join(fact_df, dim_df, ["key"], how)) == to_multiset(
        fact_df.join(dim_df, "key", how)
    )


def test_salted_join_distributes_hot_key_with_duplicate_rows(spark):
    fact_df = spark.range(0, 30_000, 1, 64).select(
        F.expr("if(id % 2 = 0, 0, id)").alias("id")
    )
    dim_df = spark.range(30_000).distinct()
    assert get_largest_partition_share(fact_df.join(dim_df, "id")) > 0.5
    assert get_largest_partition_share(skew.salted_join(fact_df, dim_df, ["id"])) < 0.25


def test_salted_join_preserves_unhashable_columns(spark):
    fact_df = spark.range(0, 400, 1, 16).selectExpr(
        "0L AS key",
        "struct(array(map('n', id)) AS tags) AS nested",
        "parse_json('1') AS loose",
    )
    joined_df = skew.salted_join(
        checkpoint(fact_df), spark.range(3).toDF("key"), ["key"]
    )
    assert sorted(row.nested.tags[0]["n"] for row in joined_df.collect()) == list(
        range(400)
    )
    assert get_largest_partition_share(joined_df) < 0.5


def test_salted_join_accepts_struct_keys_with_different_nullability(spark):
    fact_df = spark.range(100).selectExpr("struct(0L AS part) AS key")
    dim_df = make_df(spark, [((0,),), ((None,),)], "key struct<part: long>")
    assert skew.salted_join(fact_df, dim_df, ["key"]).count() == 100


def test_salted_key_count_scales_with_shuffle_partitions(spark):
    counts_df = spark.range(1500, numPartitions=1).withColumn("n", F.lit(100))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "2000",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with settings(spark, shuffle_conf):
        fanout = skew.compute_hot_key_fanout(counts_df, ["id"], counted_in="n")
    assert counts_df.filter(fanout > 1).count() == 1500


def test_uniform_keys_are_not_salted_and_right_joins_are_rejected(spark):
    df = spark.range(1000)
    assert skew.compute_hot_key_fanout(df, ["id"]) is None
    with pytest.raises(ValueError):
        skew.salted_join(df, df, ["id"], "right")


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(spark, keys):
    rng = random.Random(1)
    column_values = (
        [None, "a", "b", *["hot"] * 5],
        [None, *range(60)],
        [None, *range(-9, 99)],
    )
    rows = [tuple(map(rng.choice, column_values)) for _ in range(400)]
    df = make_df(spark, rows, "key string, at int, value long")
    value = F.col("value")
    result_df = ranking.with_running_aggregates(
        df,
        keys,
        ["at"],
        count=ranking.running_count(),
        total=ranking.running_sum(value),
        high=ranking.running_max(value),
        low=ranking.reverse_running_min(value),
    )
    asc_window, desc_window = (
        Window.partitionBy(*keys).orderBy(sort_fn("at")) for sort_fn in (F.asc, F.desc)
    )
    window_cols = [
        agg.over(asc_window) for agg in (F.count("*"), F.sum(value), F.max(value))
    ]
    assert to_multiset(result_df) == to_multiset(
        df.select("*", *window_cols, F.min(value).over(desc_window))
    )


def test_running_aggregates_shuffle_small_groups_once(spark, monkeypatch):
    df = spark.range(3000).selectExpr("id % 100 AS key", "id AS at")
    monkeypatch.setattr(ranking, "checkpoint", lambda df: df)
    result_df = ranking.with_running_aggregates(
        df, ["key"], ["at"], place=ranking.running_count()
    )
    assert get_physical_plan(result_df).count("- Exchange") == 1
    assert to_multiset(result_df) == to_multiset(
        [(n % 100, n, n // 100 + 1) for n in range(3000)]
    )


def test_running_aggregates_split_skewed_group_across_partitions(spark):
    df = spark.range(9000).selectExpr(
        "if(id % 3 > 0, NULL, id % 300) AS key", "id AS at"
    )
    result_df = ranking.with_running_aggregates(
        df, ["key"], ["at"], place=ranking.running_count()
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("at"))
    assert to_multiset(result_df) == to_multiset(df.select("*", row_number))
    assert (
        get_largest_partition_share(result_df.filter("key IS NULL AND place > 0")) < 0.6
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df = ranking.with_global_row_number(
        spark.range(500).repartition(7), [F.desc("id")], "position"
    )
    assert to_multiset(numbered_df) == to_multiset((499 - n, n + 1) for n in range(500))
    assert get_largest_partition_share(numbered_df) < 0.25


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    top_df = ranking.top_n_per_group(df, ["key"], [F.desc("id")], 2)
    assert to_multiset(top_df) == to_multiset(
        [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)]
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


@pytest.mark.parametrize(
    "tile_size, long_baskets",
    [(256, 3), (6, 5), (6, 70)],
    ids=["untiled", "masked", "beyond_masks"],
)
@pytest.mark.parametrize("checkpointed", [False, True], ids=["lazy", "checkpointed"])
def test_frequent_itemsets_match_brute_force(
    spark, tile_size, long_baskets, checkpointed
):
    rng, min_support = random.Random(3), 3
    basket_items = [rng.sample(range(12), rng.randint(1, 5)) for _ in range(50)]
    basket_items += [
        rng.sample(range(22), rng.randint(7, 20)) for _ in range(long_baskets)
    ]
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    prepared = baskets.prepare_baskets(
        make_df(spark, rows, "basket int, item int"), min_support, tile_size
    )
    if checkpointed:
        prepared = baskets.checkpoint_baskets(prepared)
    pairs_df = baskets.find_frequent_pairs(prepared).checkpoint()
    for size, itemsets_df in (
        (2, pairs_df),
        (3, baskets.find_frequent_triples(prepared, pairs_df)),
    ):
        counts = Counter(
            itemset
            for items in basket_items
            for itemset in itertools.combinations(sorted(items), size)
        )
        actual = [
            (*sorted(row[f"item_{n + 1}"] for n in range(size)), row.n_baskets)
            for row in baskets.with_items(itemsets_df, prepared).collect()
        ]
        assert to_multiset(actual) == to_multiset(
            (*itemset, n) for itemset, n in counts.items() if n >= min_support
        )


def test_largest_baskets_are_counted_without_expansion(spark):
    items_df = spark.range(40_000).select(F.col("id").alias("item"))
    memberships_df = items_df.withColumn(
        "basket", F.explode(F.expr("array(-1, -2, item div 2)"))
    )
    prepared = baskets.prepare_baskets(memberships_df, min_support=3)
    assert prepared.members.filter("basket < 0").isEmpty()
    assert to_multiset(baskets.find_frequent_pairs(prepared).select("n_baskets")) == {
        (3,): 20_000
    }


@pytest.mark.parametrize("threshold", [0.4, 0.75])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(4)
    sets = [
        {0, *rng.choices(range(40), range(40, 0, -1), k=rng.randint(1, 14))}
        for _ in range(150)
    ]
    sets += [
        sets[0],
        set(range(900)),
        set(range(100, 1000)),
        {50, 51, 52, 53},
        set(range(50, 60)),
    ]
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in itertools.combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= 3
        and len(set_a & set_b) / len(set_a | set_b) >= threshold
    ]
    rows = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    memberships_df = make_df(spark, rows, "owner int, element int")
    assert to_multiset(
        similar_sets(memberships_df, threshold, min_size=3)
    ) == to_multiset(expected)
    approx_pairs = to_multiset(
        likely_similar_sets(memberships_df, threshold, min_size=3)
    )
    assert approx_pairs <= to_multiset(expected) and len(approx_pairs) >= 0.95 * len(
        expected
    )


def test_page_rank_handles_hub_rank_sink_and_dangling_nodes(spark):
    num_nodes = 60
    edges = [(0, n, 1) for n in range(1, 50)] + [(n, 0, 2) for n in range(1, 40)]
    edges += [(1, 55, 1), (55, 56, 1), (56, 55, 1)]
    weights = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        weights[src, dst] = weight
    weights[weights.sum(axis=1) == 0] = 1
    damped_transition = 0.85 * (weights / weights.sum(axis=1, keepdims=True)).T
    expected = np.linalg.solve(
        np.eye(num_nodes) - damped_transition, np.full(num_nodes, 0.15 / num_nodes)
    )
    scores_df = graphs.page_rank(
        spark.range(num_nodes), make_df(spark, edges, "src long, dst long, weight long")
    )
    assert dict(scores_df.collect()) == pytest.approx(
        dict(enumerate(expected)), rel=0.01
    )


def test_connected_components_on_long_paths_and_star_graph(spark):
    shuffled_ids = random.Random(6).sample(range(1000, 1100), 100)
    edges = [(n, n + 1) for n in range(99)] + list(zip(shuffled_ids, shuffled_ids[1:]))
    edges += [(2100, n) for n in range(2000, 2100)] + [(5000, 5000)]
    expected = [(n, 0) for n in range(1, 100)] + [(n, 1000) for n in range(1001, 1100)]
    expected += [(n, 2000) for n in range(2001, 2101)]
    assert to_multiset(
        graphs.connected_components(make_df(spark, edges, "src long, dst long"))
    ) == to_multiset(expected)


def test_label_propagation_converges_on_cliques_and_isolated_pair(spark):
    cliques = [range(5), range(5, 10), range(20, 22)]
    edges = [
        (a, b, 1.0) for clique in cliques for a, b in itertools.permutations(clique, 2)
    ]
    edges += [(4, 5, 0.5), (5, 4, 0.5)]
    labels_df = graphs.label_propagation(
        make_df(spark, edges, "src int, dst int, weight double")
    )
    communities = (
        labels_df.groupBy("label").agg(F.sort_array(F.collect_list("id"))).collect()
    )
    assert sorted(row[1] for row in communities) == [list(clique) for clique in cliques]


def test_broadcast_label_propagation_avoids_label_shuffle_and_matches_join_fallback(
    spark, monkeypatch
):
    rng = random.Random(1)
    pairs = [
        (a, b)
        for a, b in itertools.combinations(range(24), 2)
        if a == 0 or a // 4 == b // 4
    ]
    edges = [(f"n{a}", f"n{b}", rng.choice([1.0, 2.0]) if a else 0.1) for a, b in pairs]
    symmetric_edges = edges + [(b, a, weight) for a, b, weight in edges]
    edges_df = make_df(spark, symmetric_edges, "src string, dst string, weight double")
    plans = []

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(graphs, "checkpoint", record_plan_and_checkpoint)
    labels = to_multiset(graphs.label_propagation(edges_df))
    assert len(labels) == 24 and len({label for _, label in labels}) >= 6
    assert plans and not re.search(r"hashpartitioning\([^)]*label", "".join(plans))
    monkeypatch.setattr(graphs, "MAX_BROADCAST_LABELS", 0)
    assert to_multiset(graphs.label_propagation(edges_df)) == labels
