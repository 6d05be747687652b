import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, random_words
from tests.support import to_multiset
from tunetill.llm import metric_join, voronoi
from tunetill.llm.canopies import signatures_by_tier
from tunetill.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from tunetill.llm.shingles import pack_shingle_sets, mix64, shingle_set

THRESHOLDS = st.sampled_from(
    [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)


def reference_shingles(text, width):
    words = tuple((text or "").encode().lower().split())
    return {words[i : i + width] for i in range(max(len(words) - width + 1, 1))} - {()}


def reference_similar_pairs(sets, threshold):
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    }


def reference_groups(texts, width, threshold):
    sets = [reference_shingles(text, width) for text in texts]
    edges, group_ids = reference_similar_pairs(sets, threshold), list(range(len(texts)))
    for edge in edges:
        low, high = sorted(group_ids[node] for node in edge)
        group_ids = [low if group_id == high else group_id for group_id in group_ids]
    degrees = Counter(itertools.chain(*edges))
    return [(i, len(sets[i]), group_ids[i], degrees[i]) for i in range(len(texts))]


def generate_mixed_texts(seed):
    """Generate texts with varying degrees of overlap.

    Includes unrelated texts, texts that share a passage, exact duplicates, a dense cluster of
    near-duplicates and a long chain of overlapping sliding windows.
    """
    rng = random.Random(seed)

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = random_words(rng, 1)
        return words

    passage, cluster_words, chain_words = (
        random_words(rng, size) for size in (70, 128, 1200)
    )
    texts = [random_words(rng, rng.randrange(60)) for _ in range(60)]
    texts += [passage + random_words(rng, rng.randrange(40)) for _ in range(60)]
    texts += [cluster_words] * 150 + [
        apply_random_edits(cluster_words, rng.randint(1, 3)) for _ in range(80)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 1100, 5)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def hashed(elements):
    return np.sort(mix64(np.array(sorted(elements), dtype=np.uint64)))


def test_groups_match_brute_force(spark):
    texts = generate_mixed_texts(11) + [
        None,
        "",
        " \n",
        "A b",
        "a\tB",
        "É x y z",
        "é x y z",
    ]
    texts += ["a b c d e f g h i j k l", "a b c d e f g h i j k", "a b c d e f g h i j"]
    groups_df = find_near_duplicate_groups(documents(spark, enumerate(texts)), 3, 0.9)
    assert sorted(map(tuple, groups_df.collect())) == reference_groups(texts, 3, 0.9)


def test_small_tasks_find_each_pair_exactly_once(spark):
    texts = generate_mixed_texts(12)
    docs = documents(spark, enumerate(texts))
    pairs_df, members_df = find_near_duplicate_pairs(docs, 5, 0.8, task_shingles=10_000)
    sets = [reference_shingles(text, 5) for text in texts]
    canonical_by_id = {
        i: sets.index(shingles) for i, shingles in enumerate(sets) if shingles
    }
    assert dict(members_df.collect()) == canonical_by_id
    similarities = reference_similar_pairs(sets, 0.8)
    canonical_ids = set(canonical_by_id.values())
    assert to_multiset(pairs_df) == to_multiset(
        (*pair, similarities[pair])
        for pair in similarities
        if canonical_ids.issuperset(pair)
    )


def test_pivots_split_large_region_recursively_with_single_canopy(spark, monkeypatch):
    levels = []
    original_split = metric_join.MetricJoin._split

    def spy_on_split(join, large_regions, sets, level):
        levels.append(level)
        return original_split(join, large_regions, sets, level)

    def assign_single_canopy(sets, threshold):
        return sets.selectExpr("id", "array(0L) AS canopies")

    monkeypatch.setattr(metric_join, "canopies", assign_single_canopy)
    monkeypatch.setattr(metric_join.MetricJoin, "_split", spy_on_split)
    texts = generate_mixed_texts(13)
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), 3, 0.9, task_shingles=25_000
    )
    assert sorted(map(tuple, groups_df.collect())) == reference_groups(texts, 3, 0.9)
    assert len(levels) > 1


def test_clique_with_outliers_matches_brute_force(spark):
    rng = random.Random(25)
    base_words = [f"w{i}" for i in range(200)]

    def make_variant(num_edits):
        edit_positions = rng.sample(range(200), num_edits)
        return " ".join(
            "edit" if i in edit_positions else word for i, word in enumerate(base_words)
        )

    texts = [make_variant(rng.choice([1, 1, 1, 2, 3, 4])) for _ in range(250)]
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), 3, 0.9, task_shingles=20_000
    )
    assert sorted(map(tuple, groups_df.collect())) == reference_groups(texts, 3, 0.9)


def test_large_clique_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    def fail_if_called(*args):
        raise AssertionError("Two members of the clique were compared")

    monkeypatch.setattr(metric_join, "join_region", fail_if_called)
    base_text = " ".join(f"w{i}" for i in range(60))
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{base_text} ', id) AS text"
    )
    groups_df = find_near_duplicate_groups(docs, 3, 0.9)
    assert to_multiset(groups_df.drop("doc_id")) == {(59, 0, 19_999): 20_000}


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(14)
    first, second, third = (" ".join(random_words(rng, 80)) for _ in range(3))
    long_text = " ".join(random_words(rng, 60_000))
    expected_rows = [
        (1, first),
        (5, None),
        (6, None),
        (7, ""),
        (8, long_text),
        (None, second),
    ]
    expected_rows += [(10, third), (10, "other words"), (11, long_text[:100_000])]
    duplicate_rows = [
        (1, first),
        (2, first.upper()),
        (3, first + " more"),
        (9, long_text + " end"),
    ]
    duplicate_rows += [(None, second), (12, third + " more")]
    deduplicated_df = drop_near_duplicates(
        documents(spark, expected_rows + duplicate_rows)
    )
    assert to_multiset(deduplicated_df) == to_multiset(documents(spark, expected_rows))


@given(st.text("aAbÉ \t\n\x0b\x1c\xa0", max_size=30), st.integers(1, 5))
def test_shingle_set_size_matches_reference(text, width):
    assert len(shingle_set(text.encode(), width)) == len(
        reference_shingles(text, width)
    )


@given(st.integers(1, 300), st.integers(0, 70), st.integers(0, 70), THRESHOLDS)
def test_similar_sets_stay_within_signature_mismatch_limit(
    overlap, left, right, threshold
):
    max_difference = int(overlap / threshold) - overlap
    left, right = min(left, max_difference), min(
        right, max_difference - min(left, max_difference)
    )
    a, b = (
        {
            tier: rest
            for tier, *rest in signatures_by_tier(
                hashed(elements), threshold, Fraction(5, 4)
            )
        }
        for elements in (range(left + overlap), range(left, left + overlap + right))
    )
    tier = (overlap + max(left, right) - 1).bit_length()
    for (max_mismatches, signatures), (_, other_signatures) in itertools.permutations(
        [a[tier], b[tier]]
    ):
        assert (
            len(set(signatures) - set(other_signatures))
            <= max_mismatches
            < len(signatures)
        )


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.tuples(st.integers(0, 90), st.integers(1, 40)), min_size=40), THRESHOLDS
)
def test_join_region_emits_each_pair_once_for_owned_rows(intervals, threshold):
    sets = [set(range(start, start + size)) for start, size in intervals]
    members = np.arange(len(sets))
    matches = voronoi.join_region(
        list(map(hashed, sets)), members[1::2], members, threshold
    )
    actual_pairs = sorted(
        (row, neighbour) for row, neighbours, _ in matches for neighbour in neighbours
    )
    assert actual_pairs == [
        pair for pair in reference_similar_pairs(sets, threshold) if pair[0] % 2
    ]


def test_windows_do_not_overlap_for_distant_clusters():
    sets = [
        hashed(range(1000 * (i % 4) + i // 4, 1000 * (i % 4) + 100)) for i in range(40)
    ]
    cells, windows = voronoi.assign_cells(sets, sets[:3], Fraction(9, 10))
    assert cells.tolist() == [0, 1, 2, 3] * 10
    assert windows.sum() == len(sets)


def test_shingle_sets_are_deduplicated_across_batches_within_partition(spark):
    skewed_df = spark.range(0, 50_000, 1, 2).selectExpr(
        "if(id = 7, 'other', 'A b  c') AS text"
    )
    assert to_multiset(pack_shingle_sets(skewed_df, 2).select("size")) == {
        (2,): 2,
        (1,): 1,
    }
