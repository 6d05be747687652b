import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, make_df
from tunetill.llm.impact_search import (
    Shard,
    build_impact_index,
    quantise_embeddings,
    search_impact_index,
)


def reference_top_k(vectors, query_id, k):
    scores = {
        vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    return sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]


def build_shard(vectors):
    vector_array = pa.array(vectors, pa.list_(pa.int64()))
    shard = Shard.of(
        pa.table({"vec_id": range(len(vector_array)), "vector": vector_array})
    )
    return Shard.from_row(shard.as_row(0))


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    matrix = np.random.default_rng(15).integers(-90, 90, (1500, 16))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist())) | {
        -50: [],
        -100: [0] * 16,
        -150: [500, -3],
    }
    vectors_df = with_conflicting_columns(
        make_df(spark, vectors.items(), "vec_id long, v array<long>")
    )
    vectors_df = vectors_df.withColumn("vector", vectors_df.v)
    index_df = build_impact_index(vectors_df, shard_postings=30_000)
    assert index_df.count() == 4
    hits_df = search_impact_index(
        index_df, vectors_df.filter("vec_id % 50 = 0"), k=5, block_queries=12
    )
    assert to_multiset(hits_df) == to_multiset(
        (query_id, rank, *hit)
        for query_id in vectors
        if query_id % 50 == 0
        for rank, hit in enumerate(reference_top_k(vectors, query_id, 5), start=1)
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(-300, 300), max_size=4), min_size=1, max_size=150),
    st.integers(1, 3),
    st.sampled_from([1, 10**6]),
)
def test_shard_search_is_exact_for_arbitrary_vectors(vectors, k, scale):
    vectors = [[scale * x + x % 2 for x in vector] for vector in vectors]
    shard = build_shard(vectors)
    hits, _ = shard.search(shard.ids[:3], shard.vectors[:3], k)
    vectors_by_id = dict(enumerate(vectors))
    expected = [
        (query_id, *hit)
        for query_id in shard.ids[:3]
        for hit in reference_top_k(vectors_by_id, query_id, k)
    ]
    assert to_multiset(np.concatenate(hits)) == to_multiset(expected)


def test_early_termination_skips_low_impact_segments():
    rng = np.random.default_rng(16)
    centroids = rng.normal(0, 30, (300, 64)).repeat(10, axis=0)
    shard = build_shard(
        list((centroids + rng.normal(0, 3, centroids.shape)).astype(int))
    )
    impacts = [abs(impact) for impact, _ in shard.segments]
    assert impacts == sorted(impacts, reverse=True)
    hits, segments_read = shard.search(shard.ids[::100], shard.vectors[::100], 5)
    segment_sizes = [len(postings) for _, postings in shard.segments]
    assert sum(segment_sizes[:segments_read]) < 0.6 * sum(segment_sizes)
    vectors = dict(enumerate(shard.vectors.tolist()))
    for query_hits in hits:
        assert list(map(tuple, query_hits[:, 1:])) == reference_top_k(
            vectors, query_hits[0, 0], 5
        )


def test_quantisation_drops_invalid_embeddings(spark):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [0.1]),
        (2, [0.2]),
        (3, []),
        (4, None),
    ]
    rows += [(5, [1.0, None]), (6, [math.nan]), (7, [-math.inf]), (None, [1.0])]
    embeddings_df = with_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<float>")
    )
    assert dict(quantise_embeddings(embeddings_df).collect()) == {
        1: [128, -1],
        2: [51],
        3: [],
    }


def test_search_raises_on_int64_score_overflow():
    shard = build_shard([[2**40], [2**40]])
    with pytest.raises(OverflowError):
        shard.search(shard.ids, shard.vectors, 1)
