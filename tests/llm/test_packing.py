import itertools
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import documents, prose, with_conflicting_columns
from tests.support import to_multiset, make_df
from tunetill.llm.packing import (
    BatchingConfig,
    find_optimal_boundaries,
    pack_into_buckets,
    build_padded_batches,
)
from tunetill.llm.tokens import load_encoding, read_ranks, token_count, token_ids


def count_padded_tokens(histogram, boundaries):
    return sum(
        n * min(boundary for boundary in boundaries if boundary >= length)
        for length, n in histogram.items()
    )


def pack(spark, rows, partitions=3, seed=0):
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, n long")
    ).repartition(partitions)
    config = BatchingConfig(max_length=100, token_budget=400, buckets=4, seed=seed)
    return pack_into_buckets(docs, F.col("n"), config)


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimise_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = itertools.combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    min_tokens = min(
        count_padded_tokens(histogram, [*candidate, max_length])
        for candidate in candidates
    )
    boundaries = find_optimal_boundaries(histogram, num_buckets)
    assert (
        len(boundaries) <= num_buckets
        and count_padded_tokens(histogram, boundaries) == min_tokens
    )


def test_packs_all_tokens_into_full_batches_within_budget(spark):
    rng = random.Random(17)
    sizes = {
        doc_id: 30 if doc_id % 3 == 0 else rng.randint(1, 350) for doc_id in range(900)
    }
    rows = pack(spark, sizes.items()).collect()
    assert to_multiset(
        (row.doc_id, row.start, row.n_tokens) for row in rows
    ) == to_multiset(
        (doc_id, start, min(100, size - start))
        for doc_id, size in sizes.items()
        for start in range(0, size, 100)
    )
    boundaries = find_optimal_boundaries(Counter(row.n_tokens for row in rows), 4)
    batches = defaultdict(list)
    for row in rows:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == count_padded_tokens({row.n_tokens: 1}, boundaries)
        )
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_lengths = []
    for batch_rows in batches.values():
        (length,) = {row.padded_length for row in batch_rows}
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert len(batch_rows) * length <= 400
        partial_batch_lengths += [length] * (len(batch_rows) < 400 // length)
    assert len(partial_batch_lengths) == len(set(partial_batch_lengths))
    assert to_multiset(pack(spark, sizes.items(), partitions=7)) == to_multiset(rows)
    assert to_multiset(pack(spark, sizes.items(), seed=1)) != to_multiset(rows)


def test_preserves_empty_null_and_duplicate_rows(spark):
    packed_df = pack(spark, [(1, 0), (2, None), (None, 5), (3, 5), (3, 5)])
    assert to_multiset(
        packed_df.select("doc_id", "copy", "n_tokens", "batch_id")
    ) == to_multiset(
        [(1, 0, 0, None), (2, 0, 0, None), (None, 0, 5, 0), (3, 0, 5, 0), (3, 1, 5, 0)]
    )


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError):
        BatchingConfig(max_length=10, token_budget=9)


def test_padded_batches_match_plan_and_decode_to_original_texts(spark):
    rng = random.Random(24)
    encoding = load_encoding(read_ranks())
    texts = {key: prose(rng, rng.randint(1, 60)) + " é🙂" for key in range(50)}
    docs = documents(spark, [*texts.items(), (50, None)])
    config = BatchingConfig(40, 160, 3)
    plan = sorted(
        pack_into_buckets(docs, token_count("text"), config).dropna().collect()
    )
    batches = sorted(
        build_padded_batches(docs, token_ids("text"), -1, config).collect()
    )
    assert sum(len(batch.input_ids) for batch in batches) == len(plan)
    tokens_by_doc = defaultdict(list)
    for row in plan:
        doc_id, length, ids = (column[row.slot] for column in batches[row.batch_id][1:])
        assert ids[length:] == [-1] * (row.padded_length - row.n_tokens)
        tokens_by_doc[doc_id] += ids[:length]
    assert {key: encoding.decode(ids) for key, ids in tokens_by_doc.items()} == texts


def test_per_word_token_count_matches_full_text_tokenization(spark):
    encoding = load_encoding(read_ranks())
    rng = random.Random(18)
    fragments = [" ", "  ", "\n", "\t", "\xa0", "\x1c", "the", "it's", "'", "é🙂", "42"]
    fragments.append("<|endoftext|>")
    texts = ["".join(rng.choices(fragments, k=size % 25)) for size in range(1000)]
    texts += [None, "many words " * 100_000]
    counts_df = documents(spark, enumerate(texts)).select("doc_id", token_count("text"))
    expected = [len(encoding.encode_ordinary(text or "")) for text in texts]
    assert [count for _, count in sorted(counts_df.collect())] == expected
