"""Build training batches within a token budget, using length bucketing to minimise padding."""

import itertools
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetill.llm.memory import use_small_batches
from tunetill.operators.ranking import with_global_row_number
from tunetill.sources.scratch import materialize


@dataclass(frozen=True)
class BatchingConfig:
    """Limits on sequence length, padded tokens per batch and bucket count, plus a shuffle seed."""

    max_length: int = 4096
    token_budget: int = 65_536
    buckets: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not (1 <= self.max_length <= self.token_budget and self.buckets >= 1):
            raise ValueError(
                "There must be a bucket, and the longest sequence must fit the budget"
            )


def pack_into_buckets(
    docs: DataFrame, length: Column, config: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Assign each sequence in ``docs`` to a batch slot. ``length`` is a row's token count.

    Documents longer than ``max_length`` are split into several sequences without truncation. The
    result has one row per sequence: its ``doc_id``, ``copy``, token offset ``start`` and
    ``n_tokens``, then its ``bucket``, that bucket's ``padded_length``, its ``batch_id`` and its
    ``slot`` in the batch. Sequences are shuffled by ``seed`` within their bucket, and every batch
    except a bucket's last holds as many padded sequences as fit in ``token_budget``.

    Rows with no tokens or a null length are returned with a null batch assignment. Rows with the
    same id and length are all packed and numbered in ``copy``; null ids are treated like any
    other. Other columns are ignored.
    """
    doc_lengths = docs.select(
        "doc_id", F.greatest(length.cast("long"), F.lit(0)).alias("total")
    )
    return _placed(_split_into_sequences(doc_lengths, config.max_length), config)


def build_padded_batches(
    docs: DataFrame,
    tokens: Column,
    pad_id: int,
    config: BatchingConfig = BatchingConfig(),
) -> DataFrame:
    """Return (batch_id, doc_ids, lengths, input_ids), batched as in :func:`pack_into_buckets`.

    ``tokens`` is an array of token ids, with null treated as empty. ``input_ids`` has one row per
    slot, padded to the bucket length. Unlike planning the batches alone, this shuffles every token.
    """
    doc_tokens = docs.select("doc_id", tokens.alias("tokens")).withColumn(
        "total", F.zeroifnull(F.array_size("tokens")).cast("long")
    )
    token_slice = F.slice(
        "tokens", (F.col("start") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    packed = _placed(
        _split_into_sequences(doc_tokens, config.max_length).withColumn(
            "tokens", token_slice
        ),
        config,
    )
    padding = F.array_repeat(
        F.lit(pad_id), F.expr("padded_length - n_tokens").cast("int")
    )
    slot = F.struct(
        "slot", "doc_id", "n_tokens", F.concat("tokens", padding).alias("ids")
    )
    return (
        packed.filter("batch_id IS NOT NULL")
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list(slot)).alias("slots"))
        .select("batch_id", "slots.doc_id", "slots.n_tokens", "slots.ids")
        .toDF("batch_id", "doc_ids", "lengths", "input_ids")
    )


def find_optimal_boundaries(
    histogram: Mapping[int, int], num_buckets: int
) -> list[int]:
    """Return up to ``num_buckets`` ascending bucket upper bounds that minimise total padding.

    ``histogram`` maps each length to its sequence count. In the DP table, ``cost[b, j]`` is the
    minimum padded token count for the j shortest lengths in b buckets. The last bucket starts
    after some i < j and pads all its sequences to the j-th length.
    """
    lengths = sorted(histogram)
    num_buckets = min(num_buckets, len(lengths))
    cumulative_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.int64
    )
    cost = np.full((num_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    starts = np.zeros(cost.shape, dtype=int)
    for end, boundary in enumerate(lengths, start=1):
        candidate_costs = cost[:-1, :end] + boundary * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        cost[1:, end], starts[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)

    boundaries, end = [], len(lengths)
    for remaining in range(num_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = starts[remaining, end]
    return boundaries[::-1]


def _split_into_sequences(docs: DataFrame, max_length: int) -> DataFrame:
    """Explode documents into sequences, replacing ``total`` with (copy, start, n_tokens)."""
    total, start = F.col("total"), F.col("start")
    starts = F.sequence(F.lit(0), F.greatest(total - 1, F.lit(0)), F.lit(max_length))
    return (
        docs.groupBy(*docs.columns)
        .count()
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
        .withColumn("start", F.explode(starts))
        .withColumn("n_tokens", F.least(total - start, F.lit(max_length)))
        .drop("total", "count")
    )


def _placed(sequences: DataFrame, config: BatchingConfig) -> DataFrame:
    """Add (bucket, padded_length, batch_id, slot) using each sequence's rank in a global sort."""
    use_small_batches(sequences.sparkSession)
    sequences = materialize(sequences, "sequences")
    non_empty = sequences.filter("n_tokens > 0")
    # The histogram has at most max_length rows, regardless of corpus size.
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, config.buckets)
    bucket_sizes = [
        sum(count for length, count in histogram.items() if low < length <= high)
        for low, high in zip([0, *boundaries], boundaries)
    ]
    batch_sizes = [config.token_budget // boundary for boundary in boundaries]
    batch_counts = [
        math.ceil(size / batch_size)
        for size, batch_size in zip(bucket_sizes, batch_sizes)
    ]

    def get_bucket_value(values: list[int]) -> Column:
        return F.lit(values).cast("array<long>")[F.col("bucket")]

    def get_bucket_offset(values: list[int]) -> Column:
        return get_bucket_value([0, *itertools.accumulate(values)])

    bucket = sum(
        ((F.col("n_tokens") > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    shuffle_key = F.xxhash64(F.lit(config.seed), "doc_id", "copy", "start", "n_tokens")
    sort_keys = ["bucket", shuffle_key, *sequences.columns]
    ranked = with_global_row_number(
        non_empty.withColumn("bucket", bucket), sort_keys, "position"
    )
    index_in_bucket = F.col("position") - 1 - get_bucket_offset(bucket_sizes)
    batch_size = get_bucket_value(batch_sizes)
    packed = ranked.select(
        *sequences.columns,
        "bucket",
        get_bucket_value(boundaries).alias("padded_length"),
        (
            get_bucket_offset(batch_counts)
            + F.call_function("div", index_in_bucket, batch_size)
        ).alias("batch_id"),
        (index_in_bucket % batch_size).alias("slot"),
    )
    return packed.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )
