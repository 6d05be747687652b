"""Canopy blocking: overlapping groups of sets such that every similar pair shares a group.

Unrelated texts are all at a Jaccard distance near 1 from each other and from any pivot, so the
triangle inequality cannot prune them. Canopies separate them first, and give the metric join
initial partitions in which distances are informative. There are no false negatives.

This follows from the pigeonhole principle (Arasu, Ganti and Kaushik, 2006). Each set is hashed into
buckets, with one signature per bucket. A differing shingle changes only one bucket, so two similar
sets differ in at most a known number of signatures, stored in the ``allowance`` column.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetill.llm.shingles import mix64, shingle_set, text_bytes, unpacked
from tunetill.operators.skew import compute_hot_key_fanout, join_with_fanout
from tunetill.sources.scratch import materialize

# Buckets per allowed difference. More buckets produce more rows but filter more selectively.
_COARSE, _FINE = Fraction(5, 4), Fraction(3)
_SIGNATURE_SCHEMA = (
    "id long, tier int, tiers int, allowance int, signatures array<long>"
)
_SETS_PER_BATCH = 256


def find_isolated_ids(
    docs: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return the ids of documents that have too many unique signatures to have a near-duplicate.

    ``docs`` has columns (doc_id, text). The result is only guaranteed for ids that occur once.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            shingle_sets = (
                shingle_set(text.as_py(), shingle_size) for text in batch["text"]
            )
            yield _build_signature_batch(
                batch["doc_id"], shingle_sets, threshold, _COARSE
            )

    encoded_docs = docs.select("doc_id", text_bytes("text").alias("text"))
    signatures = _explode_signatures(
        encoded_docs.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA)
    )
    group_cols = ["id", "tier", "tiers", "allowance"]
    signature_counts = signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), *[F.min(name).alias(name) for name in group_cols]
    )
    unique_counts = signature_counts.filter("holders = 1").groupBy(*group_cols).count()
    isolated_tier_counts = (
        unique_counts.filter("count > allowance").groupBy("id", "tiers").count()
    )
    return isolated_tier_counts.filter("count = tiers").select("id")


def canopies(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (id, canopies) for the (id, shingles) rows that may have a near-duplicate.

    Uses prefix filtering: two similar sets share one of their ``allowance + 1`` rarest signatures,
    so common boilerplate does not group unrelated texts. A signature's canopy is labelled with the
    minimum id that has the signature, then merged into the overlapping canopy with the lowest id.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            yield _build_signature_batch(
                batch["id"], map(unpacked, batch["shingles"]), threshold, _FINE
            )

    signature_arrays = shingle_sets.select("id", "shingles").mapInArrow(
        compute_signatures, _SIGNATURE_SCHEMA
    )
    signatures = _explode_signatures(
        signature_arrays.withColumn("parts", F.size("signatures"))
    )
    shared_signatures = signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("id").alias("canopy")
    )
    shared_signatures = materialize(
        shared_signatures.filter("holders > 1"), "shared_signatures"
    )
    fanout = compute_hot_key_fanout(
        shared_signatures, ["signature"], counted_in="holders"
    )
    ranked = (
        join_with_fanout(signatures, shared_signatures, ["signature"], fanout)
        .groupBy("id", "tier", "allowance", "parts")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("holders", "signature", "canopy"))
            ).alias("own")
        )
    )
    # Unique signatures are the rarest, so they count towards the prefix length.
    prefix_length = F.col("allowance") + 1 - (F.col("parts") - F.size("own"))
    prefix = F.array_distinct(
        F.slice("own.canopy", 1, F.greatest(prefix_length, F.lit(0)))
    )
    members = ranked.select("id", prefix.alias("rarest")).select(
        "id", F.explode("rarest").alias("canopy"), F.array_min("rarest").alias("to")
    )
    merged = _merge_canopies(materialize(members, "canopy_members"))
    merged = _merge_canopies(
        merged.withColumn("to", F.min("canopy").over(Window.partitionBy("id")))
    )
    return merged.groupBy("id").agg(
        F.sort_array(F.collect_set("canopy")).alias("canopies")
    )


def signatures_by_tier(
    shingles: np.ndarray, threshold: Fraction, buckets_per_diff: Fraction
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (tier, allowance, signatures) for each size tier in which a set could have a match.

    A pair is compared in tier k if its larger set has more than 2**(k-1) and at most 2**k shingles.
    All sets in a tier are hashed into the same number of buckets.
    """
    size, (numerator, denominator) = len(shingles), threshold.as_integer_ratio()
    if size == 0:
        return

    def max_differences(combined_size: int) -> int:
        return combined_size * (denominator - numerator) // (denominator + numerator)

    max_match_size = size * denominator // numerator
    for tier in range((size - 1).bit_length(), (max_match_size - 1).bit_length() + 1):
        num_buckets = int(buckets_per_diff * max_differences(2 * 2**tier)) + 1
        signatures = mix64(
            np.arange(num_buckets, dtype=np.uint64) + np.uint64(tier << 48)
        )
        np.add.at(
            signatures, (shingles % np.uint64(num_buckets)).astype(np.intp), shingles
        )
        yield tier, max_differences(
            size + min(2**tier, max_match_size)
        ), signatures.view(np.int64)


def _build_signature_batch(
    ids: pa.Array,
    shingle_sets: Iterable[np.ndarray],
    threshold: Fraction,
    buckets_per_diff: Fraction,
) -> pa.RecordBatch:
    rows = []
    for set_id, shingles in zip(ids.to_pylist(), shingle_sets):
        tiers = list(signatures_by_tier(shingles, threshold, buckets_per_diff))
        rows += [
            (set_id, tier, len(tiers), max_diffs, sigs)
            for tier, max_diffs, sigs in tiers
        ]
    int_fields = dict.fromkeys(["tier", "tiers", "allowance"], pa.int32())
    fields = {"id": pa.int64(), **int_fields, "signatures": pa.list_(pa.int64())}
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _SETS_PER_BATCH):
            yield batch.slice(start, _SETS_PER_BATCH)


def _explode_signatures(df: DataFrame) -> DataFrame:
    return df.withColumn("signature", F.explode("signatures")).drop("signatures")


def _merge_canopies(members: DataFrame) -> DataFrame:
    """Return (id, canopy) with each canopy relabelled to the minimum ``to`` of its members.

    Relabelling whole canopies never separates a pair, and avoids comparing the same
    near-duplicates in dozens of canopies.
    """
    labels = members.groupBy("canopy").agg(
        F.min("to").alias("to"), F.count("*").alias("members")
    )
    labels = materialize(labels, "canopy_names")
    fanout = compute_hot_key_fanout(labels, ["canopy"], counted_in="members")
    relabelled = join_with_fanout(
        members.select("id", "canopy"), labels, ["canopy"], fanout
    )
    return relabelled.select("id", F.col("to").alias("canopy"))
