"""Jaccard set similarity self-joins. Every reported pair is verified, so its metrics are exact.

:func:`similar_sets` finds all pairs using prefix and positional filtering (Xiao, Wang, Lin and Yu,
2008): with elements ordered from rare to common, the prefixes of two similar sets must overlap. At
a low threshold the prefix covers most of each set. :func:`likely_similar_sets` uses MinHash LSH to
compare only sets that collide in a band, at the cost of a few false negatives. In both, a bitmap
signature (Sandes, Teodoro and Melo, 2020) prunes most candidates inside the join, so little more
than the true pairs is shuffled.
"""

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetill.operators.ranking import running_count, with_running_aggregates
from tunetill.operators.skew import (
    compute_hot_key_fanout,
    join_with_fanout,
    salted_join,
)
from tunetill.session import get_shuffle_partitions
from tunetill.sources.scratch import checkpoint

_SIGNATURE_WORDS = 4
_MIN_HASHES = 90
_BAND_WIDTH = 4
# The filters use a slightly lower threshold so that floating-point error cannot drop a pair.
_TOLERANCE_FACTOR = 1 - 1e-9


def similar_sets(
    memberships: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return (owner_a, owner_b, n_shared, jaccard) for all pairs at or above ``threshold``.

    ``memberships`` contains distinct, non-null (owner, element) rows. Owners with fewer than
    ``min_size`` elements are excluded, and ``owner_a < owner_b``.
    """
    ordered = _order_by_rarity(checkpoint(memberships), min_size)
    return _verify_candidates(
        _generate_candidates(ordered, threshold * _TOLERANCE_FACTOR), ordered, threshold
    )


def likely_similar_sets(
    memberships: DataFrame,
    threshold: float,
    min_size: int = 1,
    expected_meetings: float = 8.0,
) -> DataFrame:
    """Approximate :func:`similar_sets` with MinHash LSH, missing pairs that collide in no band.

    The band count is chosen so that a pair exactly at the threshold collides in
    ``expected_meetings`` bands on average. The default misses about 1% of such pairs, and almost
    none with higher similarity.
    """
    memberships = checkpoint(memberships)
    element_hash = F.xxhash64("element")
    minhashes = F.array(
        *[F.min(F.xxhash64(element_hash, F.lit(seed))) for seed in range(_MIN_HASHES)]
    )
    set_summaries = memberships.groupBy("owner").agg(
        F.count("*").alias("size"),
        _signature(element_hash).alias("signature"),
        minhashes.alias("minima"),
    )
    # Bands sample from a shared pool of MinHash values, so each set needs only one aggregation.
    rng = random.Random(0)
    n_bands = math.ceil(expected_meetings / threshold**_BAND_WIDTH)
    bands = [tuple(rng.sample(range(_MIN_HASHES), _BAND_WIDTH)) for _ in range(n_bands)]
    band = F.explode(
        F.expr(f"array({', '.join(f'array{indices}' for indices in bands)})")
    )
    bucket = F.xxhash64(
        *[F.col("minima")[F.col("band")[i]] for i in range(_BAND_WIDTH)]
    )
    banded = checkpoint(set_summaries.filter(F.col("size") >= min_size)).withColumn(
        "band", band
    )
    owner_buckets = banded.select(bucket.alias("bucket"), "owner", "size", "signature")
    other_buckets = owner_buckets.toDF(
        "bucket", "other", "other_size", "other_signature"
    )
    fanout = compute_hot_key_fanout(owner_buckets, ["bucket"])
    # Force a sort-merge join: the optimizer's size estimate ignores that each set explodes into
    # hundreds of rows, so it might broadcast them.
    collisions = join_with_fanout(
        other_buckets, owner_buckets.hint("merge"), ["bucket"], fanout
    )
    return _verify_candidates(
        _prune_candidate_pairs(collisions, threshold * _TOLERANCE_FACTOR),
        memberships,
        threshold,
    )


def _verify_candidates(
    candidates: DataFrame, memberships: DataFrame, threshold: float
) -> DataFrame:
    elements = memberships.select("owner", "element")
    n_shared = F.col("n_shared")
    return (
        salted_join(elements, candidates, ["owner"])
        .join(elements.toDF("other", "element"), ["other", "element"], "left_semi")
        .groupBy("owner", "other", "sizes")
        .agg(F.count("*").alias("n_shared"))
        .select(
            F.least("owner", "other").alias("owner_a"),
            F.greatest("owner", "other").alias("owner_b"),
            n_shared,
            (n_shared / (F.col("sizes") - n_shared)).alias("jaccard"),
        )
        .filter(F.col("jaccard") >= threshold)
    )


def _order_by_rarity(memberships: DataFrame, min_size: int) -> DataFrame:
    """Add the set size, signature and suffix length (``left``) to each membership.

    Elements are ordered rarest first, and the suffix includes the current element.
    """
    set_summaries = memberships.groupBy("owner").agg(
        F.count("*").alias("size"), _signature(F.col("element")).alias("signature")
    )
    frequencies = memberships.groupBy("element").agg(F.count("*").alias("frequency"))
    enriched = join_with_fanout(
        salted_join(memberships, frequencies, ["element"]),
        set_summaries.filter(F.col("size") >= min_size),
        ["owner"],
        compute_hot_key_fanout(memberships, ["owner"]),
    )
    ranked = with_running_aggregates(
        enriched, ["owner"], ["frequency", "element"], place=running_count()
    )
    suffix_length = (F.col("size") - F.col("place") + 1).alias("left")
    return checkpoint(
        ranked.select("element", "owner", "size", suffix_length, "signature")
    )


def _generate_candidates(ordered: DataFrame, threshold: float) -> DataFrame:
    """Return (owner, other, sizes) for pairs passing all filters; ``owner`` has the smaller set."""
    min_overlap_ratio = threshold / (1 + threshold)
    owner_prefixes = ordered.filter(
        F.col("left") >= 2 * min_overlap_ratio * F.col("size")
    )
    other_prefixes = ordered.filter(F.col("left") >= threshold * F.col("size")).toDF(
        "element", "other", "other_size", "other_left", "other_signature"
    )
    repartitioned = other_prefixes.repartition(
        get_shuffle_partitions(ordered.sparkSession), "other", "element"
    )
    prefix_matches = join_with_fanout(
        repartitioned,
        owner_prefixes,
        ["element"],
        compute_hot_key_fanout(other_prefixes, ["element"]),
    )
    positional_filter = F.least("left", "other_left") >= min_overlap_ratio * (
        F.col("size") + F.col("other_size")
    )
    return _prune_candidate_pairs(prefix_matches.filter(positional_filter), threshold)


def _prune_candidate_pairs(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct (owner, other, sizes) rows that pass the size and signature filters."""
    min_overlap_ratio = threshold / (1 + threshold)
    total_size = F.col("size") + F.col("other_size")
    hamming_distance = sum(
        F.bit_count(F.col("signature")[word].bitwiseXOR(F.col("other_signature")[word]))
        for word in range(_SIGNATURE_WORDS)
    )
    return (
        candidates.filter(F.col("size") >= threshold * F.col("other_size"))
        .filter(total_size - hamming_distance >= 2 * min_overlap_ratio * total_size)
        .filter(F.struct("size", "owner") < F.struct("other_size", "other"))
        .select("owner", "other", total_size.alias("sizes"))
        .distinct()
    )


def _signature(element: Column) -> Column:
    """Aggregate a set into a bitmap signature by hashing each element to one bit.

    The Hamming distance of two signatures is a lower bound on the number of differing elements.
    """
    bit_index = F.pmod(F.hash(element), F.lit(64 * _SIGNATURE_WORDS))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    words = [
        F.bit_or(F.when(F.shiftright(bit_index, 6) == word, bit_mask).otherwise(0))
        for word in range(_SIGNATURE_WORDS)
    ]
    return F.array(*words)
