"""Salted equi-joins that distribute the rows of hot keys across many tasks.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
That is not the case for a dimension that was just deduplicated or aggregated by the join key, so
this module detects and salts hot keys explicitly.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tunetill.session import get_shuffle_partitions

# Sampling only affects partitioning; every row is still joined.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10


def compute_hot_key_fanout(
    df: DataFrame, keys: Sequence[str], counted_in: str | None = None
) -> Column | None:
    """Return an expression for the number of salt buckets per key, or None if no key is hot.

    A key is hot if it has more rows than the average shuffle partition. It is split into buckets
    of at most a quarter of that size. ``df`` is sampled unless it already has per-key counts in
    the column named by ``counted_in``.
    """
    nullable_schema = df.schema.toNullable()
    key_hash = F.xxhash64(
        *[F.col(key).cast(nullable_schema[key].dataType) for key in keys]
    )
    if counted_in:
        sampled = df.select(key_hash, F.col(counted_in) * SAMPLE_FRACTION)
    else:
        sampled = df.sample(SAMPLE_FRACTION, seed=1).select(key_hash, F.lit(1))
    # The rollup adds a grand total row with a null key hash.
    totals = (
        sampled.toDF("key_hash", "n").rollup("key_hash").agg(F.sum("n").alias("total"))
    )
    frequent_keys = totals.filter(F.col("total") >= MIN_SAMPLED_ROWS)
    # Fewer than n_partitions keys can exceed the average partition size, so collect only the top.
    n_partitions = get_shuffle_partitions(df.sparkSession)
    counts_by_hash = dict(frequent_keys.orderBy(F.desc("total")).take(n_partitions + 1))
    avg_partition_rows = counts_by_hash.pop(None, 0) / n_partitions

    hashes_by_fanout = defaultdict(list)
    for hash_value, count in counts_by_hash.items():
        if count > avg_partition_rows:
            hashes_by_fanout[
                2 ** math.ceil(math.log2(4 * count / avg_partition_rows))
            ].append(hash_value)
    if not hashes_by_fanout:
        return None
    fanout_cases = [
        F.when(key_hash.isin(hashes), fanout)
        for fanout, hashes in hashes_by_fanout.items()
    ]
    return F.coalesce(*fanout_cases, F.lit(1))


def salted_join(
    facts: DataFrame, dimension: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return ``facts.join(dimension, join_keys, how)``, salting the hot keys of ``facts``.

    Detecting hot keys takes one pass over the keys of ``facts``, so pass a scan or a checkpoint.
    Detection is skipped if Spark will broadcast the dimension anyway. The salt hashes every column
    that contains no map or variant, so drop unneeded columns first.
    """
    fanout = (
        None
        if will_be_broadcast(dimension)
        else compute_hot_key_fanout(facts, join_keys)
    )
    return join_with_fanout(facts, dimension, join_keys, fanout, how)


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the broadcast threshold."""
    threshold_bytes = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold_bytes
    )


def join_with_fanout(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    fanout: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`salted_join`, using a ``fanout`` from :func:`compute_hot_key_fanout`."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the unmatched dimension rows of hot keys"
        )
    if fanout is None:
        return facts.join(dimension, list(join_keys), how)
    row_hash = F.hash(
        *[field.name for field in facts.schema if _is_hashable(field.dataType)]
    )
    # The partition id spreads out duplicate rows. Unlike a random salt, it is stable on retry.
    salt = F.pmod(row_hash.cast("long") + F.spark_partition_id(), fanout)
    salted_facts = facts.withColumn(
        "_salt", F.when(fanout > 1, salt).otherwise(0).cast("int")
    )
    replicated_dim = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), fanout - 1))
    )
    return salted_facts.join(replicated_dim, [*join_keys, "_salt"], how).drop("_salt")


def _is_hashable(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_hashable(field.dataType) for field in kind)
    if isinstance(kind, ArrayType):
        return _is_hashable(kind.elementType)
    return not isinstance(kind, (MapType, VariantType))
