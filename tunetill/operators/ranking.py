"""Ranking and running aggregates that avoid sorting a skewed group in a single task."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetill.operators.skew import compute_hot_key_fanout
from tunetill.sources.scratch import checkpoint


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in the ``rank`` column.

    Spark limits every group to ``count`` rows in each map task, before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= count)


def max_per_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the lexicographic maximum of ``columns`` per group, with nulls sorting lowest."""
    max_struct = F.max(F.struct(*columns)).alias("_greatest")
    grouped = df.groupBy(*keys).agg(max_struct, *aggregates)
    return grouped.select(*keys, "_greatest.*", *grouped.columns[len(keys) + 1 :])


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global, 1-based row number sorted by ``order_by``. The result is checkpointed.

    Each partition of a distributed sort numbers its own rows, offset by the sizes of the preceding
    partitions. Only per-partition statistics are collected to the driver.
    """
    id_exprs = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(id_exprs))
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    rows_before = 0
    for partition_id, first_serial, n_rows in partition_stats:
        offsets[partition_id] = rows_before + 1 - first_serial
        rows_before += n_rows
    row_number = F.col("_serial") + F.get(F.lit(offsets), F.col("_range"))
    return sorted_df.select(*df.columns, row_number.alias(name))


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a row, its ties and all preceding (or, if ``backwards``, following) rows."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False

    def sort_key(self, column: str) -> Column:
        """Return the sort expression for ``column`` in this aggregate's direction."""
        return F.desc(column) if self.backwards else F.asc(column)

    def within(self, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        """Build the window expression, which sorts each group of ``keys`` in a single task."""
        window = Window.partitionBy(*keys).orderBy(*map(self.sort_key, order_by))
        return self.aggregate(self.value).over(window)


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum of ``value``."""
    return RunningAggregate(
        value, F.sum, lambda local, carry: F.coalesce(local + carry, local, carry)
    )


def running_count() -> RunningAggregate:
    """Define a cumulative row count, which equals the row number if the ordering has no ties."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> RunningAggregate:
    """Define a cumulative maximum of ``value``, ignoring nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def reverse_running_min(value: Column) -> RunningAggregate:
    """Define a minimum of ``value`` over the current and following rows, ignoring nulls."""
    return RunningAggregate(value, F.min, F.least, backwards=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group, sorted by ``order_by`` ascending with nulls first.

    Groups that fit in one task use a regular window with one shuffle. Only hot keys need a second
    shuffle to distribute their rows. With no ``keys``, the whole table is treated as one hot key.
    """
    if not keys:
        return _with_range_partitioned_aggregates(df, keys, order_by, columns)
    df = checkpoint(df)
    window_exprs = {name: agg.within(keys, order_by) for name, agg in columns.items()}
    fanout = compute_hot_key_fanout(df, keys)
    if fanout is None:
        return df.withColumns(window_exprs)
    hot_key_df = _with_range_partitioned_aggregates(
        df.filter(fanout > 1), keys, order_by, columns
    )
    return df.filter(fanout == 1).withColumns(window_exprs).unionByName(hot_key_df)


def _with_range_partitioned_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates over similarly sized range partitions, regardless of group size.

    Each partition is aggregated locally, then combined with the carry-over from the group's
    preceding partitions (following partitions for a backwards aggregate).
    """
    # Range boundaries are sampled, so checkpoint to give both consumers the same partitioning.
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_group": F.struct(F.lit(0), *keys), "_range": F.spark_partition_id()}
        )
    )
    partition_totals = partitioned_df.groupBy("_group", "_range").agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in columns.items()]
    )
    local_exprs = {}
    carry_exprs = {}
    combined_exprs = {}
    for name, agg in columns.items():
        carry_window = Window.partitionBy("_group").orderBy(agg.sort_key("_range"))
        local_exprs[name] = agg.within(["_group", "_range"], order_by)
        carry_exprs[f"_carried_{name}"] = agg.aggregate(name).over(
            carry_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        combined_exprs[name] = agg.combine(F.col(name), F.col(f"_carried_{name}"))

    # Each boundary splits at most one group, so at most two rows per partition are broadcast.
    carry_df = partition_totals.withColumns(carry_exprs).select(
        "_group", "_range", *carry_exprs
    )
    carry_df = carry_df.filter(
        reduce(operator.or_, [F.col(name).isNotNull() for name in carry_exprs])
    )
    return (
        partitioned_df.withColumns(local_exprs)
        .join(F.broadcast(carry_df), ["_group", "_range"], "left")
        .withColumns(combined_exprs)
        .select(*df.columns, *columns)
    )
