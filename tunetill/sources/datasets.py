"""Read and write path-based Parquet datasets that have no catalog entry."""

import itertools
import operator
import secrets
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunetill.session import cached, create_empty_df
from tunetill.sources import filesystem

MAX_ROWS_PER_FILE = 5_000_000
SALT_BUCKETS_PER_PARTITION = 8
MAX_RANGES = 32
_RANGE_CELLS = 16_384


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset with its declared types and column order.

    Without the schema, partition columns would move to the end and have their types inferred from
    folder names, so the id ``007`` would be read as the number 7.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_dataset_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a dataset, or return an empty DataFrame if it does not exist yet."""
    if filesystem.exists(spark, path):
        return read_dataset(spark, path, schema)
    return create_empty_df(spark, schema)


def write_dataset(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    clustered: bool = False,
) -> None:
    """Overwrite a dataset, removing all existing partitions.

    Set ``clustered`` to skip rebalancing if the rows are already clustered by partition.
    """
    writer = _build_writer(rows, partition_by, clustered).option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").parquet(path)


def replace_dataset(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a dataset with :func:`write_dataset` and read it back."""
    write_dataset(rows, path, partition_by)
    return read_dataset(rows.sparkSession, path, rows.schema)


def append_new_rows(
    rows: DataFrame,
    path: str,
    identity: Sequence[str],
    partition_by: Sequence[str],
    order: str,
) -> None:
    """Append rows whose ``identity`` key is not yet in the dataset, using null-safe equality.

    Files are sorted by the integer column ``order``, such as an epoch timestamp, and only those
    whose range overlaps the new rows are read. Existing files are never modified. The append is
    idempotent: a rerun, even after a partial commit, adds only the missing rows.
    """
    spark = rows.sparkSession

    def append(df: DataFrame) -> None:
        sorted_df = _rebalance_with_salt(df, partition_by).sortWithinPartitions(
            *partition_by, order
        )
        writer = _build_writer(sorted_df, partition_by, clustered=True).options(
            **isolated_append_options()
        )
        writer.mode("append").parquet(path)

    if not filesystem.exists(spark, path):
        append(rows)
        return
    with cached(rows):
        partition_key = F.concat_ws("/", *partition_by)
        bounds = _get_bounds(rows, order)
        pruning_filter = partition_key.isin(
            get_partition_values(rows, partition_key)
        ) & build_range_predicate(rows, order, bounds)
        existing_df = read_dataset(spark, path, rows.schema).filter(pruning_filter)
        # The hash only selects candidates for the full key comparison: about one per duplicate row.
        # Spark can broadcast a small batch's hashes, which avoids shuffling the existing rows.
        key_hash = F.xxhash64(*identity)
        hashes_df = rows.select(key_hash.alias("_hash"))
        with cached(
            existing_df.join(hashes_df, key_hash == F.col("_hash"), "left_semi")
        ) as candidates_df:
            # Rows outside the candidates' ranges must be new, so they skip the anti-join shuffle.
            overlaps = build_range_predicate(candidates_df, order, bounds)
            overlapping_df = rows.filter(overlaps).alias("offered")
            join_conditions = [
                F.col(f"offered.{key}").eqNullSafe(F.col(f"alike.{key}"))
                for key in identity
            ]
            unmatched_df = overlapping_df.join(
                candidates_df.alias("alike"), join_conditions, "left_anti"
            )
            append(rows.filter(~overlaps).unionByName(unmatched_df))


def build_range_predicate(
    rows: DataFrame, column: str, bounds: Row | None = None
) -> Column:
    """Build a Parquet pushdown predicate that covers all values of an integer column.

    The values are split at their largest gaps into at most ``MAX_RANGES`` ranges, so an outlier
    does not force a scan of everything between it and the other values. Passing known lower and
    upper ``bounds`` saves one pass over the rows.
    """
    value = F.col(column)
    low, high = bounds or _get_bounds(rows, column)
    if low is None:
        return value.isNull()
    bucket = F.call_function("div", value, F.lit((high - low) // _RANGE_CELLS + 1))
    bucket_bounds = (
        rows.dropna(subset=column)
        .groupBy(bucket)
        .agg(F.min(value), F.max(value))
        .collect()
    )
    if not bucket_bounds:
        return value.isNull()
    _, mins, maxes = zip(*sorted(bucket_bounds))
    gaps = sorted(zip(maxes, mins[1:]), key=lambda gap: gap[0] - gap[1])[
        : MAX_RANGES - 1
    ]
    endpoints = sorted([mins[0], maxes[-1], *itertools.chain(*gaps)])
    return reduce(
        operator.or_,
        map(value.between, endpoints[::2], endpoints[1::2]),
        value.isNull(),
    )


def isolated_append_options() -> dict[str, str]:
    """Return writer options that give an append its own staging directory.

    By default all appends to a path share one, so a commit also publishes any completed task
    files left there by a killed append.
    """
    return {"mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**30))}


def replace_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    values: Iterable,
    *,
    clustered: bool = False,
) -> None:
    """Overwrite the partitions present in ``rows`` or ``values``, leaving the others unchanged.

    ``values`` lists the partitions being rebuilt, as numbers, dates or strings that need no
    escaping. Those that receive no rows are truncated, which a dynamic overwrite would not do.
    """
    spark = rows.sparkSession
    target_partitions = {f"{column}={value}" for value in values} & set(
        filesystem.list_names(spark, path)
    )
    overwrite_partitions(rows, path, [column], clustered)
    if target_partitions:
        written_partitions = {
            f"{column}={value}" for value in get_partition_values(rows, column)
        }
        for partition_dir in target_partitions - written_partitions:
            rows.drop(column).limit(0).write.mode("overwrite").parquet(
                f"{path}/{partition_dir}"
            )


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], clustered: bool = False
) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
    writer = _build_writer(rows, partition_by, clustered).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)


def get_partition_values(rows: DataFrame, column: Column | str) -> list:
    """Collect the distinct values of a partition column, one per partition directory."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def _get_bounds(rows: DataFrame, column: str) -> Row:
    return rows.agg(F.min(column), F.max(column)).first()


def _build_writer(
    rows: DataFrame, partition_by: Sequence[str], clustered: bool
) -> DataFrameWriter:
    if partition_by and not clustered:
        rows = _rebalance_with_salt(rows, partition_by)
    return rows.write.partitionBy(*partition_by).option(
        "maxRecordsPerFile", MAX_ROWS_PER_FILE
    )


def _rebalance_with_salt(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    # Spread each output partition over a few salt buckets. Adaptive query execution coalesces
    # small buckets into one file and splits large ones further.
    salted_df = rows.withColumn(
        "_lane", F.spark_partition_id() % SALT_BUCKETS_PER_PARTITION
    )
    return salted_df.hint("rebalance", *partition_by, "_lane").drop("_lane")
