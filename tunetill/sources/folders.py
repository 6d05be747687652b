"""Read and write Parquet with high-cardinality partitions, where per-file overhead dominates."""

import itertools
import re
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunetill.schemas import STRING, build_schema
from tunetill.session import get_shuffle_partitions
from tunetill.sources import filesystem
from tunetill.sources.datasets import MAX_ROWS_PER_FILE, read_dataset, write_dataset

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RESERVED_CHARS = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def read_high_cardinality_partitions(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str]
) -> DataFrame:
    """Read a full dataset written by :func:`write_high_cardinality_partitions`, using ``schema``.

    Spark's reader collects every file's status on the driver, and takes far longer to open a tiny
    file than to read it. On a mounted file system, the top-level partitions are instead distributed
    to tasks that list and read them with Arrow. For partition pruning, use :func:`read_dataset`.
    """
    uri = _mounted_uri(spark, path)
    if uri is None:
        return read_dataset(spark, path, schema)
    fs, base_path = FileSystem.from_uri(uri)
    names = [entry.base_name for entry in fs.get_file_info(FileSelector(base_path))]
    top_dirs_df = spark.createDataFrame(
        pa.table({"name": pa.array(names, pa.string())})
    )
    top_dirs_df = top_dirs_df.filter(F.col("name").startswith(f"{partition_by[0]}="))
    data_schema = StructType(
        [field for field in schema if field.name not in partition_by]
    )
    raw_df = top_dirs_df.repartition(get_shuffle_partitions(spark), "name").mapInArrow(
        _make_file_reader(uri, data_schema.names, partition_by),
        build_schema(data_schema, **dict.fromkeys(partition_by, STRING)),
    )
    return raw_df.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def write_high_cardinality_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite a dataset partitioned by high-cardinality string or integer columns.

    Even small inputs use full parallelism. Range partitioning gives a small partition one file and
    still splits a very large one.

    On a mounted file system, Hadoop without its native library forks a process for every directory,
    file and checksum, so tasks write the same layout with Arrow instead. Each file is then
    published atomically, and ``_SUCCESS`` marks the dataset as complete.
    """
    spark = df.sparkSession
    data_columns = [name for name in df.columns if name not in partition_by]
    repartitioned_df = df.repartitionByRange(
        get_shuffle_partitions(spark), *partition_by, *data_columns
    )
    uri = _mounted_uri(spark, path)
    if uri is None:
        write_dataset(repartitioned_df, path, partition_by, clustered=True)
        return
    partition_exprs = {
        name: F.nullif(F.col(name).cast("string"), F.lit("")) for name in partition_by
    }
    sorted_df = repartitioned_df.withColumns(partition_exprs).sortWithinPartitions(
        *partition_by, *data_columns
    )
    arrow_write_df = sorted_df.mapInArrow(
        _make_file_writer(uri, partition_by), sorted_df.schema
    )
    # Spark's writer gets no rows. It clears the dataset before the tasks and writes _SUCCESS after.
    write_dataset(arrow_write_df, path, partition_by, clustered=True)


def _mounted_uri(spark: SparkSession, path: str) -> str | None:
    qualified_path = filesystem.qualify_path(spark, path)
    return (
        quote(qualified_path, safe=":/") if qualified_path.startswith("file:") else None
    )


def _make_file_reader(
    uri: str, columns: list[str], partition_by: Sequence[str]
) -> Callable:
    """Build a ``mapInArrow`` function that reads directories and adds string partition columns."""

    def read_partition(batches):
        fs, base_path = FileSystem.from_uri(uri)
        for top_dir in (
            name for batch in batches for name in batch["name"].to_pylist()
        ):
            for entry in fs.get_file_info(
                FileSelector(f"{base_path}/{top_dir}", recursive=True)
            ):
                if not entry.is_file or entry.base_name.startswith((".", "_")):
                    continue
                partition_dirs = entry.path.split("/")[-1 - len(partition_by) : -1]
                decoded_values = [
                    unquote(dir_name.partition("=")[2]) for dir_name in partition_dirs
                ]
                partition_values = pa.array(
                    [
                        None if v == _HIVE_DEFAULT_PARTITION else v
                        for v in decoded_values
                    ],
                    pa.string(),
                )
                with fs.open_input_file(entry.path) as source:
                    parquet_file = pq.ParquetFile(source, pre_buffer=False)
                    for data_batch in parquet_file.iter_batches(
                        columns=columns, use_threads=False
                    ):
                        arrays = [
                            *data_batch.columns,
                            *[pa.repeat(v, len(data_batch)) for v in partition_values],
                        ]
                        yield pa.record_batch(arrays, names=[*columns, *partition_by])

    return read_partition


def _make_file_writer(uri: str, partition_by: Sequence[str]) -> Callable:
    """Build a ``mapInArrow`` function that writes sorted rows. A task retry replaces its files."""
    job_id, max_rows = uuid.uuid4(), MAX_ROWS_PER_FILE

    # Nested so they are pickled by value and executors do not need this package installed.
    def format_partition_dir(column, value):
        return f"{column}=" + _RESERVED_CHARS.sub(
            lambda m: f"%{ord(m[0]):02X}", value or _HIVE_DEFAULT_PARTITION
        )

    def split_batches_by_file(batches):
        """Yield ((partition directory, file index), rows) for each output file in each batch."""
        previous_dir, row_offset = None, 0
        for batch in batches:
            run_ends = [
                pc.run_end_encode(batch[name]).run_ends.to_pylist()
                for name in partition_by
            ]
            data_batch = batch.drop_columns(list(partition_by))
            for start, end in itertools.pairwise(sorted({0}.union(*run_ends))):
                partition_dir = "/".join(
                    format_partition_dir(n, batch[n][start].as_py())
                    for n in partition_by
                )
                if partition_dir != previous_dir:
                    previous_dir, row_offset = partition_dir, 0
                while start < end:
                    size = min(end - start, max_rows - row_offset % max_rows)
                    yield (partition_dir, row_offset // max_rows), data_batch.slice(
                        start, size
                    )
                    start, row_offset = start + size, row_offset + size

    def write_partition(batches):
        fs, base_path = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        for (partition_dir, file_index), group in itertools.groupby(
            split_batches_by_file(batches), lambda item: item[0]
        ):
            temp_path = f"{base_path}/{partition_dir}/.{uuid.uuid4().hex}.part"
            fs.create_dir(f"{base_path}/{partition_dir}")
            _, first_batch = next(group)
            with pq.ParquetWriter(
                temp_path, first_batch.schema, fs, store_schema=False
            ) as writer:
                writer.write_batch(first_batch)
                for _, batch in group:
                    writer.write_batch(batch)
            file_name = (
                f"part-{partition_id:05}-{job_id}.c{file_index:03}.snappy.parquet"
            )
            fs.move(temp_path, f"{base_path}/{partition_dir}/{file_name}")
        return iter(())

    return write_partition
