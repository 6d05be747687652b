"""Utilities for running streaming queries and replaying archived deliveries through them.

A streaming job takes a streaming DataFrame and an output folder, which also holds its checkpoint.
By default it processes the available data and returns its table. If ``every`` is set to a trigger
interval, such as ``"1 minute"``, it keeps running.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tunetill.schemas import ARCHIVE_TABLES
from tunetill.session import settings, get_shuffle_partitions
from tunetill.sources import filesystem
from tunetill.sources.archive import split_delivery_periods, read_table
from tunetill.sources.scratch import new_folder

STATE_PARTITIONS_KEY = "spark.tunetill.streaming.statePartitions"

_POLL_SECONDS = 5
_STREAM_SETTINGS = {
    # State covers several days of traffic, so use RocksDB to keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows would cost a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition instead of four for stream-stream joins.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # No job waits for the watermark to emit rows, and the next batch evicts old state anyway.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# By default a file source ignores files that are a week older than the newest one it has seen.
NO_FILE_EXPIRY_OPTIONS = {"maxFileAge": "36500d"}


class LateDataError(RuntimeError):
    """Raised when the watermark has dropped late rows, leaving the table incomplete.

    Subsequent runs on the same output also fail. Rebuild the table in a new folder.
    """


def read_delivery_stream(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir`` with the schema of an archive table."""
    reader = spark.readStream.schema(ARCHIVE_TABLES[table]).options(
        **NO_FILE_EXPIRY_OPTIONS
    )
    return reader.parquet(input_dir)


def run_streams(
    spark: SparkSession, output: str, every: str | None, **writers: DataStreamWriter
) -> None:
    """Run the named writers, each from its checkpoint under ``output``, until they finish or fail.

    The number of state partitions is fixed on a stream's first run and cannot be coalesced later.
    Set it with ``spark.tunetill.streaming.statePartitions``. It defaults to the session's shuffle
    partition count, capped at the number of cores in local mode.
    """
    failure_marker_path = f"{output}/checkpoints/dropped_rows"
    if error_message := filesystem.read_text_file(spark, failure_marker_path):
        raise LateDataError(error_message)
    num_partitions = get_shuffle_partitions(spark)
    if spark.sparkContext.master.startswith("local"):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    partition_settings = {
        "spark.sql.shuffle.partitions": spark.conf.get(
            STATE_PARTITIONS_KEY, str(num_partitions)
        )
    }
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    try:
        # Each query clones the session on start, so the settings can be restored after this block.
        with settings(spark, _STREAM_SETTINGS | partition_settings):
            for name, writer in writers.items():
                checkpoint_path = f"{output}/checkpoints/{name}"
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
                )
        finished = False
        while not (finished or _describe_dropped_rows(queries)):
            finished = all([query.awaitTermination(_POLL_SECONDS) for query in queries])
    finally:
        for query in queries:
            query.stop()
        if error_message := _describe_dropped_rows(queries):
            filesystem.write_text_file(spark, failure_marker_path, error_message)
    if error_message:
        raise LateDataError(error_message)


def replay_archive_table(
    spark: SparkSession,
    archive: str,
    table: str,
    job: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Replay an archive table in three ``file_date`` ranges, restarting ``job`` for each."""
    archive_df = read_table(spark, archive, table)
    input_dir = new_folder(spark, "inbox")
    output = new_folder(spark, "stream")
    for period in split_delivery_periods(archive_df):
        archive_df.filter(period.covers()).write.mode("append").parquet(input_dir)
        result_df = job(read_delivery_stream(spark, input_dir, table), output)
    return result_df


def _describe_dropped_rows(queries: list[StreamingQuery]) -> str | None:
    for progress in (
        progress for query in queries for progress in query.recentProgress
    ):
        if any(state.numRowsDroppedByWatermark for state in progress.stateOperators):
            return f"Batch {progress.batchId} holds a delivery older than those processed before it"
    return None
