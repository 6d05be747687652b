"""Read landing files as numbered lines: (path, line_no, line).

Spark skips files and folders whose names start with ``_`` or ``.``. These names are therefore
written with a ``HIDDEN_PATH_ESCAPE`` prefix, which is stripped on read. An unescaped hidden name
from a sender fails the job to prevent silent data loss.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetill.sources import filesystem
from tunetill.sources.scratch import materialize

SOURCE_FOLDER = "source"
HIDDEN_PATH_ESCAPE = "~shown~"


class HiddenDelivery(RuntimeError):
    """Raised when Spark would skip a delivered file because it or a parent folder is hidden."""


def text_options(pattern: str) -> dict[str, str]:
    """Return text source options to recursively read files whose names match a glob."""
    return {"recursiveFileLookup": "true", "pathGlobFilter": pattern, "lineSep": "\n"}


def escape_hidden_path(path: Column) -> Column:
    """Escape hidden segments of a relative path so Spark reads it. Reads restore ``path``."""
    return F.regexp_replace(
        path, f"/(?=[_./]|{HIDDEN_PATH_ESCAPE})", f"/{HIDDEN_PATH_ESCAPE}"
    )


def require_no_hidden_files(spark: SparkSession, folder: str, pattern: str) -> str:
    """Return ``folder``, or raise if it contains a hidden file whose name matches the glob."""
    if hidden_file := next(filesystem.find_hidden_files(spark, folder, pattern), None):
        raise HiddenDelivery(
            f"Spark would skip {hidden_file}; put {HIDDEN_PATH_ESCAPE} before the leading _ or ."
        )
    return folder


def get_validated_source_folder(spark: SparkSession, landing: str, pattern: str) -> str:
    """Return ``<landing>/source`` after validating it with :func:`require_no_hidden_files`."""
    return require_no_hidden_files(spark, f"{landing}/{SOURCE_FOLDER}", pattern)


def written_at() -> Column:
    """Return the modification time of each row's source file, in epoch milliseconds."""
    return F.unix_millis("_metadata.file_modification_time")


def list_files(spark: SparkSession, landing: str, pattern: str) -> DataFrame:
    """List (path, written_at) of the files :func:`read_blocks` would read, without opening any."""
    reader = spark.read.format("binaryFile").options(**text_options(pattern))
    files_df = reader.load(get_validated_source_folder(spark, landing, pattern))
    return files_df.select(
        _path_relative_to_landing(spark, landing), written_at().alias("written_at")
    )


def read_blocks(
    spark: SparkSession, landing: str, pattern: str, file_filter: Column | None = None
) -> DataFrame:
    """Read glob-matching files under ``<landing>/source`` and apply :func:`with_file_location`.

    ``path`` is relative to ``landing``. ``file_filter`` is a predicate on ``path`` or
    :func:`written_at`; files it excludes are not opened.
    """
    text_df = spark.read.text(
        get_validated_source_folder(spark, landing, pattern), **text_options(pattern)
    )
    lines_df = with_file_location(text_df, landing)
    return lines_df if file_filter is None else lines_df.filter(file_filter)


def read_lines(
    spark: SparkSession, landing: str, pattern: str, file_filter: Column | None = None
) -> DataFrame:
    """Read files with :func:`read_blocks` and add line numbers."""
    return number_lines(read_blocks(spark, landing, pattern, file_filter))


def with_file_location(text_df: DataFrame, landing: str) -> DataFrame:
    """Convert the rows of a batch or streaming text source to (path, block, line).

    ``block`` is the byte offset of the file split that a task reads.
    """
    value = F.col("value")
    return text_df.select(
        _path_relative_to_landing(text_df.sparkSession, landing),
        F.col("_metadata.file_block_start").alias("block"),
        F.when(value.endswith("\r"), F.left(value, F.length(value) - 1))
        .otherwise(value)
        .alias("line"),
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add 1-based line numbers per file to the output of :func:`with_file_location`."""
    sequenced_df = materialize(with_block_sequence(lines_df), "lines")
    return sequenced_df.join(
        compute_block_line_offsets(sequenced_df), ["path", "block"], "left"
    ).select("path", (F.col("serial") + F.col("shift")).alias("line_no"), "line")


def with_block_sequence(lines_df: DataFrame) -> DataFrame:
    """Add ``serial``, a sequence number within each block. Materialize the result before use.

    File splits depend on the available executors, so a second scan may produce different blocks.
    """
    return lines_df.withColumn("serial", F.monotonically_increasing_id())


def compute_block_line_offsets(sequenced_df: DataFrame) -> DataFrame:
    """Compute (path, block, shift), where ``shift`` maps a materialized ``serial`` to ``line_no``.

    Cumulative line counts give each block's starting line, so large files stay split across tasks
    and the lines are never sorted.
    """
    block_stats = sequenced_df.groupBy("path", "block").agg(
        F.min("serial").alias("first_serial"), F.count("*").alias("n_lines")
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("path").orderBy("block")
    )
    offset = cumulative_lines - F.col("n_lines") - F.col("first_serial") + 1
    return materialize(
        block_stats.select("path", "block", offset.alias("shift")), "line_blocks"
    )


def number_first_lines(lines_df: DataFrame) -> DataFrame:
    """Like :func:`number_lines`, but leave ``line_no`` null after the first line of each file.

    This is enough to skip headers and needs no materialization or shuffle. A task reads a block
    in order, so a line starts a block if the previous row belongs to a different one.
    """

    # Nested so it is pickled by value and executors do not need this package installed.
    @F.arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_key = None
        for batch in batches:
            keys = batch.to_numpy()
            yield pa.array(np.append(keys[0] != previous_key, keys[1:] != keys[:-1]))
            previous_key = keys[-1]

    is_block_start = differs_from_previous.asNondeterministic()(
        F.xxhash64("path", "block")
    )
    line_no = F.when(is_block_start & (F.col("block") == 0), 1).cast("long")
    return lines_df.select("path", line_no.alias("line_no"), "line")


def _path_relative_to_landing(spark: SparkSession, landing: str) -> Column:
    root = _strip_uri_scheme(F.lit(filesystem.qualify_path(spark, landing).rstrip("/")))
    file_uri = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    path = F.substr(_strip_uri_scheme(F.url_decode(file_uri)), F.length(root) + 2)
    return F.replace(path, F.lit(f"/{HIDDEN_PATH_ESCAPE}"), F.lit("/")).alias("path")


def _strip_uri_scheme(uri: Column) -> Column:
    return F.regexp_replace(uri, r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
