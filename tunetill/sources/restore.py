"""Restore archived deliveries as source files so that jobs can be replayed against them."""

import itertools
import posixpath
import uuid
from collections.abc import Mapping
from datetime import date
from functools import partial
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill import schemas
from tunetill.session import run_concurrently
from tunetill.sources import filesystem
from tunetill.sources.feeds import write_csv
from tunetill.sources.lines import SOURCE_FOLDER, escape_hidden_path
from tunetill.sources.markers import write_marker
from tunetill.sources.scratch import generate_unique_name

ROWS_PER_GZIP_FILE = 250_000
_RELOCATED_DIR = "refiled"
_BYTE_ORDER_MARK = "\ufeff"


def restore_landing(
    lines: DataFrame, landing: str, markers: DataFrame | None = None
) -> None:
    """Write (path, line_no, line) rows as files under ``landing``, and markers as empty files.

    Each file is a single byte stream, so one task writes it. Its lines are streamed from a sort
    that can spill to disk, so the whole file never has to fit in memory.
    """
    spark = lines.sparkSession
    df = lines.select(*schemas.LINE_SCHEMA.names)
    if markers is not None:
        df = df.unionByName(markers.select("path"), allowMissingColumns=True)
    filesystem.make_folder(spark, f"{landing}/{SOURCE_FOLDER}")
    sorted_df = df.repartition("path").sortWithinPartitions("path", "line_no")
    _write_files(sorted_df, landing)


def relocate_to_date_folders(lines: DataFrame) -> DataFrame:
    """Return archived lines under ``source/``, with each path in its ``file_date`` folder.

    Daily jobs infer a file's date from its folder, so files archived elsewhere are relocated.
    Use :func:`to_archived_path` to recover the original path.
    """
    path = F.col("path")
    folder = F.format_string(f"{SOURCE_FOLDER}/%s/", F.col("file_date").cast("string"))
    relocated_path = F.concat(folder, F.lit(f"{_RELOCATED_DIR}/"), path)
    return lines.filter(path.startswith(f"{SOURCE_FOLDER}/")).withColumn(
        "path", F.when(path.startswith(folder), path).otherwise(relocated_path)
    )


def to_archived_path(path: Column) -> Column:
    """Return the original archived path, reversing :func:`relocate_to_date_folders`."""
    return F.regexp_replace(
        path, rf"\A{SOURCE_FOLDER}/[^/]+/{_RELOCATED_DIR}/(?={SOURCE_FOLDER}/)", ""
    )


def restore_song_tree(songs: DataFrame, root: str) -> None:
    """Write song records to a new directory tree, ``<root>/song-data/<shard>/*.json``."""
    spark = songs.sparkSession
    staging_dir = f"{root}/_{generate_unique_name('shards')}"
    folder = escape_hidden_path(F.concat(F.lit("song-data/"), "shard")).alias("folder")
    songs.select(*schemas.SONG_SCHEMA.names, folder).write.partitionBy("folder").json(
        staging_dir
    )
    filesystem.make_folder(spark, f"{root}/song-data")
    for name in filesystem.list_names(spark, staging_dir, "folder=*"):
        shard = unquote(name.removeprefix("folder="))
        filesystem.move(spark, f"{staging_dir}/{name}", f"{root}/{shard}")


def restore_log_folder(log_df: DataFrame, root: str, *, gzipped: bool = False) -> None:
    """Append log rows to ``<root>/log-data/*.json``, using the source feed's field names.

    ``gzipped`` files end in ``.json.gz``. Gzip is not splittable, so rows per file are capped.
    """
    df = log_df.select(*schemas.LOG_SCHEMA.names).toDF(*schemas.LOG_JSON_SCHEMA.names)
    options = (
        {"compression": "gzip", "maxRecordsPerFile": ROWS_PER_GZIP_FILE}
        if gzipped
        else {}
    )
    df.write.mode("append").options(**options).json(f"{root}/log-data")


def restore_retail_delivery(
    spark: SparkSession, feeds: Mapping[str, DataFrame], landing: str, day: date
) -> None:
    """Write each feed to the folder ``<landing>/source/<feed>.csv``, then write the marker."""
    writes = [
        partial(
            write_csv,
            df.select(*schemas.RETAIL_FEEDS[feed].names),
            f"{landing}/{SOURCE_FOLDER}/{feed}.csv",
        )
        for feed, df in feeds.items()
    ]
    run_concurrently(spark, *writes)
    write_marker(spark, landing, day)


def _write_files(lines: DataFrame, root: str) -> None:
    """Write consecutive rows with the same ``path`` to one file.

    Uses PyArrow because Spark's writers cannot set output file names.
    """
    location = filesystem.qualify_path(lines.sparkSession, root).replace(
        "s3a://", "s3://", 1
    )
    uri = quote(location, safe=":/@")

    # Nested functions are pickled by value, so executors do not need this package installed.
    def iter_chunks(batches):
        """Yield (path, bytes) per file in each batch, filling line number gaps with blank lines."""
        last_path, last_line_no = None, 0
        for batch in batches:
            runs = pc.run_end_encode(batch["path"])
            paths = runs.values.to_pylist()
            offsets = np.append(0, runs.run_ends.to_numpy())
            line_nos = batch["line_no"].fill_null(0).to_numpy()
            prev_line_nos = np.roll(line_nos, 1)
            prev_line_nos[offsets[:-1]] = 0
            prev_line_nos[0] = last_line_no if paths[0] == last_path else 0
            padding = pc.binary_repeat(
                b"\n", np.maximum(line_nos - prev_line_nos - 1, 0)
            )
            padded_lines = pc.binary_join_element_wise(
                padding, batch["text"].cast(pa.binary()), b""
            )
            chunks = pc.binary_join(
                pa.ListArray.from_arrays(offsets, padded_lines), b""
            )
            yield from zip(paths, (chunk.as_buffer() for chunk in chunks))
            last_path, last_line_no = paths[-1], line_nos[-1]

    def write_partition(batches):
        fs, base = FileSystem.from_uri(uri)
        for path, file_chunks in itertools.groupby(
            iter_chunks(batches), key=lambda chunk: chunk[0]
        ):
            if path.startswith("/") or ".." in path.split("/"):
                raise ValueError(f"Path leaves the landing area: {path}")
            folder = posixpath.dirname(f"{base}/{path}")
            # Readers skip hidden files, so a failed task attempt never exposes a partial file.
            temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
            fs.create_dir(folder)
            with fs.open_output_stream(temp_path) as stream:
                for _, content in file_chunks:
                    stream.write(content)
            fs.move(temp_path, f"{base}/{path}")
        return iter(())

    encoded_df = lines.select(
        escape_hidden_path(F.col("path")).alias("path"), "line_no", _encode_line()
    )
    encoded_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def _encode_line() -> Column:
    """Encode a line and its line ending as bytes.

    A byte order mark at the start of a file or a trailing carriage return is doubled, because
    readers strip one.
    """
    line = F.col("line")
    bom = F.when(
        (F.col("line_no") == 1) & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    line_ending = F.when(line.endswith("\r"), "\r\n").when(line.isNotNull(), "\n")
    return F.concat_ws("", bom, line, line_ending).cast("binary").alias("text")
