"""Promote delivered files from the landing area to staging. The landing files stay in place."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.landing.validation import feed_name
from tunetill.session import run_concurrently
from tunetill.sources import filesystem
from tunetill.sources.archive import read_table
from tunetill.sources.datasets import read_dataset, replace_partitions
from tunetill.sources.feeds import read_csv, write_csv
from tunetill.sources.lines import SOURCE_FOLDER, read_lines
from tunetill.sources.markers import MARKER_PREFIX
from tunetill.sources.restore import restore_landing
from tunetill.sources.scratch import new_folder


def promote_lines(spark: SparkSession, landing: str, staging: str) -> DataFrame:
    """Copy all non-empty CSV and JSON lines to staging unchanged and return the staged dataset.

    Each feed is written as Parquet to ``<staging>/feed=<feed>`` and overwritten on rerun. Paths and
    line numbers are kept for validating and loading from staging. Marker files contain no lines.
    """
    lines = read_lines(spark, landing, "*.{csv,json}").filter(F.col("line") != "")
    lines = lines.withColumn("feed", feed_name())
    filesystem.make_folder(spark, staging)
    # No shuffle is needed: each task reads whole file blocks, so it covers only a few feeds.
    replace_partitions(lines, staging, "feed", [], clustered=True)
    return read_dataset(spark, staging, lines.schema)


def promote_csv_files(
    spark: SparkSession, landing: str, staging: str, *, multiline: bool = False
) -> None:
    """Overwrite ``<staging>/source/<name>.csv`` with the rows of each ``source/<name>.csv``.

    Values are read as strings to preserve them exactly. An empty file yields an empty staged copy.
    """

    def promote_file(name: str) -> None:
        source, target = (
            f"{root}/{SOURCE_FOLDER}/{name}" for root in (landing, staging)
        )
        df = read_csv(spark, source, multiline=multiline)
        if df.columns:
            write_csv(df, target)
        else:
            df.select(F.lit("")).write.mode("overwrite").text(target)

    names = filesystem.list_names(spark, f"{landing}/{SOURCE_FOLDER}", "*.csv")
    jobs = [
        partial(promote_file, name)
        for name in names
        if not name.startswith(MARKER_PREFIX)
    ]
    run_concurrently(spark, *jobs)


def promote_landing(spark: SparkSession, archive: str) -> DataFrame:
    """Restore and promote the archived landing area; return line and byte counts per file."""
    landing = new_folder(spark, "landing")
    lines = read_table(spark, archive, "csv_lines").union(
        read_table(spark, archive, "json_lines")
    )
    restore_landing(lines, landing, read_table(spark, archive, "arrival_markers"))
    staged = promote_lines(spark, landing, new_folder(spark, "staging"))
    return staged.groupBy("path", "feed").agg(
        F.count("*").alias("n_lines"), F.sum(F.octet_length("line")).alias("n_bytes")
    )
