"""Load one day's deliveries from the landing area into the archive that the reports read."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.landing.validation import (
    validate_csv_lines,
    validate_json_lines,
    get_valid_rows,
)
from tunetill.operators.skew import salted_join
from tunetill.plans.music_star import is_feed_file
from tunetill.schemas import ARCHIVE_TABLES, CUSTOMER_FEEDS, REGIONAL_FEEDS
from tunetill.session import run_concurrently
from tunetill.sources.datasets import read_dataset_or_empty, write_dataset
from tunetill.sources.lines import list_files, read_lines, written_at
from tunetill.sources.markers import extract_folder_date, read_markers, require_marker
from tunetill.sources.scratch import materialize


def archive_day(
    spark: SparkSession, landing_path: str, archive_path: str, file_date: date
) -> None:
    """Archive the raw lines and valid rows for a date that has an arrival marker.

    Dates must be archived in order. CSV files are selected by their date folder. JSON files have
    no date folder, so all files not archived under another date are included. Dated tables are
    partitioned by ``file_date``, and rerunning the latest date overwrites its partitions. The
    regional tables contain only the latest delivery.
    """
    require_marker(spark, landing_path, file_date)
    csv_lines = read_lines(
        spark, landing_path, "*.csv", extract_folder_date(F.col("path")) == file_date
    )
    json_lines = _read_new_json_lines(spark, landing_path, archive_path, file_date)
    retail_lines = materialize(validate_csv_lines(csv_lines), "checked_lines")
    music_lines = materialize(
        validate_json_lines(json_lines.filter(is_feed_file())), "checked_lines"
    )

    songs = get_valid_rows(music_lines, "song-data", "path")
    song_shard = F.array_join(F.slice(F.split("path", "/"), 3, 3), "/")
    region = F.substring_index("feed", "_", -1)
    customers_a, customers_b = (
        get_valid_rows(retail_lines, feed, "feed") for feed in CUSTOMER_FEEDS
    )
    partitioned_tables = {
        "csv_lines": csv_lines,
        "json_lines": json_lines,
        "retail_orders": get_valid_rows(retail_lines, "orders"),
        "customer_snapshots": customers_a.union(customers_b)
        .withColumn("shard", region)
        .drop("feed"),
        "song_data": songs.withColumn("shard", song_shard).drop("path"),
        "log_data": get_valid_rows(music_lines, "log-data"),
    }
    outputs = {
        f"{name}.parquet/file_date={file_date}": df
        for name, df in partitioned_tables.items()
    }
    outputs |= {
        f"{feed}.parquet": get_valid_rows(retail_lines, feed) for feed in REGIONAL_FEEDS
    }
    outputs["arrival_markers.parquet"] = read_markers(spark, landing_path)
    write_tasks = [
        partial(write_dataset, df, f"{archive_path}/{subpath}")
        for subpath, df in outputs.items()
    ]
    run_concurrently(spark, *write_tasks)


def _read_new_json_lines(
    spark: SparkSession, landing_path: str, archive_path: str, file_date: date
) -> DataFrame:
    """Read the lines of JSON files that are not archived under another date.

    Files older than the oldest new file are skipped without being opened.
    """
    dataset_path = f"{archive_path}/json_lines.parquet"
    archived_lines = read_dataset_or_empty(
        spark, dataset_path, ARCHIVE_TABLES["json_lines"]
    )
    archived_files = (
        archived_lines.filter(F.col("file_date") != file_date).select("path").distinct()
    )
    archived_files = materialize(archived_files, "archived_paths")
    new_files = list_files(spark, landing_path, "*.json").join(
        archived_files, "path", "left_anti"
    )
    (min_written_at,) = new_files.select(F.min("written_at")).first()
    lines = read_lines(
        spark, landing_path, "*.json", written_at() >= F.lit(min_written_at)
    )
    return salted_join(lines, archived_files, ["path"], "left_anti")
