"""Backfill the daily sales summary from raw retail deliveries."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.landing.validation import (
    get_invalid_lines,
    validate_csv_blocks,
    get_valid_rows,
)
from tunetill.retail.summaries import SUMMARY_PRECISION, compute_refresh_totals
from tunetill.retail.tables import RetailTables
from tunetill.schemas import RETAIL_FEEDS
from tunetill.session import run_concurrently
from tunetill.sources.archive import read_table
from tunetill.sources.datasets import read_dataset_or_empty, replace_partitions
from tunetill.sources.lines import read_blocks
from tunetill.sources.markers import list_ready_and_pending_days, extract_folder_date
from tunetill.sources.restore import relocate_to_date_folders, restore_landing
from tunetill.sources.scratch import new_folder


@dataclass(frozen=True)
class BackfillResult:
    """The result of :func:`run_backfill`."""

    summary: DataFrame
    loaded_days: list[date]
    held_days: list[date]


def run_backfill(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    run_dates: Collection[date] | None = None,
    *,
    precision: int = SUMMARY_PRECISION,
) -> BackfillResult:
    """Load the landing area's ready days in one pass, optionally limited to ``run_dates``.

    Writes the five typed feeds, the ``quarantine`` and the ``summary`` to ``output_dir``, all
    partitioned by ``run_date``. Days are independent: reloading one overwrites only its partitions.
    """
    ready_days, pending_days = list_ready_and_pending_days(spark, landing)
    days = [day for day in ready_days if run_dates is None or day in run_dates]
    run_date = extract_folder_date(F.col("path"))
    blocks = read_blocks(
        spark, landing, f"{{{','.join(RETAIL_FEEDS)}}}.csv", run_date.isin(days)
    )
    validated_blocks = validate_csv_blocks(blocks.withColumn("run_date", run_date))

    feeds = {
        feed: get_valid_rows(validated_blocks, feed, "run_date")
        for feed in RETAIL_FEEDS
    }
    summary = compute_refresh_totals(
        RetailTables.from_feeds(feeds), precision, per=["run_date"]
    )
    datasets = {
        "summary": summary,
        "quarantine": get_invalid_lines(validated_blocks, "run_date"),
    } | feeds
    write_tasks = [
        partial(replace_partitions, df, f"{output_dir}/{name}", "run_date", days)
        for name, df in datasets.items()
    ]
    run_concurrently(spark, *write_tasks)
    return BackfillResult(
        read_dataset_or_empty(spark, f"{output_dir}/summary", summary.schema),
        days,
        pending_days,
    )


def retail_landing_job(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the archived retail landing area through :func:`run_backfill`."""
    landing = new_folder(spark, "landing")
    lines = relocate_to_date_folders(read_table(spark, archive, "csv_lines"))
    restore_landing(lines, landing, read_table(spark, archive, "arrival_markers"))
    return run_backfill(spark, landing, new_folder(spark, "retail_by_day")).summary
