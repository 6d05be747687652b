"""Load raw lines into typed tables and quarantine invalid records."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.functions.money import total_cents
from tunetill.landing.validation import (
    get_invalid_lines,
    validate_csv_lines,
    validate_json_lines,
    feed_name,
    get_valid_rows,
    is_source_file,
)
from tunetill.operators.skew import salted_join
from tunetill.schemas import MUSIC_FEEDS, ORDER_SCHEMA, RETAIL_FEEDS
from tunetill.session import run_concurrently
from tunetill.sources.archive import read_table
from tunetill.sources.datasets import replace_dataset
from tunetill.sources.scratch import materialize, new_folder
from tunetill.sources.zones import Zone, append_to_table, ensure_zone, make_scratch_zone


def write_validated_feeds(
    validated: DataFrame, feeds: Iterable[str], output: str
) -> DataFrame:
    """Overwrite ``<output>/<feed>`` with each feed's valid rows and return the quarantined lines.

    Every input line is written to either its feed's dataset or ``<output>/quarantine``.
    """
    validated = materialize(validated, "checked_lines")
    datasets = {"quarantine": get_invalid_lines(validated).hint("rebalance")}
    datasets |= {feed: get_valid_rows(validated, feed) for feed in feeds}
    writes = [
        partial(replace_dataset, df, f"{output}/{name}")
        for name, df in datasets.items()
    ]
    return run_concurrently(validated.sparkSession, *writes)[0]


def append_order_files(
    lines: DataFrame, zone: Zone, table: str = "orders"
) -> DataFrame:
    """Append order files to a table, rejecting an entire file if any of its lines is invalid.

    Returns one row per file with its load status, invalid line count, and the row count and total
    amount now in the table for that path. Not idempotent: reloading a file appends its rows again.
    """
    validated = materialize(
        validate_csv_lines(lines, {"orders": ORDER_SCHEMA}), "checked_lines"
    )
    rejected = (
        get_invalid_lines(validated).groupBy("path").agg(F.count("*").alias("n_bad"))
    )
    accepted = salted_join(
        get_valid_rows(validated, "orders", "path"), rejected, ["path"], "left_anti"
    )
    ensure_zone(lines.sparkSession, zone)
    target = append_to_table(accepted.select(*ORDER_SCHEMA.names, "path"), zone, table)
    file_totals = target.groupBy("path").agg(
        F.count("*").alias("n_rows"), total_cents("purch_amt").alias("amount")
    )
    return (
        lines.filter(is_source_file("csv") & (feed_name() == "orders"))
        .select("path")
        .distinct()
        .join(rejected, "path", "left")
        .join(file_totals, "path", "left")
        .select(
            "path", F.col("n_bad").isNull().alias("loaded"), "n_bad", "n_rows", "amount"
        )
        .fillna(0)
    )


def csv_quarantine(spark: SparkSession, archive: str) -> DataFrame:
    """Load archived retail lines into five typed tables and return the quarantined lines."""
    validated = validate_csv_lines(read_table(spark, archive, "csv_lines"))
    quarantine = write_validated_feeds(
        validated, RETAIL_FEEDS, new_folder(spark, "retail_feeds")
    )
    return quarantine.withColumnRenamed("culprit", "bad_column")


def json_quarantine(spark: SparkSession, archive: str) -> DataFrame:
    """Load archived music lines into typed song and log tables and return the quarantined lines."""
    validated = validate_json_lines(read_table(spark, archive, "json_lines"))
    quarantine = write_validated_feeds(
        validated, MUSIC_FEEDS, new_folder(spark, "music_feeds")
    )
    return quarantine.withColumnRenamed("culprit", "bad_field")


def load_orders_append(spark: SparkSession, archive: str) -> DataFrame:
    """Load the archived order files into an empty table and return a per-file load report."""
    return append_order_files(
        read_table(spark, archive, "csv_lines"), make_scratch_zone(spark, "input")
    )
