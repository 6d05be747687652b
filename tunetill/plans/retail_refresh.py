"""Rebuild the raw and result zones from five CSV files."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from tunetill.plans.raw_zone import write_feed_tables
from tunetill.retail.summaries import (
    SALESMAN_GROUP_COLUMNS,
    SUMMARY_PRECISION,
    compute_refresh_totals,
)
from tunetill.retail.tables import RetailTables, read_feeds
from tunetill.schemas import REGIONAL_FEEDS, RETAIL_FEEDS, STRING, build_schema
from tunetill.sources.feeds import has_line_breaks, read_csv_by_header
from tunetill.sources.lines import SOURCE_FOLDER
from tunetill.sources.markers import require_marker
from tunetill.sources.restore import restore_retail_delivery
from tunetill.sources.scratch import new_folder
from tunetill.sources.zones import Zone, recreate_table, reset_zone, make_scratch_zone


def run_refresh(
    spark: SparkSession,
    landing: str,
    raw: Zone,
    results: Zone,
    run_date: date,
    *,
    precision: int = SUMMARY_PRECISION,
    multiline: bool = False,
    marker: str = "csv",
) -> DataFrame:
    """Load ``<landing>/source/<feed>.csv`` into five raw tables and return ``retail_summary``.

    The zones are reset only if all five files and the run date's marker file (with extension
    ``marker``) exist. Every table is fully overwritten, so an interrupted run can be recovered by
    rerunning it in any session.
    """
    require_marker(spark, landing, run_date, marker)
    read_feed = partial(read_csv_by_header, spark, multiline=multiline)
    feeds = {
        feed: read_feed(f"{landing}/{SOURCE_FOLDER}/{feed}.csv", schema)
        for feed, schema in RETAIL_FEEDS.items()
    }
    reset_zone(spark, raw)
    reset_zone(spark, results)
    raw_tables = write_feed_tables(spark, feeds, raw)
    # Extra columns added upstream are stored, but ignored for deduplication.
    regional_feeds = {
        feed: raw_tables[feed].select(*schema.names)
        for feed, schema in REGIONAL_FEEDS.items()
    }
    tables = RetailTables.from_feeds(raw_tables | regional_feeds)
    totals = compute_refresh_totals(tables, precision).orderBy(*SALESMAN_GROUP_COLUMNS)
    summary_schema = build_schema(
        name=STRING, city=STRING, total_purch_amt=DecimalType(precision, 2)
    )
    return recreate_table(totals, results, "retail_summary", summary_schema)


def retail_refresh_job(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the archived retail feeds through :func:`run_refresh` as today's CSV delivery."""
    landing = new_folder(spark, "landing")
    today = date.today()
    feeds = read_feeds(spark, archive)
    restore_retail_delivery(spark, feeds, landing, today)
    multiline = has_line_breaks(*feeds.values())
    raw = make_scratch_zone(spark, "raw")
    results = make_scratch_zone(spark, "results")
    return run_refresh(spark, landing, raw, results, today, multiline=multiline)
