"""Command-line interface. Run with ``python -m tunetill <command> ...`` or ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tunetill.landing.autodetect import load_csv
from tunetill.landing.promotion import promote_lines
from tunetill.music import erasure
from tunetill.music import loads as music_loads
from tunetill.music.events import read_log, read_songs
from tunetill.music.star import FIRST_SHARD
from tunetill.plans import archiving, music_star
from tunetill.plans.raw_zone import ingest_csv_with_inferred_schema
from tunetill.plans.retail_append import DeliveryRejected, run_append
from tunetill.plans.retail_landing import run_backfill
from tunetill.plans.retail_refresh import run_refresh
from tunetill.registry import discover_archive_queries
from tunetill.retail import loads as retail_loads
from tunetill.retail.summaries import SUMMARY_PRECISION
from tunetill.retail.tables import read_orders, read_retail
from tunetill.sources.archive import Period, read_table
from tunetill.sources.lines import HiddenDelivery
from tunetill.sources.markers import DeliveryNotAnnounced
from tunetill.sources.zones import Zone
from tunetill.streaming import listeners, orders, plays
from tunetill.streaming.runtime import read_delivery_stream

LOG_STREAMS = {
    "hourly-plays": plays.keep_hourly_plays,
    "trending-artists": plays.keep_trending_artists,
    "listening-sessions": listeners.keep_listening_sessions,
    "subscription-links": listeners.keep_subscription_links,
}


def zone(text: str) -> Zone:
    """Parse a ``name=location`` argument into a zone."""
    name, location = text.split("=", 1)
    return Zone(name, location)


def year_month(text: str) -> date:
    """Parse a ``yyyy-MM`` argument into the first day of that month."""
    return datetime.strptime(text, "%Y-%m").date()


# Command parameters map to CLI options. Parameters without a default are required.
OPTIONS = {
    "archive": dict(help="folder of archive tables"),
    "day": dict(type=date.fromisoformat, help="delivery day, as yyyy-MM-dd"),
    "every": dict(help="keep running with this trigger interval, such as '1 minute'"),
    "inbox": dict(help="folder in which the stream's files arrive"),
    "inputs": dict(type=zone, help="input zone, as name=location"),
    "into": dict(help="name of the table in the input zone"),
    "landing": dict(help="landing area: the folder that holds source/"),
    "marker": dict(choices=["csv", "json"], help="the extension of the day's marker"),
    "month": dict(type=year_month, help="as yyyy-MM"),
    "multiline": dict(
        action="store_true", help="allow line breaks inside quoted CSV values"
    ),
    "name": dict(help="one of the names that the 'list' command shows"),
    "output": dict(help="folder to write to"),
    "overwrite": dict(action="store_true", help="replace the stored orders and totals"),
    "path": dict(help="a file, or a folder of files"),
    "precision": dict(type=int, help="digits of a salesman's total, cents included"),
    "results": dict(type=zone, help="result zone, as name=location"),
    "shard": dict(help="the song shard that plays are matched with; '*/*/*' for all"),
    "source": dict(help="folder that holds song-data/ and log-data/"),
    "stage": dict(choices=["songs", "log"], help="run only this stage"),
    "staging": dict(help="staging area"),
    "table": dict(choices=LOG_STREAMS, help="the table to keep current"),
}


def music_star_schema(spark, source, output, shard=FIRST_SHARD, stage=None):
    """Build the star schema from well-formed JSON files."""
    if stage == "songs":
        music_star.run_song_stage(spark, source, output)
    elif stage == "log":
        music_star.run_log_stage(spark, source, output, shard)
    else:
        music_star.run_star_job(spark, source, output, shard)


def music_landing(spark, landing, output):
    """Build the star schema from a raw landing area, quarantining invalid records."""
    music_star.run_landing_job(spark, landing, output)


def music_daily(spark, archive, output, day):
    """Merge one day's deliveries into the current users table and the songplays fact table."""
    log_df = read_log(spark, archive)
    period = Period(day, day)
    music_loads.merge_users(log_df.filter(period.covers()), f"{output}/current_users")
    music_loads.load_songplays_incrementally(
        log_df, read_songs(spark, archive), period, f"{output}/songplays"
    )


def rebuild_month(spark, archive, output, month):
    """Rebuild one month of the songplays fact table against the full song catalogue."""
    log_df = read_log(spark, archive)
    songs_df = read_songs(spark, archive)
    music_loads.rebuild_month(
        log_df, songs_df, f"{output}/songplays_table", month.year, month.month
    )


def erase_listeners(spark, path, output):
    """Erase the users listed in a text file (one ID per line) from a stored star schema."""
    erasure.erase_listeners(spark.read.text(path).toDF("user_id"), output)


def compact_log(spark, archive, output):
    """Deduplicate the event log and rewrite it partitioned by month."""
    music_loads.compact_log(read_log(spark, archive), f"{output}/log_by_month")


def retail_refresh(
    spark,
    landing,
    inputs,
    results,
    day,
    precision=SUMMARY_PRECISION,
    multiline=False,
    marker="csv",
):
    """Rebuild the raw and result zones from five CSV files."""
    options = dict(precision=precision, multiline=multiline, marker=marker)
    run_refresh(spark, landing, inputs, results, day, **options)


def retail_append(
    spark, landing, staging, inputs, results, day, multiline=False, overwrite=False
):
    """Append a delivery's orders and a snapshot of cumulative order totals."""
    options = dict(multiline=multiline, overwrite=overwrite)
    run_append(spark, landing, staging, inputs, results, day, **options)


def store_csv(spark, path, inputs, into, multiline=False):
    """Overwrite a table from a CSV file, inferring the schema."""
    ingest_csv_with_inferred_schema(
        spark, path, f"{into}_csv", inputs, into, multiline=multiline
    )


def append_csv(spark, path, inputs, into):
    """Append CSV files to a table, creating it with an inferred schema if it does not exist."""
    load_csv(spark, path, inputs, into).groupBy("outcome").count().show()


def retail_backfill(spark, landing, output, day=None, precision=SUMMARY_PRECISION):
    """Backfill daily summaries from raw deliveries for one or all days with a marker file."""
    run_backfill(spark, landing, output, day and [day], precision=precision)


def merge_orders(spark, archive, output, day):
    """Upsert one day's order records into the current orders table."""
    orders_df = read_orders(spark, archive).filter(F.col("file_date") == day)
    retail_loads.merge_orders(
        orders_df, f"{output}/orders", f"{output}/quarantine/load={day}"
    )


def merge_customers(spark, archive, output, day):
    """Merge one day's full customer snapshot into the customer history table."""
    snapshot_df = read_table(spark, archive, "customer_snapshots").filter(
        F.col("file_date") == day
    )
    if snapshot_df.isEmpty():
        raise SystemExit(
            f"No customers were delivered on {day}; merging would close them all"
        )
    retail_loads.merge_customer_delivery(snapshot_df, day, f"{output}/customer_history")


def archive_delivery(spark, landing, archive, day):
    """Add one day's files to the archive used by queries. Requires the day's marker file."""
    archiving.archive_day(spark, landing, archive, day)


def promote(spark, landing, staging):
    """Stage the lines of all CSV and JSON files in the landing area."""
    promote_lines(spark, landing, staging)


def ingest_orders(spark, landing, output):
    """Ingest new order files for days with a marker file."""
    orders.ingest_ready_orders(spark, landing, output)


def stream_log(spark, table, inbox, output, every=None):
    """Incrementally update a table from a stream of Parquet log files."""
    LOG_STREAMS[table](read_delivery_stream(spark, inbox, "log_data"), output, every)


def stream_songplays(spark, source, archive, output, every=None):
    """Incrementally update the songplays fact table from a stream of JSON log files."""
    log_stream = plays.read_log_stream(spark, source)
    with plays.prepare_song_lookup(read_songs(spark, archive)) as song_lookup_df:
        plays.maintain_songplays(log_stream, song_lookup_df, output, every)


def stream_sales(spark, inbox, archive, output, every=None):
    """Incrementally update sales totals from a stream of Parquet order files."""
    orders_stream = read_delivery_stream(spark, inbox, "retail_orders")
    orders.keep_sales_totals(
        orders_stream, read_retail(spark, archive).salesmen, output, every
    )


def query(spark, name, archive, output=None):
    """Run an archive query and preview the result, or write it to a new Parquet directory."""
    queries = discover_archive_queries()
    if name not in queries:
        raise SystemExit(f"No query is called {name}; the 'list' command shows them")
    result_df = queries[name](spark, archive)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


COMMANDS: Sequence[Callable] = (
    music_star_schema,
    music_landing,
    music_daily,
    rebuild_month,
    erase_listeners,
    compact_log,
    retail_refresh,
    retail_append,
    store_csv,
    append_csv,
    retail_backfill,
    merge_orders,
    merge_customers,
    archive_delivery,
    promote,
    ingest_orders,
    stream_log,
    stream_songplays,
    stream_sales,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog="tunetill")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for param in list(inspect.signature(command).parameters.values())[1:]:
            required = param.default is param.empty
            default = None if required else param.default
            subparser.add_argument(
                f"--{param.name}",
                required=required,
                default=default,
                **OPTIONS[param.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command in the Spark session configured by ``spark-submit``."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query_fn in discover_archive_queries().items():
            print(f"{name:34}{inspect.getdoc(query_fn).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tunetill").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tunetill {command.__name__}").getOrCreate()
    try:
        command(spark, **options)
    except (DeliveryNotAnnounced, DeliveryRejected, HiddenDelivery) as error:
        raise SystemExit(str(error)) from error
