"""Load a raw zone directly from the archive so that SQL users can query it by table name."""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tunetill.retail.tables import read_feeds, read_orders, read_retail
from tunetill.schemas import (
    BIGINT,
    DATE,
    ORDER_SCHEMA,
    REGIONAL_FEEDS,
    RETAIL_FEEDS,
    build_schema,
)
from tunetill.session import run_concurrently
from tunetill.sources import zones
from tunetill.sources.archive import split_delivery_periods, read_table
from tunetill.sources.datasets import replace_dataset
from tunetill.sources.feeds import (
    has_line_breaks,
    read_csv_with_inferred_schema,
    write_csv,
)
from tunetill.sources.lines import SOURCE_FOLDER
from tunetill.sources.restore import restore_retail_delivery
from tunetill.sources.scratch import new_folder

ORDER_LEDGER_SCHEMA = build_schema(
    order_id=BIGINT, booked_on=DATE, amount=DecimalType(18, 2)
)
COMBINED_FEED_SCHEMA = build_schema(
    **{f.name: f.dataType for feed in RETAIL_FEEDS.values() for f in feed}
)


def write_feed_tables(
    spark: SparkSession, feeds: Mapping[str, DataFrame], zone: zones.Zone
) -> dict[str, DataFrame]:
    """Overwrite one table per feed concurrently and return the tables as read back."""
    zones.ensure_zone(spark, zone)
    write_tasks = [
        partial(zones.replace_table, df, zone, feed) for feed, df in feeds.items()
    ]
    return dict(zip(feeds, run_concurrently(spark, *write_tasks)))


def ingest_csv_with_inferred_schema(
    spark: SparkSession,
    path: str,
    view_name: str,
    zone: zones.Zone,
    table: str,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Register a CSV as a temporary view, save the view as a table, and return the table.

    Column names come from the header and types are inferred from all values. Rerunning on a
    changed file replaces the view, the data and the schema.
    """
    read_csv_with_inferred_schema(
        spark, path, multiline=multiline
    ).createOrReplaceTempView(view_name)
    zones.ensure_zone(spark, zone)
    return zones.replace_table(spark.table(view_name), zone, table)


def list_table_row_counts(spark: SparkSession, zone: zones.Zone) -> DataFrame:
    """Return (table_name, n_rows) for each table in a zone. The zone must not be empty."""
    table_names = [
        table.name
        for table in spark.catalog.listTables(zone.name)
        if not table.isTemporary
    ]
    row_counts = [
        spark.table(zone.table(name)).agg(F.lit(name), F.count("*"))
        for name in table_names
    ]
    return reduce(DataFrame.union, row_counts).toDF("table_name", "n_rows")


def extended_raw_zone(spark: SparkSession, archive_path: str) -> DataFrame:
    """Load the regional feeds, add the orders in a second load, and return table row counts."""
    raw_zone = zones.make_scratch_zone(spark, "raw")
    feeds = read_feeds(spark, archive_path)
    write_feed_tables(spark, {feed: feeds[feed] for feed in REGIONAL_FEEDS}, raw_zone)
    write_feed_tables(spark, {"orders": feeds["orders"]}, raw_zone)
    return list_table_row_counts(spark, raw_zone)


def rebuilt_raw_zone(spark: SparkSession, archive_path: str) -> DataFrame:
    """Reset a zone of old customer snapshots, load the current feeds, and return row counts."""
    raw_zone = zones.make_scratch_zone(spark, "raw")
    snapshots = read_table(spark, archive_path, "customer_snapshots")
    write_feed_tables(
        spark,
        {"snapshots": snapshots, "customer_lo": snapshots.filter("shard = 'lo'")},
        raw_zone,
    )
    zones.reset_zone(spark, raw_zone)
    for feed, df in read_feeds(spark, archive_path).items():
        zones.create_table_if_absent(df, raw_zone, feed)
    return list_table_row_counts(spark, raw_zone)


def raw_orders_table(spark: SparkSession, archive_path: str) -> DataFrame:
    """Write the orders to a raw zone and read them back by qualified table name."""
    raw_zone = zones.make_scratch_zone(spark, "raw")
    return write_feed_tables(
        spark, {"orders": read_orders(spark, archive_path)}, raw_zone
    )["orders"]


def refreshed_customer_table(spark: SparkSession, archive_path: str) -> DataFrame:
    """Overwrite a table of old customer snapshots with the current customers of both regions."""
    raw_zone = zones.make_scratch_zone(spark, "raw")
    write_feed_tables(
        spark,
        {"customers": read_table(spark, archive_path, "customer_snapshots")},
        raw_zone,
    )
    return zones.replace_table(
        read_retail(spark, archive_path).customers, raw_zone, "customers"
    )


def order_ledger_table(spark: SparkSession, archive_path: str) -> DataFrame:
    """Write the orders to a table with an explicit schema and a decimal amount column."""
    raw_zone = zones.make_scratch_zone(spark, "raw")
    zones.ensure_zone(spark, raw_zone)
    orders = read_orders(spark, archive_path).select(
        "order_id", "order_date", "purch_amt"
    )
    return zones.recreate_table(orders, raw_zone, "order_ledger", ORDER_LEDGER_SCHEMA)


def accumulated_orders_table(spark: SparkSession, archive_path: str) -> DataFrame:
    """Append the orders to a table incrementally, one delivery period at a time."""
    raw_zone = zones.make_scratch_zone(spark, "raw")
    orders = read_orders(spark, archive_path)
    zones.ensure_zone(spark, raw_zone)
    for period in split_delivery_periods(orders):
        table_df = zones.append_to_table(
            orders.filter(period.covers()), raw_zone, "orders"
        )
    return table_df


def raw_tables_inferred_job(spark: SparkSession, archive_path: str) -> DataFrame:
    """Export the five feeds as CSV, load each with an inferred schema, and return their union."""
    feeds = read_feeds(spark, archive_path)
    landing_path = new_folder(spark, "landing")
    restore_retail_delivery(spark, feeds, landing_path, date.today())
    raw_zone = zones.make_scratch_zone(spark, "raw")
    multiline = has_line_breaks(*feeds.values())
    zones.ensure_zone(spark, raw_zone)

    def load_feed(feed: str) -> DataFrame:
        path = f"{landing_path}/{SOURCE_FOLDER}/{feed}.csv"
        view_name = f"{feed}_csv"
        table_df = ingest_csv_with_inferred_schema(
            spark, path, view_name, raw_zone, feed, multiline=multiline
        )
        return _align_with_column_types(table_df, COMBINED_FEED_SCHEMA).select(
            F.lit(feed).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(load_feed, feed) for feed in feeds]),
    )


def detected_orders_table(spark: SparkSession, archive_path: str) -> DataFrame:
    """Export the orders as CSV and load them into a table with an inferred schema."""
    raw_zone = zones.make_scratch_zone(spark, "raw")
    orders = read_orders(spark, archive_path)
    zones.ensure_zone(spark, raw_zone)
    path = new_folder(spark, "orders_csv")
    write_csv(orders.select(*ORDER_SCHEMA.names), path)
    return _align_with_column_types(
        zones.append_to_table(
            read_csv_with_inferred_schema(spark, path), raw_zone, "orders"
        ),
        ORDER_SCHEMA,
    )


def salesmen_dataset(spark: SparkSession, archive_path: str) -> DataFrame:
    """Write the salesmen of both regions as one Parquet dataset, outside the catalog."""
    return replace_dataset(
        read_retail(spark, archive_path).salesmen, new_folder(spark, "salesmen")
    )


def snapshots_dataset(spark: SparkSession, archive_path: str) -> DataFrame:
    """Write the customer snapshots partitioned by delivery date and region, outside the catalog."""
    snapshots = read_table(spark, archive_path, "customer_snapshots")
    return replace_dataset(
        snapshots, new_folder(spark, "snapshots"), ["file_date", "shard"]
    )


def _align_with_column_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with null.

    A leading ``column_types`` column lists the original data types.
    """
    aligned_cols = [
        (F.col(field.name) if field.name in df.columns else F.lit(None)).cast(
            field.dataType
        )
        for field in schema
    ]
    column_types = F.lit(",".join(dtype for _, dtype in df.dtypes))
    return df.select(column_types, *aligned_cols).toDF("column_types", *schema.names)
