"""Incremental loads that maintain stored retail tables as deliveries arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.functions.money import total_cents
from tunetill.operators.ranking import max_per_group
from tunetill.retail.tables import read_orders
from tunetill.schemas import BIGINT, DATE, ORDER_SCHEMA, STRING, build_schema
from tunetill.session import run_concurrently
from tunetill.sources.archive import (
    get_delivery_days,
    split_delivery_periods,
    read_table,
)
from tunetill.sources.datasets import write_dataset
from tunetill.sources.merging import LayeredDataset, MergedDataset
from tunetill.sources.scratch import new_folder
from tunetill.sources.zones import (
    create_table_if_absent,
    ensure_zone,
    replace_table,
    make_scratch_zone,
)

# An order's current version is the row that sorts highest by these columns.
ORDER_VERSION_COLUMNS = (
    "file_date",
    "purch_amt",
    "order_date",
    "customer_id",
    "salesman_id",
)
CURRENT_ORDER_SCHEMA = build_schema(ORDER_SCHEMA, file_date=DATE, first_file_date=DATE)

CUSTOMER_TRACKED_COLUMNS = ("cust_name", "city", "grade", "salesman_id")
CUSTOMER_VERSION_SCHEMA = build_schema(
    customer_id=BIGINT,
    valid_from=DATE,
    valid_to=DATE,
    cust_name=STRING,
    city=STRING,
    grade=BIGINT,
    salesman_id=BIGINT,
    closed=STRING,
)
OPEN_VERSION_PARTITION = "never"


def current_orders_dataset(path: str) -> LayeredDataset:
    """Return the current orders table, which has one row per order id."""
    return LayeredDataset(path, CURRENT_ORDER_SCHEMA, "order_id", latest_versions)


def prepare_order_changes(deliveries: DataFrame) -> DataFrame:
    """Drop records with a null order id and add ``first_file_date`` to match the table schema."""
    return deliveries.dropna(subset="order_id").withColumn(
        "first_file_date", F.col("file_date")
    )


def latest_versions(orders: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each order, keeping its earliest ``first_file_date``."""
    first_seen = F.min("first_file_date").alias("first_file_date")
    return max_per_group(orders, ["order_id"], ORDER_VERSION_COLUMNS, first_seen)


def merge_orders(deliveries: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Upsert order records into the current orders table and return the table.

    Records with a null ``order_id`` overwrite ``quarantine_path``, so use a separate path per load.
    Loads are idempotent and can be applied in any order.
    """
    spark = deliveries.sparkSession
    table = current_orders_dataset(path)
    run_concurrently(
        spark,
        lambda: write_dataset(
            deliveries.filter("order_id IS NULL").hint("rebalance"), quarantine_path
        ),
        lambda: table.add(prepare_order_changes(deliveries)),
    )
    return table.read(spark)


def customer_history_dataset(path: str) -> MergedDataset:
    """Return the customer history table, partitioned by the date each version was closed."""
    return MergedDataset(path, CUSTOMER_VERSION_SCHEMA, "closed")


def merge_customer_delivery(delivery: DataFrame, day: date, path: str) -> None:
    """Merge a full customer snapshot into the SCD Type 2 history, unless it already covers ``day``.

    Changed and absent customers have their version closed; new, changed and returning ones get a
    new version. Only open versions are read, so the cost does not grow with the history.
    """
    tracked_values = F.struct(*CUSTOMER_TRACKED_COLUMNS)
    incoming = delivery.dropna(subset="customer_id").groupBy("customer_id")
    incoming = incoming.agg(F.max(tracked_values).alias("new"))
    old, new = F.col("old"), F.col("new")
    has_changed = ~old.eqNullSafe(new)

    def apply_changes(open_versions: DataFrame) -> DataFrame:
        existing = open_versions.select(
            "customer_id", "valid_from", tracked_values.alias("old")
        )
        old_version = (old, F.col("valid_from"), F.when(has_changed, day))
        new_version = (F.when(has_changed, new), F.lit(day), F.lit(None))
        versions = F.stack(F.lit(2), *old_version, *new_version).alias(
            "values", "valid_from", "valid_to"
        )
        return (
            existing.join(incoming, "customer_id", "full")
            .select("customer_id", versions)
            .filter(F.col("values").isNotNull())
            .select("customer_id", "valid_from", "valid_to", "values.*")
            .withColumn(
                "closed",
                F.coalesce(
                    F.col("valid_to").cast("string"), F.lit(OPEN_VERSION_PARTITION)
                ),
            )
        )

    history = customer_history_dataset(path)
    history.rewrite(
        delivery.sparkSession,
        apply_changes,
        [OPEN_VERSION_PARTITION, day],
        number=int(f"{day:%Y%m%d}"),
    )


def orders_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert the archived order deliveries into a current orders table, one batch at a time."""
    orders = read_orders(spark, archive)
    output_dir = new_folder(spark, "current_orders")
    for period in split_delivery_periods(orders):
        quarantine_path = f"{output_dir}/quarantine/load={period.first}"
        current_orders = merge_orders(
            orders.filter(period.covers()), f"{output_dir}/orders", quarantine_path
        )
    return current_orders


def customer_history_merge(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the archived customer snapshots into an SCD Type 2 history table."""
    snapshots = read_table(spark, archive, "customer_snapshots")
    path = new_folder(spark, "customer_history")
    for day in get_delivery_days(snapshots):
        merge_customer_delivery(snapshots.filter(F.col("file_date") == day), day, path)
    return customer_history_dataset(path).read(spark).drop("closed")


def compare_load_modes(
    spark: SparkSession, archive: str, second_load_from: date = date(2025, 1, 1)
) -> DataFrame:
    """Load two order batches in create-if-absent and replace modes, and summarize both tables."""
    orders = read_orders(spark, archive)
    raw = make_scratch_zone(spark, "raw")
    ensure_zone(spark, raw)
    is_first_batch = F.col("file_date") < second_load_from
    for batch in (orders.filter(is_first_batch), orders.filter(~is_first_batch)):
        if_absent_table = create_table_if_absent(batch, raw, "orders_if_absent")
        replaced_table = replace_table(batch, raw, "orders_replaced")
    return (
        if_absent_table.withColumn("mode", F.lit("if_absent"))
        .union(replaced_table.withColumn("mode", F.lit("replace")))
        .groupBy("mode", "file_date")
        .agg(F.count("*").alias("n_rows"), total_cents("purch_amt").alias("amount"))
    )
