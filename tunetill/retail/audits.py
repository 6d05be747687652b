"""Audit the corrections and missing, duplicate or conflicting ids that distort sales summaries."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetill.functions.money import total_cents
from tunetill.functions.times import month_start
from tunetill.operators.ranking import max_per_group
from tunetill.operators.skew import compute_hot_key_fanout, join_with_fanout
from tunetill.retail.loads import ORDER_VERSION_COLUMNS
from tunetill.retail.tables import (
    RetailTables,
    count_rows_per_key,
    read_feeds,
    read_orders,
    read_retail,
)
from tunetill.schemas import CUSTOMER_FEEDS, SALESMAN_FEEDS
from tunetill.sources.datasets import write_dataset
from tunetill.sources.scratch import checkpoint, new_folder

ORPHAN_STATUSES = ("missing", "unknown")


def with_key_statuses(tables: RetailTables) -> DataFrame:
    """Add ``customer_status`` and ``salesman_status`` columns to the orders.

    Each foreign key is ``missing`` (null), ``unknown`` (no match), ``single`` (one match),
    ``repeated`` (matches exact duplicates) or ``conflicting`` (matches rows that differ).
    """
    orders = tables.orders
    for entity, dimension in (
        ("customer", tables.customers),
        ("salesman", tables.salesmen),
    ):
        join_key = f"{entity}_id"
        status = (
            F.when(F.col(join_key).isNull(), "missing")
            .when(F.col("n_rows").isNull(), "unknown")
            .when(F.col("n_rows") == 1, "single")
            .when(F.col("n_versions") == 1, "repeated")
            .otherwise("conflicting")
        )
        fanout = compute_hot_key_fanout(tables.orders, [join_key])
        joined = join_with_fanout(
            orders,
            count_rows_per_key(dimension, [join_key]),
            [join_key],
            fanout,
            "left",
        )
        orders = joined.select(*orders.columns, status.alias(f"{entity}_status"))
    return orders


def audit_orders(tables: RetailTables, quarantine_path: str) -> DataFrame:
    """Aggregate order counts and amounts by delivery month and key status; quarantine orphans."""
    status_columns = ("customer_status", "salesman_status")
    orders = checkpoint(with_key_statuses(tables))
    is_orphan = F.col("customer_status").isin(*ORPHAN_STATUSES) | F.col(
        "salesman_status"
    ).isin(*ORPHAN_STATUSES)
    write_dataset(orders.filter(is_orphan).hint("rebalance"), quarantine_path)
    return orders.groupBy(
        month_start(F.col("file_date")).alias("month"), *status_columns
    ).agg(F.count("*").alias("n_orders"), total_cents("purch_amt").alias("amount"))


def find_key_conflicts(
    regional_feeds: Mapping[str, DataFrame], entity: str
) -> DataFrame:
    """Return ``customer`` or ``salesman`` ids with conflicting rows, and the columns that differ."""
    key = f"{entity}_id"
    labelled_feeds = [
        df.withColumn("region", F.lit(name)) for name, df in regional_feeds.items()
    ]
    combined = reduce(DataFrame.union, labelled_feeds).filter(F.col(key).isNotNull())
    attribute_columns = sorted(set(combined.columns) - {key, "region"})
    differing_columns = [
        F.when(
            (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1),
            name,
        )
        for name in attribute_columns
    ]
    return (
        combined.groupBy(key, *attribute_columns)
        .agg(
            F.count("*").alias("n"),
            F.min("region").alias("one"),
            F.max("region").alias("other"),
        )
        .groupBy(F.lit(entity).alias("entity"), F.col(key).alias("id"))
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_versions"),
            (F.min("one") != F.max("other")).alias("in_both_regions"),
            F.concat_ws(",", *differing_columns).alias("differing_columns"),
        )
        .filter(F.col("n_versions") > 1)
    )


def find_order_corrections(orders: DataFrame) -> DataFrame:
    """Return each order version that changed the amount or salesman, with the previous values.

    These rows explain retroactive changes to the totals and commissions of closed periods.
    """
    orders_with_id = orders.filter(F.col("order_id").isNotNull())
    # Deduplicate to one version per delivery day, so each window is bounded by the number of days.
    versions = max_per_group(
        orders_with_id, ["order_id", "file_date"], ORDER_VERSION_COLUMNS[1:]
    )
    order_window = Window.partitionBy("order_id").orderBy("file_date")
    tracked_columns = ("purch_amt", "salesman_id")
    return (
        versions.select(
            "order_id",
            "file_date",
            F.datediff("file_date", F.lag("file_date").over(order_window)).alias(
                "days_later"
            ),
            *[
                F.lag(name).over(order_window).alias(f"old_{name}")
                for name in tracked_columns
            ],
            *tracked_columns,
        )
        .filter(F.col("days_later").isNotNull())
        .filter("NOT (purch_amt <=> old_purch_amt AND salesman_id <=> old_salesman_id)")
    )


def order_integrity_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Audit the archive for orders and amounts that the summaries would drop or duplicate."""
    return audit_orders(
        read_retail(spark, archive), new_folder(spark, "orphaned_orders")
    )


def regional_key_conflicts(spark: SparkSession, archive: str) -> DataFrame:
    """Return archived customer and salesman ids with conflicting rows within or across regions."""
    feeds = read_feeds(spark, archive)
    customer_conflicts = find_key_conflicts(
        {name: feeds[name] for name in CUSTOMER_FEEDS}, "customer"
    )
    salesman_conflicts = find_key_conflicts(
        {name: feeds[name] for name in SALESMAN_FEEDS}, "salesman"
    )
    return customer_conflicts.union(salesman_conflicts)


def order_corrections(spark: SparkSession, archive: str) -> DataFrame:
    """Return the change log of the archived orders."""
    return find_order_corrections(read_orders(spark, archive))
