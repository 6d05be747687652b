"""Flat extracts of the retail archive: intermediate stages of the summaries, and aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.functions.money import exact_sum, to_cents
from tunetill.retail.summaries import order_details, compute_refresh_totals
from tunetill.retail.tables import read_orders, read_retail
from tunetill.sources.scratch import checkpoint


def all_customer_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Return customers from both regions, including duplicates."""
    return read_retail(spark, archive).customers


def distinct_customer_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Return customers from both regions, with exact duplicates removed."""
    return read_retail(spark, archive).without_repeats().customers


def salesman_directory(spark: SparkSession, archive: str) -> DataFrame:
    """Return distinct salesman rows from both regions, sorted by name with nulls first."""
    salesmen = read_retail(spark, archive).without_repeats().salesmen
    return salesmen.orderBy("name", "city", "salesman_id", "commission")


def refresh_order_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Return the refresh summary's input rows: orders with a matching customer and salesman."""
    return order_details(
        read_retail(spark, archive).without_repeats(), keep_unmatched=False
    )


def append_order_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Return the append summary's input rows: all customer rows, with or without orders."""
    return order_details(read_retail(spark, archive))


def orders_with_zero_amounts(spark: SparkSession, archive: str) -> DataFrame:
    """Return orders with null amounts replaced by 0."""
    return read_orders(spark, archive).withColumn(
        "purch_amt", F.coalesce("purch_amt", F.lit(0))
    )


def orders_in_cents(spark: SparkSession, archive: str) -> DataFrame:
    """Return orders with decimal amounts, for systems that do not accept floating-point values."""
    return read_orders(spark, archive).withColumn(
        "purch_amt", to_cents(F.col("purch_amt"))
    )


def salesman_daily_sales(spark: SparkSession, archive: str) -> DataFrame:
    """Return total sales per salesman id and order date, or null where all amounts are null."""
    return _aggregate_daily_sales(read_orders(spark, archive))


def salesman_daily_sales_or_zero(spark: SparkSession, archive: str) -> DataFrame:
    """Return total sales per salesman id and order date, or 0 where all amounts are null."""
    return _aggregate_daily_sales(orders_with_zero_amounts(spark, archive))


def customer_spend(spark: SparkSession, archive: str) -> DataFrame:
    """Return the total order amount per customer id, rounded to two decimal places."""
    total = F.round(exact_sum("purch_amt"), 2).cast("double")
    return read_orders(spark, archive).groupBy("customer_id").agg(total.alias("amount"))


def city_sales_shares(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate the refresh summary by city and compute each city's share of total sales."""
    return spark.sql(
        """
        WITH cities AS (
            SELECT city, count(*) AS n_salesmen, CAST(sum(total_purch_amt) AS DOUBLE) AS amount
            FROM {summary}
            GROUP BY city
        )
        SELECT *, try_divide(amount, (SELECT sum(amount) FROM cities)) AS share
        FROM cities
        """,
        summary=checkpoint(
            compute_refresh_totals(read_retail(spark, archive), precision=18)
        ),
    )


def _aggregate_daily_sales(orders: DataFrame) -> DataFrame:
    total = to_cents(exact_sum("purch_amt"))
    return orders.groupBy("salesman_id", "order_date").agg(total.alias("amount"))
