"""Salesman reports: commissions, top customers, sales credit attribution and city trends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetill.functions.money import (
    exact_sum,
    subtotals_in_cents,
    to_cents,
    total_cents,
)
from tunetill.functions.times import month_start
from tunetill.operators.ranking import max_per_group, top_n_per_group
from tunetill.operators.skew import (
    compute_hot_key_fanout,
    join_with_fanout,
    salted_join,
)
from tunetill.retail.loads import ORDER_VERSION_COLUMNS
from tunetill.retail.tables import RetailTables, read_orders, read_retail
from tunetill.sources.scratch import checkpoint


def compute_monthly_commissions(tables: RetailTables) -> DataFrame:
    """Compute monthly sales and commission per known salesman from each order's latest version.

    If a salesman has several commission rates, the highest is used.
    """
    orders_with_id = tables.orders.dropna(subset="order_id")
    current_orders = max_per_group(orders_with_id, ["order_id"], ORDER_VERSION_COLUMNS)
    rates = tables.salesmen.groupBy("salesman_id").agg(
        F.max("commission").alias("rate")
    )
    return (
        current_orders.dropna(subset="order_date")
        .groupBy("salesman_id", month_start(F.col("order_date")).alias("month"))
        .agg(F.count("*").alias("n_orders"), total_cents("purch_amt").alias("amount"))
        .join(rates, "salesman_id")
        .withColumn("commission_due", F.col("amount") * F.col("rate"))
    )


def get_top_customers(tables: RetailTables, top_n: int = 3) -> DataFrame:
    """Return each known salesman's ``top_n`` known customers by spend; ties go to the lowest id."""
    customer_totals = tables.orders.groupBy("salesman_id", "customer_id").agg(
        F.count("*").alias("n_orders"), total_cents("purch_amt").alias("amount")
    )
    customer_names = tables.customers.groupBy("customer_id").agg(
        F.min("cust_name").alias("cust_name")
    )
    fanout = compute_hot_key_fanout(tables.orders, ["customer_id"])
    enriched_totals = join_with_fanout(
        customer_totals, customer_names, ["customer_id"], fanout
    )
    return (
        top_n_per_group(
            enriched_totals, ["salesman_id"], [F.desc("amount"), "customer_id"], top_n
        )
        .join(tables.salesmen.select("salesman_id").distinct(), "salesman_id")
        .select("salesman_id", "rank", "customer_id", "cust_name", "n_orders", "amount")
    )


def compute_credit_split(tables: RetailTables) -> DataFrame:
    """Compute each salesman's sales to assigned customers, and sales won from and lost to others.

    A customer may be assigned to several salesmen. A sale by anyone else counts in full as a loss
    for each of them, so those sales are aggregated per customer before joining to the assignments.
    """
    join_keys = ["customer_id", "salesman_id"]
    assignments = checkpoint(tables.customers.select(*join_keys).dropna().distinct())
    sales = checkpoint(
        tables.orders.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(exact_sum("purch_amt").alias("amount"))
        .join(assignments.withColumn("is_own", F.lit(True)), join_keys, "left")
    )
    unmatched_sales = sales.filter(F.col("is_own").isNull())
    unmatched_totals = unmatched_sales.groupBy("customer_id").agg(
        F.sum("amount").alias("amount")
    )
    assigned_customers = assignments.select("customer_id").distinct()
    sales_by_credit_type = {
        "own_amount": sales.filter("is_own"),
        "won_amount": salted_join(unmatched_sales, assigned_customers, ["customer_id"]),
        "lost_amount": salted_join(assignments, unmatched_totals, ["customer_id"]),
    }
    own_sales, won_sales, lost_sales = (
        df.select("salesman_id", F.lit(credit_type).alias("kind"), "amount")
        for credit_type, df in sales_by_credit_type.items()
    )
    amounts = [
        F.when(F.col("kind") == credit_type, F.col("amount"))
        for credit_type in sales_by_credit_type
    ]
    totals = (
        own_sales.union(won_sales)
        .union(lost_sales)
        .groupBy("salesman_id")
        .agg(*map(subtotals_in_cents, amounts))
    )
    return totals.toDF("salesman_id", *sales_by_credit_type)


def estimate_order_quantiles(orders: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order amounts, per salesman and overall.

    Each estimate is an observed amount whose rank is off by at most ``rank_error`` times the group
    size. Estimates come from bounded, mergeable sketches, so no group needs a full sort.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "purch_amt", list(quantiles.values()), round(1 / rank_error)
    )
    scope = F.when(F.grouping("salesman_id") == 1, "all").otherwise("salesman")
    return (
        orders.filter(F.col("purch_amt").isNotNull())
        .rollup("salesman_id")
        .agg(
            scope.alias("scope"),
            F.count("*").alias("n_orders"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
        .select("scope", "salesman_id", "n_orders", *quantiles)
    )


def compute_daily_city_sales(tables: RetailTables) -> DataFrame:
    """Return (city, day, n_orders, amount) for each day on which a city's salesmen had orders.

    A salesman with several cities is assigned to the one that sorts first.
    """
    grouped_salesmen = tables.salesmen.dropna(subset="city").groupBy("salesman_id")
    orders = tables.orders.dropna(subset="order_date").select(
        "salesman_id", F.col("order_date").alias("day"), "purch_amt"
    )
    return (
        salted_join(
            orders, grouped_salesmen.agg(F.min("city").alias("city")), ["salesman_id"]
        )
        .groupBy("city", "day")
        .agg(F.count("*").alias("n_orders"), total_cents("purch_amt").alias("amount"))
    )


def fill_missing_days(daily_sales: DataFrame, through: date | None = None) -> DataFrame:
    """Zero-fill missing days in the output of :func:`compute_daily_city_sales`.

    Each city's series ends on its last day with orders, or on ``through`` if that is later.
    """
    # There is one row per city and day, so each window is bounded by the number of days.
    next_day = F.lead("day").over(Window.partitionBy("city").orderBy("day"))
    exclusive_end = F.date_add(F.greatest("day", F.lit(through)), 1)
    has_orders = F.col("offset") == 0
    return (
        daily_sales.withColumn(
            "span", F.datediff(F.coalesce(next_day, exclusive_end), "day")
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            "city",
            F.date_add("day", "offset").alias("day"),
            F.when(has_orders, F.col("n_orders")).otherwise(0).alias("n_orders"),
            F.when(has_orders, F.col("amount")).otherwise(0).alias("amount"),
        )
    )


def compute_city_trends(tables: RetailTables) -> DataFrame:
    """Compute gap-filled daily sales per city, with rolling seven-day and cumulative totals."""
    city_window = Window.partitionBy("city").orderBy("day")
    return fill_missing_days(compute_daily_city_sales(tables)).withColumns(
        {
            "amount_7d": to_cents(F.sum("amount").over(city_window.rowsBetween(-6, 0))),
            "amount_to_date": to_cents(F.sum("amount").over(city_window)),
        }
    )


def salesman_commission_monthly(spark: SparkSession, archive: str) -> DataFrame:
    """Return the monthly commission due to each salesman in the archive."""
    return compute_monthly_commissions(read_retail(spark, archive))


def top_customers_per_salesman(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top three customers by spend for each salesman in the archive."""
    return get_top_customers(read_retail(spark, archive))


def sales_credit_split(spark: SparkSession, archive: str) -> DataFrame:
    """Return the own, won and lost sales amounts for each salesman in the archive."""
    return compute_credit_split(read_retail(spark, archive))


def approx_order_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Return approximate quantiles of the archived order amounts, per salesman and overall."""
    return estimate_order_quantiles(read_orders(spark, archive))


def city_sales_trend(spark: SparkSession, archive: str) -> DataFrame:
    """Return the daily sales time series for each city in the archive."""
    return compute_city_trends(read_retail(spark, archive))
