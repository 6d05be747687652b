"""Customer reports: point-in-time sales by grade, RFM scores and cohort sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetill.functions.money import (
    exact_sum,
    subtotals_in_cents,
    to_cents,
    total_cents,
)
from tunetill.functions.times import month_start
from tunetill.operators.ranking import running_sum, with_running_aggregates
from tunetill.retail.tables import RetailTables, read_orders, read_retail
from tunetill.sources.archive import read_table
from tunetill.sources.scratch import checkpoint


def compute_point_in_time_grade_sales(
    snapshots: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by the customer's grade and city as of the order date.

    Snapshots and orders are each aggregated to one row per customer and day before the union, so
    window size is bounded by the number of days, even for high-volume customers.
    """
    profile = F.struct("cust_name", "city", "grade")
    daily_states = (
        snapshots.dropna(subset="customer_id")
        .groupBy("customer_id", F.col("file_date").alias("day"))
        .agg(F.max(profile).dropFields("cust_name").alias("state"))
    )
    daily_sales = (
        orders.dropna(subset="order_date")
        .groupBy("customer_id", F.col("order_date").alias("day"))
        .agg(F.count("*").alias("n_orders"), exact_sum("purch_amt").alias("amount"))
    )
    # Snapshot rows have a null n_orders, so they sort before orders from the same day.
    customer_window = Window.partitionBy("customer_id").orderBy("day", "n_orders")
    state = F.col("state")
    return (
        daily_states.unionByName(daily_sales, allowMissingColumns=True)
        .withColumn("state", F.last(state, ignorenulls=True).over(customer_window))
        .filter(F.col("n_orders").isNotNull())
        .groupBy(
            month_start(F.col("day")).alias("month"),
            state.isNotNull().alias("known"),
            state.grade.alias("grade"),
            state.city.alias("city"),
        )
        .agg(
            F.sum("n_orders").alias("n_orders"),
            subtotals_in_cents("amount").alias("amount"),
        )
    )


def compute_rfm_scores(tables: RetailTables, n_buckets: int = 5) -> DataFrame:
    """Score each customer's recency, frequency and spend from 1 to ``n_buckets``.

    A score is the exact quantile bucket among customers with orders, and ties get the same score.
    Customers without orders get null scores. Only bucket lower bounds are collected to the driver.
    """
    order_stats = (
        tables.orders.dropna(subset="order_date")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count("*").alias("n_orders"),
            total_cents("purch_amt").alias("amount"),
        )
    )
    customer_ids = tables.customers.select("customer_id").dropna().distinct()
    customers = checkpoint(customer_ids.join(order_stats, "customer_id", "left"))
    measures = {
        "recency_score": F.unix_date("last_order_date").cast("decimal(18,2)"),
        "frequency_score": F.col("n_orders").cast("decimal(18,2)"),
        "spend_score": F.col("amount"),
    }

    customers_with_orders = customers.dropna(subset="n_orders").withColumns(measures)
    measure_values = customers_with_orders.unpivot(
        [], list(measures), "measure", "value"
    )
    histogram = measure_values.groupBy("measure", "value").count()
    cumulative_counts = with_running_aggregates(
        histogram, ["measure"], ["value"], upto=running_sum(F.col("count"))
    )
    score = F.ceil(
        F.try_divide(F.col("upto") * n_buckets, F.lit(customers_with_orders.count()))
    )
    lower_bounds = (
        cumulative_counts.groupBy("measure", score.alias("score"))
        .agg(F.min("value"))
        .collect()
    )

    scores = dict.fromkeys(measures, F.lit(None).cast("int"))
    for measure, bucket, lower_bound in sorted(lower_bounds):
        scores[measure] = F.when(measures[measure] >= lower_bound, bucket).otherwise(
            scores[measure]
        )
    return customers.withColumns(scores).fillna(0, ["n_orders", "amount"])


def compute_cohort_sales(orders: DataFrame) -> DataFrame:
    """Compute monthly and cumulative sales by cohort, the month of a customer id's first order."""
    # Both windows have one row per month in each partition.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_age = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", month_start(F.col("order_date")).alias("month"))
        .agg(exact_sum("purch_amt").alias("amount"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", cohort_age)
        .agg(
            F.count("*").alias("n_customers"),
            subtotals_in_cents("amount").alias("amount"),
        )
        .withColumn("amount_to_date", to_cents(F.sum("amount").over(cohort_window)))
    )


def sales_by_grade_at_order_time(spark: SparkSession, archive: str) -> DataFrame:
    """Return the archive's monthly sales by customer grade and city as of the order date."""
    snapshots = read_table(spark, archive, "customer_snapshots")
    return compute_point_in_time_grade_sales(snapshots, read_orders(spark, archive))


def customer_value_scores(spark: SparkSession, archive: str) -> DataFrame:
    """Return recency, frequency and spend scores for every archived customer."""
    return compute_rfm_scores(read_retail(spark, archive))


def customer_cohort_sales(spark: SparkSession, archive: str) -> DataFrame:
    """Return sales over time for each monthly customer cohort in the archive."""
    return compute_cohort_sales(read_orders(spark, archive))
