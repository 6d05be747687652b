"""Aggregate sales per salesman under the two rule sets used by the daily jobs.

Both attribute an order to the salesman who made it, group salesmen by name and city, and count
the order once per matching pair of customer and salesman rows.

* The *refresh* rules first remove exact duplicate customers and salesmen, drop orders without a
  known salesman, and return totals rounded to cents, or null if no order has an amount.
* The *append* rules keep duplicates, group unmatched rows under (null, null), and return an
  unrounded, non-null double.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.functions.money import exact_sum, subtotals_in_cents, to_cents
from tunetill.functions.times import month_start
from tunetill.operators.ranking import (
    running_sum,
    with_global_row_number,
    with_running_aggregates,
)
from tunetill.operators.skew import (
    compute_hot_key_fanout,
    join_with_fanout,
    salted_join,
    will_be_broadcast,
)
from tunetill.retail.tables import RetailTables, count_rows_per_key, read_retail
from tunetill.sources.scratch import checkpoint
from tunetill.sources.zones import ensure_zone, replace_table, make_scratch_zone

SALESMAN_GROUP_COLUMNS = ("name", "city")
SUMMARY_PRECISION = 10


def compute_refresh_totals(
    tables: RetailTables, precision: int = SUMMARY_PRECISION, per: Sequence[str] = ()
) -> DataFrame:
    """Compute (name, city, total_purch_amt) under the refresh rules.

    ``per`` lists extra join and grouping keys shared by all three tables, such as a delivery date.
    A total with more than ``precision`` digits fails the job.
    """
    total = to_cents(F.sum("amount"), precision).alias("total_purch_amt")
    return (
        _aggregate_credited_sales(tables, per)
        .groupBy(*per, *SALESMAN_GROUP_COLUMNS)
        .agg(total)
    )


def append_totals(tables: RetailTables) -> DataFrame:
    """Compute (name, city, tot_purch_amt) under the append rules."""
    customer_counts = tables.customers.groupBy("customer_id").count()
    orders = tables.orders.select("customer_id", "salesman_id", "purch_amt")
    weighted_orders = salted_join(orders, customer_counts, ["customer_id"]).select(
        "salesman_id", (F.zeroifnull("purch_amt") * F.col("count")).alias("amount")
    )
    # A customer without orders contributes zero, but still produces the (null, null) row.
    customers_without_orders = customer_counts.join(
        _distinct_customer_ids(orders), "customer_id", "left_anti"
    )
    sales = checkpoint(
        weighted_orders.union(customers_without_orders.select(F.lit(None), F.lit(0.0)))
        .groupBy("salesman_id")
        .agg(F.sum("amount").alias("amount"))
    )
    matched_df = _join_salesmen(sales, tables).withColumn(
        "amount", F.col("amount") * F.col("n_rows")
    )
    salesman_ids = tables.salesmen.select("salesman_id").distinct()
    unmatched_df = sales.join(salesman_ids, "salesman_id", "left_anti")
    return (
        matched_df.unionByName(unmatched_df, allowMissingColumns=True)
        .groupBy(*SALESMAN_GROUP_COLUMNS)
        .agg(F.sum("amount").alias("tot_purch_amt"))
    )


def reconcile_totals(tables: RetailTables) -> DataFrame:
    """Compare matched sales per salesman under both rule sets and with each order counted once."""
    n_rows = F.col("n_rows")
    n_versions = F.col("n_versions")
    sales = (
        _with_customer_counts(tables)
        .groupBy("salesman_id")
        .agg(
            exact_sum("purch_amt", n_rows).alias("append"),
            exact_sum("purch_amt", n_versions).alias("refresh"),
            exact_sum("purch_amt").alias("once"),
        )
    )
    baseline = F.col("once_total")
    return (
        _join_salesmen(sales, tables)
        .groupBy(*SALESMAN_GROUP_COLUMNS)
        .agg(
            subtotals_in_cents(F.col("append") * n_rows).alias("append_total"),
            subtotals_in_cents(F.col("refresh") * n_versions).alias("refresh_total"),
            subtotals_in_cents("once").alias("once_total"),
        )
        .withColumn(
            "agree",
            (F.col("append_total") == baseline) & (F.col("refresh_total") == baseline),
        )
    )


def build_leaderboard(tables: RetailTables) -> DataFrame:
    """Return the refresh totals with a row number by name and a sales rank; ties share a rank."""
    total_col = "total_purch_amt"
    numbered_df = with_global_row_number(
        compute_refresh_totals(tables, precision=18),
        SALESMAN_GROUP_COLUMNS,
        "name_position",
    )
    tie_counts = (
        numbered_df.dropna(subset=total_col)
        .groupBy(total_col, (-F.col(total_col)).alias("descending"))
        .count()
    )
    ranks = with_running_aggregates(
        tie_counts, [], ["descending"], at_least=running_sum(F.col("count"))
    ).select(total_col, (F.col("at_least") - F.col("count") + 1).alias("sales_rank"))
    return salted_join(numbered_df, ranks, [total_col], "left").select(
        *numbered_df.columns, "sales_rank"
    )


def build_monthly_rollup(tables: RetailTables) -> DataFrame:
    """Roll up sales by month, city and salesman under the refresh rules.

    ``depth`` is the number of grouping columns used for a row, which distinguishes a subtotal from
    a null in the data.
    """
    levels = ("month", "city", "name")
    depth = len(levels) - F.bit_count(F.grouping_id())
    orders = tables.orders.withColumn("month", month_start(F.col("order_date")))
    return (
        _aggregate_credited_sales(replace(tables, orders=orders), by=["month"])
        .rollup(*levels)
        .agg(
            depth.alias("depth"),
            F.sum("n_orders").alias("n_orders"),
            subtotals_in_cents("amount").alias("amount"),
        )
        .select("depth", *levels, "n_orders", "amount")
    )


def order_details(tables: RetailTables, *, keep_unmatched: bool = True) -> DataFrame:
    """Join orders to customers and salesmen, returning one row per matching combination.

    With ``keep_unmatched``, customers without orders and orders without a salesman are kept and
    padded with nulls. Orders without a customer are always dropped.
    """
    customers = tables.customers.select(
        "customer_id", "cust_name", F.col("city").alias("customer_city"), "grade"
    )
    salesman_columns = [
        F.col(name).alias(f"salesman_{name}") for name in SALESMAN_GROUP_COLUMNS
    ]
    salesmen = tables.salesmen.select("salesman_id", *salesman_columns, "commission")
    order_columns = ("order_id", "order_date", "purch_amt", "salesman_id")
    orders = tables.orders.select("customer_id", *order_columns)
    details = join_with_fanout(
        salted_join(orders, customers, ["customer_id"]),
        salesmen,
        ["salesman_id"],
        compute_hot_key_fanout(orders, ["salesman_id"]),
        "left" if keep_unmatched else "inner",
    ).select(*customers.columns, *order_columns, *salesmen.columns[1:])
    if not keep_unmatched:
        return details
    customers_without_orders = salted_join(
        customers, _distinct_customer_ids(orders), ["customer_id"], "left_anti"
    )
    return details.unionByName(customers_without_orders, allowMissingColumns=True)


def retail_summary(
    spark: SparkSession, archive: str, precision: int = SUMMARY_PRECISION
) -> DataFrame:
    """Return the archive's sales per salesman under the refresh rules, sorted by name."""
    return compute_refresh_totals(read_retail(spark, archive), precision).orderBy(
        *SALESMAN_GROUP_COLUMNS
    )


def result_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Return the archive's sales per salesman under the append rules."""
    return append_totals(read_retail(spark, archive))


def retail_summary_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile the archive's two summaries and show how much duplicate keys inflate each."""
    return reconcile_totals(read_retail(spark, archive))


def salesman_leaderboard(spark: SparkSession, archive: str) -> DataFrame:
    """Return the archive's salesmen, numbered by name and ranked by sales."""
    return build_leaderboard(read_retail(spark, archive))


def sales_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Roll up the archive's sales by month, city and salesman, with subtotals and a grand total."""
    return build_monthly_rollup(read_retail(spark, archive))


def order_detail_table(spark: SparkSession, archive: str) -> DataFrame:
    """Store the archive's order details as a table, for drilling into the summaries."""
    results_zone = make_scratch_zone(spark, "results")
    ensure_zone(spark, results_zone)
    details = order_details(read_retail(spark, archive).without_repeats())
    return replace_table(details, results_zone, "order_details")


def _aggregate_credited_sales(
    tables: RetailTables, per: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Compute refresh-rule ``n_orders`` and ``amount`` per salesman id, name, city and ``by``."""
    weight = F.col("n_versions")
    sales = (
        _with_customer_counts(tables, per, by)
        .groupBy(*per, "salesman_id", *by)
        .agg(
            F.sum(weight).alias("n_orders"),
            exact_sum("purch_amt", weight).alias("amount"),
        )
    )
    weighted_columns = {name: F.col(name) * weight for name in ("n_orders", "amount")}
    return _join_salesmen(sales, tables, per).withColumns(weighted_columns)


def _with_customer_counts(
    tables: RetailTables, per: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    join_keys = [*per, "customer_id"]
    orders = tables.orders.select(*join_keys, "salesman_id", "purch_amt", *by)
    return salted_join(
        orders, count_rows_per_key(tables.customers, join_keys), join_keys
    )


def _join_salesmen(
    sales: DataFrame, tables: RetailTables, per: Sequence[str] = ()
) -> DataFrame:
    """Join salesmen to sales pre-aggregated by salesman id; only the salesmen can have hot keys."""
    join_keys = [*per, "salesman_id"]
    salesman_counts = count_rows_per_key(
        tables.salesmen, [*join_keys, *SALESMAN_GROUP_COLUMNS]
    )
    fanout = (
        None
        if will_be_broadcast(salesman_counts)
        else compute_hot_key_fanout(tables.salesmen, join_keys)
    )
    return join_with_fanout(salesman_counts, sales, join_keys, fanout)


def _distinct_customer_ids(orders: DataFrame) -> DataFrame:
    return orders.select("customer_id").distinct()
