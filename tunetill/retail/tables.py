"""The three retail tables, with both regions combined."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.schemas import CUSTOMER_FEEDS, REGIONAL_FEEDS, SALESMAN_FEEDS
from tunetill.sources.archive import read_table


@dataclass(frozen=True)
class RetailTables:
    """Raw customers, salesmen and orders. Ids may not be unique, and duplicates are kept."""

    customers: DataFrame
    salesmen: DataFrame
    orders: DataFrame

    @classmethod
    def from_feeds(cls, feeds: Mapping[str, DataFrame]) -> "RetailTables":
        """Build the tables from the five feeds, unioning regional feeds by column position."""

        def union_feeds(names: Sequence[str]) -> DataFrame:
            return reduce(DataFrame.union, [feeds[name] for name in names])

        return cls(
            union_feeds(CUSTOMER_FEEDS), union_feeds(SALESMAN_FEEDS), feeds["orders"]
        )

    def without_repeats(self) -> "RetailTables":
        """Remove exact duplicates from customers and salesmen, leaving orders unchanged."""
        return RetailTables(
            self.customers.distinct(), self.salesmen.distinct(), self.orders
        )


def read_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Read all order records from the archive."""
    return read_table(spark, archive, "retail_orders")


def read_feeds(spark: SparkSession, archive: str) -> dict[str, DataFrame]:
    """Read the five retail feeds from the archive, keyed by name."""
    regional_feeds = {feed: read_table(spark, archive, feed) for feed in REGIONAL_FEEDS}
    return regional_feeds | {"orders": read_orders(spark, archive)}


def read_retail(spark: SparkSession, archive: str) -> RetailTables:
    """Read the retail tables from the archive."""
    return RetailTables.from_feeds(read_feeds(spark, archive))


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count total rows (``n_rows``) and distinct rows (``n_versions``) per key.

    Weighting orders by these counts gives the same totals as a join on duplicate keys, without
    materializing the join's fan-out.
    """
    version_counts = df.groupBy(*df.columns).count()
    return version_counts.groupBy(*keys).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_versions")
    )
