"""Entity resolution: cluster the customer ids that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.functions.text import trim_and_lower
from tunetill.operators.graphs import connected_components
from tunetill.operators.skew import salted_join
from tunetill.retail.tables import read_retail
from tunetill.sources.scratch import checkpoint


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster ids by shared name and city, returning (customer_id, cluster_id, cluster_size).

    Matching ignores case and surrounding spaces. An id may have several rows, so ids can be linked
    transitively. Each id gets an edge only to the minimum id with the same name and city, which
    yields the same connected components as linking all pairs. ``cluster_id`` is the minimum id in
    the cluster.
    """
    match_keys = ["name", "city"]
    customers_with_id = customers.dropna(subset="customer_id")
    aliases = checkpoint(
        customers_with_id.select(
            "customer_id",
            trim_and_lower(F.col("cust_name")),
            trim_and_lower(F.col("city")),
        )
        .toDF("src", *match_keys)
        .filter((F.col("name") != "") & (F.col("city") != ""))
        .distinct()
    )
    match_groups = aliases.groupBy(*match_keys).agg(
        F.min("src").alias("dst"), F.count("*").alias("n_ids")
    )
    members = connected_components(
        salted_join(aliases, match_groups.filter(F.col("n_ids") > 1), match_keys)
    )

    cluster_sizes = members.groupBy("component").agg((F.count("*") + 1).alias("size"))
    roots = cluster_sizes.withColumn("id", F.col("component"))
    cluster_assignments = salted_join(
        members, cluster_sizes, ["component"]
    ).unionByName(roots)
    return (
        customers_with_id.select(F.col("customer_id").alias("id"))
        .distinct()
        .join(cluster_assignments, "id", "left")
        .select(
            F.col("id").alias("customer_id"),
            F.coalesce("component", "id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def customer_identity_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster archived customer ids by person across regions, relocations and re-registrations."""
    return build_identity_clusters(read_retail(spark, archive).customers)
