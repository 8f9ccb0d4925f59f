"""Customer identity resolution: ids that are likely one person, linked by email or address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import address_key, normalize_email
from starforge.lake import new_lake, work_root
from starforge.operators.identity import cluster_sizes, components
from starforge.operators.metrics import person_sales
from starforge.operators.sales import sales_lines
from starforge.operators.versions import latest_per_key
from starforge.sources.shop import read_table


def identity_keys(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """(node, key) for each customer: its normalised email and its addresses' keys.

    Latest versions only; addresses of customer ids unknown to customers are ignored.
    """
    current = latest_per_key(customers).select(F.col("id").alias("node"), normalize_email("email").alias("email"))
    emails = current.where(F.col("email").isNotNull()).select(
        "node", F.concat(F.lit("email:"), "email").alias("key")
    )
    places = (
        latest_per_key(addresses)
        .select(F.col("customer_id").alias("node"), address_key("street", "zip_code").alias("address"))
        .where(F.col("address").isNotNull())
        .join(current.select("node"), "node", "left_semi")
        .select("node", F.concat(F.lit("address:"), "address").alias("key"))
    )
    return emails.unionByName(places)


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer id in a cluster of two or more, with the cluster's smallest id and size.

    The label rounds checkpoint into the session's shared checkpoint folder, which cuts lineage
    and lets a lost executor recompute only the current round.
    """
    work_root(spark)
    keys = identity_keys(read_table(spark, source_dir, "customers"), read_table(spark, source_dir, "addresses"))
    return cluster_sizes(components(keys)).select(
        F.col("node").alias("customer_id"),
        F.col("label").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"),
    )


def customer_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """(customer_id, person_id) of every customer id; a person is its smallest id. Written once, then read."""
    ids = read_table(spark, source_dir, "customers").select(F.col("id").alias("customer_id")).distinct()
    clusters = customer_identity_clusters(spark, source_dir).select("customer_id", "cluster_id")
    persons = ids.join(clusters, "customer_id", "left").select("customer_id", F.coalesce("cluster_id", "customer_id").alias("person_id"))
    path = new_lake(spark, "persons").table_path("gold", "customer_persons")
    persons.write.parquet(path)
    return spark.read.parquet(path)


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per person: the ids that belong together, the values that survive, and their joint sales."""
    customers = latest_per_key(read_table(spark, source_dir, "customers")).withColumn("email", normalize_email("email"))
    fact = sales_lines(read_table(spark, source_dir, "shop_orders"), read_table(spark, source_dir, "order_items"))
    return person_sales(customer_persons(spark, source_dir), customers, fact)
