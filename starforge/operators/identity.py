"""Clusters of records that share a key, directly or through other records.

Each key links its records to the smallest of them: a key held by n records gives n - 1 links, not
n * n pairs, and the connected components of these links are the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.lake import stored
from starforge.operators.components import connected_components


def components(memberships: DataFrame) -> DataFrame:
    """(node, label) for every node of `memberships` (node, key) that shares a key; label = smallest node linked.

    The smallest record of each key is stored before it is joined to the key's records, so that a
    key held by a large part of all records is split over many tasks.
    """
    held = memberships.where(F.col("key").isNotNull()).select("node", "key")
    first = stored(held.groupBy("key").agg(F.min("node").alias("first")), "key-first")
    return connected_components(
        held.join(first, "key").select(F.col("node").alias("src"), F.col("first").alias("dst"))
    )


def cluster_sizes(labels: DataFrame) -> DataFrame:
    """Adds each node's component size; components of one node are left out."""
    sizes = stored(labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size")), "cluster-sizes")
    return labels.join(sizes.where("cluster_size > 1"), "label")
