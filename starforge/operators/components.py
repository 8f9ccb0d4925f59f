"""Connected components of a graph given as a table of edges.

Every node starts with itself as label. Each round a node takes the smallest label among its own,
its label's label and those of its neighbours, and passes the smallest one it saw on to the node
its old label names. Passing labels upwards as well as jumping over them joins whole trees at
once, so a chain of n nodes settles in about log n rounds wherever its smallest node sits. Rounds
repeat until none changes a label; there is no limit on their number.

A round is a handful of equi-joins and grouped minimums over stored tables. Both sides of every
join whose key can be hot (a hub with very many neighbours, a label shared by a huge component)
are read from storage, so adaptive execution can split such a key over many tasks. Labels are
written to the session's shared folder each round, which keeps plans short and survives the loss
of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.lake import drop_stored, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of `edges` (src, dst; any one orderable type); label = smallest node linked.

    Rows with a null end and loops link nothing; a node that has only such rows is left out. Repeated
    edges and either direction are fine. An empty table gives an empty result. `drop_stored` deletes the files
    behind the result.
    """
    known = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    both = known.select("src", "dst").union(known.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = stored(both.distinct(), "links")
    first = links.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("near"))
    labels = stored(
        first.select("node", F.least("node", "near").alias("label"), F.lit(True).alias("changed")), "labels"
    )
    while not labels.where("changed").isEmpty():
        following = stored(_next_labels(links, labels.select("node", "label")), "labels")
        drop_stored(labels)
        labels = following
    drop_stored(links)
    found = labels.select("node", "label")
    found._stored_path = labels._stored_path
    return found


def _next_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    jumped = (
        labels.alias("a")
        .join(labels.alias("b"), F.col("a.label") == F.col("b.node"))
        .select(F.col("a.node").alias("node"), F.col("a.label").alias("old"), F.col("b.label").alias("label"))
    )
    near = (
        links.join(labels, links["dst"] == labels["node"])
        .groupBy(F.col("src").alias("node"))
        .agg(F.min("label").alias("near"))
    )
    seen = jumped.join(near, "node").select("node", "old", F.least("label", "near").alias("label"))
    kept = seen.select("node", "old", "label")
    passed_up = seen.select(F.col("old").alias("node"), F.lit(None).cast(seen.schema["old"].dataType).alias("old"), "label")
    return (
        kept.union(passed_up)
        .groupBy("node")
        .agg(F.min("old").alias("old"), F.min("label").alias("label"))
        .select("node", "label", (F.col("label") != F.col("old")).alias("changed"))
    )
