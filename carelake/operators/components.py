"""Connected components of a node-to-link bipartite graph, as DataFrame iterations.

Nodes sharing a link value belong to one component; a component's id is its least node
(string order). Labels propagate by alternating two grouped minimums: each link takes
the least label of its nodes, each node the least label of its links. Both steps are
aggregations with map-side partial minimums, so a link shared by a huge number of nodes
is reduced before it moves. Every node then takes its label's own label, so the number of
rounds grows with the logarithm of a chain's length. Iteration stops when no label changes; lineage is cut with
``checkpoint()`` (the cluster's checkpoint folder) every few rounds so plans stay small.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame,
                         checkpoint_every: int = 3) -> DataFrame:
    """``nodes(node)``, ``edges(node, link)`` -> ``(node, group_id)`` for every node."""
    labels = nodes.select("node", F.col("node").alias("label")).distinct()
    spark = nodes.sparkSession
    can_checkpoint = bool(spark.sparkContext.getCheckpointDir())
    for round_no in count(1):
        link_labels = (edges.join(labels, "node")
                       .groupBy("link").agg(F.min("label").alias("label")))
        offered = (edges.join(link_labels, "link")
                   .groupBy("node").agg(F.min("label").alias("offer")))
        updated = (labels.join(offered, "node", "left")
                   .select("node", F.least("label", F.coalesce("offer", "label")).alias("label")))
        further = updated.select(F.col("node").alias("label"), F.col("label").alias("further"))
        updated = updated.join(further, "label").select("node", F.col("further").alias("label"))
        if can_checkpoint and round_no % checkpoint_every == 0:
            updated = updated.checkpoint()
        else:
            updated = updated.cache()
        changed = (updated.join(labels.withColumnRenamed("label", "old"), "node")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = updated
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("group_id"))
