"""Connected components of a graph given as DataFrames of nodes and edges.

Repeated contraction: every node joins the neighbour that comes first in an order drawn anew each round after
the first (itself, if it comes first), joined nodes become one, and edges inside a node disappear. Each round removes
a constant share of the nodes on average, whatever the graph's shape, so long chains and large hubs both
finish in a number of rounds that grows with the logarithm of the graph. Rounds are few aggregations and
joins on node ids, whose large keys Spark can combine or split; each is checkpointed, so that the plan
stays short and lost executors cost one round. The driver sees one count per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint_dir


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Edges linking every member of a group to the group's least member.

    Connects each group like a clique would, with one edge per member instead of one per pair.
    """
    hub = members.groupBy(group).agg(F.min(node).alias("_hub"))
    return members.join(hub, group).select(F.col(node).alias("src"), F.col("_hub").alias("dst")).where(
        F.col("src") != F.col("dst")
    )


def linked_components(edges: DataFrame) -> DataFrame:
    """Each node that has an edge to another (`id`) with the least id of its component (`component`)."""
    checkpoint_dir(edges.sparkSession)
    live = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct().checkpoint()
    rounds: list[DataFrame] = []
    while not rounds or not live.isEmpty():
        # Edges often form stars around the least member of a group, which the order of the ids joins at once.
        chance = [F.lit(len(rounds))] if rounds else None
        order, own = (F.xxhash64(c, *chance) if chance else F.lit(0) for c in ("dst", "src"))
        both = live.unionByName(live.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        first = both.groupBy("src").agg(F.min_by("dst", F.struct(order, F.col("dst"))).alias("dst"))
        earlier = F.struct(order, F.col("dst")) < F.struct(own, F.col("src"))
        joined = first.select(F.col("src").alias("id"), F.when(earlier, F.col("dst")).otherwise(F.col("src")).alias("into")).checkpoint()
        rounds.append(joined)
        live = (
            live.join(joined.select(F.col("id").alias("src"), F.col("into").alias("_s")), "src")
            .join(joined.select(F.col("id").alias("dst"), F.col("into").alias("_d")), "dst")
            .where(F.col("_s") != F.col("_d"))
            .select(F.least("_s", "_d").alias("src"), F.greatest("_s", "_d").alias("dst"))
            .distinct()
            .checkpoint()
        )
    # Follow the rounds from the last and smallest one back to the first, which holds every node.
    labels = rounds.pop().withColumnRenamed("into", "component")
    for joined in reversed(rounds):
        later = labels.withColumnRenamed("id", "into")
        labels = joined.join(later, "into", "left").select("id", F.coalesce("component", "into").alias("component"))
    labels = labels.checkpoint()
    least = labels.groupBy("component").agg(F.min("id").alias("_least"))
    return labels.join(least, "component").select("id", F.col("_least").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node (`id`) with the least id in its component (`component`).

    `nodes` has column `id`; `edges` has `src`, `dst` (undirected). Nodes without edges are their own
    component.
    """
    linked = linked_components(edges).checkpoint()
    return nodes.select("id").distinct().join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
