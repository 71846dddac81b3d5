"""Connected components of graphs held as tables of edges.

Every round, each node points to the node that comes first among itself and its
neighbours, and then to the node that that one points to. Nodes are merged into
those they point to, edges within a merged node vanish, and the next round works
on what is left. First is the smallest id in even rounds, which joins a hub's
neighbours at once, and the first in a newly shuffled order in odd rounds, which
halves even a long chain: one of a thousand nodes takes about ten rounds.

All steps are aggregations, which Spark combines on the map side, and equi-joins,
which it splits when a node has very many edges. Lineage is cut with
``checkpoint`` every round, in the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.session import checkpoint_dir


def _placed(node: str, turn: int) -> Column:
    order = F.xxhash64(node, F.lit(turn)) if turn % 2 else F.lit(0).cast("long")
    return F.struct(order.alias("order"), F.col(node).alias("node"))


def linked(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Per ``node`` of the edges that join two different nodes: ``component``,
    the smallest node that it can reach. Nulls join nothing."""
    checkpoint_dir(edges.sparkSession)
    one_way = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    graph = one_way.unionAll(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    merges: list[DataFrame] = []
    while not merges or not graph.isEmpty():
        points = (graph.groupBy("a").agg(F.min(_placed("b", len(merges))).alias("first"))
                       .select("a", F.least("first", _placed("a", len(merges)))["node"].alias("to")))
        onward = points.select(F.col("a").alias("to"), F.col("to").alias("into"))
        merge = points.join(onward, "to").select("a", "into").checkpoint()
        merges.append(merge)
        graph = (graph.join(merge, "a").select(F.col("into").alias("left"), F.col("b").alias("a"))
                      .join(merge, "a").select(F.col("left").alias("a"), F.col("into").alias("b"))
                      .where("a <> b").distinct().checkpoint())
    found = merges.pop()
    while merges:
        later = found.select(F.col("a").alias("into"), F.col("into").alias("last"))
        found = (merges.pop().join(later, "into", "left")
                             .select("a", F.coalesce("last", "into").alias("into")).checkpoint())
    smallest = found.groupBy("into").agg(F.min("a").alias("component"))
    return found.join(smallest, "into").select(F.col("a").alias("node"), "component")


def connected_components(edges: DataFrame, member: str, group: str) -> DataFrame:
    """Per ``member``: ``component`` = smallest member id connected to it and
    ``size`` = members in that component. ``edges`` holds (member, group)
    pairs; a member alone in all its groups is a component of one.

    Each member is linked to the smallest member of each of its groups, never
    to all others, so edges do not grow with the square of a group's size."""
    checkpoint_dir(edges.sparkSession)
    e = (edges.select(F.col(member).cast("long").alias("m"), F.col(group).alias("g"))
              .where(F.col("m").isNotNull()).distinct().checkpoint())
    hubs = e.where(F.col("g").isNotNull()).groupBy("g").agg(F.min("m").alias("hub"))
    components = linked(e.join(hubs, "g").select("m", "hub"), "m", "hub")
    labels = (e.select("m").distinct().join(components.withColumnRenamed("node", "m"), "m", "left")
               .select("m", F.coalesce("component", "m").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("m").alias(member), "component", "size")
