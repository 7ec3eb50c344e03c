"""Connected components of large graphs, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.session import materialize


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node in ``links``.

    Each round joins every node to the neighbour that comes first in a random
    order drawn for the round, and replaces nodes by what they joined, which
    shrinks any graph, long chains included, by a constant factor. Links are
    aggregated before they are shuffled, so a node with very many links is no
    burden to one task; every round is written to the shared working folder.
    Nodes are 64-bit integers; repeated links and links to oneself are allowed.
    """
    edges = materialize(links.select(F.col(left).alias("a"), F.col(right).alias("b"))
                        .where(F.col("a") != F.col("b")).distinct(), "links")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    members = materialize(nodes.withColumn("at", F.col("node")), "components")
    turn = 0
    while not edges.isEmpty():
        turn += 1

        def rank(c, turn=turn):
            return F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("r"), F.col(c).alias("node"))

        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        first = both.groupBy("a").agg(F.min(rank("b")).alias("to"))
        # Two steps at once: a node follows the neighbour it joins, which may join another.
        step = materialize(first.select(F.col("a").alias("from"), F.least(F.col("to"), rank("a"))["node"].alias("to")),
                           "components")
        far = step.select(F.col("from").alias("to"), F.col("to").alias("beyond"))
        step = materialize(step.join(far, "to").select("from", F.col("beyond").alias("to")), "components")
        members = materialize(members.join(step, members["at"] == step["from"], "left")
                              .select("node", F.coalesce("to", "at").alias("at")), "components")
        one = step.select(F.col("from").alias("a"), F.col("to").alias("p"))
        two = step.select(F.col("from").alias("b"), F.col("to").alias("q"))
        edges = materialize(edges.join(one, "a").join(two, "b").where(F.col("p") != F.col("q"))
                            .select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b")).distinct(), "links")
    smallest = members.groupBy("at").agg(F.min("node").alias("component"))
    return members.join(smallest, "at").select("node", "component")
