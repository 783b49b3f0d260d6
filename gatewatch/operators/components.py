"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.session import saved


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` of each node in ``links``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours to its smallest one, then every node sends itself and its
    smaller neighbours there.  Chains shrink by a factor in each round, so
    the number of rounds grows with the logarithm of their length.  A node
    with very many neighbours is only ever aggregated or joined, never
    gathered.
    """
    a, b = F.col(left), F.col(right)
    edges = saved(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
                  .where("node != to").distinct(), "links")
    state = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20)"))).first()) != state:
        state = now
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        # Saved first: Spark splits a join by a crowded node only if neither side was just grouped by it.
        least = saved(both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least")), "least-neighbours")
        down = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        down = saved(down, "larger-neighbours")
        least = saved(down.groupBy("node").agg(F.min("to").alias("least")), "least-neighbours")
        sent = down.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = saved(sent.unionByName(least.withColumnRenamed("least", "to")).where("node != to").distinct(), "links")
    roots = edges.select("to").distinct()
    return (edges.select("node", F.col("to").alias("component"))
            .unionByName(roots.select(F.col("to").alias("node"), F.col("to").alias("component"))))
