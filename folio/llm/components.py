"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: columns ``node`` and ``component``.

    ``edges`` has columns ``a`` and ``b`` of one comparable type; direction
    and repeats do not matter, and null ends are ignored. Nodes without an
    edge do not appear; give an edge from the node to itself to keep one.

    Every node points to the smallest node seen near it. Each round first
    links the nodes that neighbours point to, then lets every node skip ahead
    to what its own node points to, so long chains shrink by half a round.
    Rounds are written to the shared folder, which also cuts the lineage.
    """
    both = edges.where("a is not null and b is not null")
    both = stored(both.select("a", "b").union(both.select("b", "a")).distinct(), "edges")
    nearest = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component"))
    state, changed = stored(nearest, "components"), True
    while changed:
        there = state.select(F.col("node").alias("b"), F.col("component").alias("seen"))
        offers = both.join(there, "b").groupBy(F.col("a").alias("node")).agg(F.min("seen").alias("seen"))
        joined = state.join(offers, "node").select("node", "component", F.least("component", "seen").alias("best"))
        # A node's old representative also learns of the better one, which moves whole groups at once.
        moved = joined.where("best < component").groupBy(F.col("component").alias("node")).agg(F.min("best").alias("told"))
        told = joined.join(moved, "node", "left").select("node", "component", F.least("best", "told").alias("best"))
        told = stored(told, "components")
        ahead = told.select(F.col("node").alias("best"), F.col("best").alias("next"))
        after = told.join(ahead, "best").select("node", F.col("next").alias("component"), (F.col("component") != F.col("next")).alias("moved"))
        after = stored(after, "components")
        changed = bool(after.where("moved").limit(1).count())
        state = after.drop("moved")
    return state
