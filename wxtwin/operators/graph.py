"""Connected components of a graph in which every node has at most one
successor, such as "each station points to its weather twin".

Pointer doubling makes the work logarithmic in the longest chain: each
round replaces every node's pointer by its pointer's pointer, one join per
round, until every node points into its terminal cycle.  With ties broken
consistently a nearest-neighbour graph has no cycle longer than two, so a
component is named by the smaller node of its cycle (or its sink).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def successor_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Components of a graph given as ``node`` and ``next`` (null when the
    node points nowhere); every node occurs once in ``node``.

    Returns ``node``, ``component_id`` (the smallest node of the
    component) and ``component_size``.  Lineage is cut by a checkpoint
    every round.  Raises if some cycle is longer than two, which the
    rounds would never settle.
    """
    base = edges.select("node", F.coalesce("next", "node").alias("succ")).checkpoint()
    ptr = base.select("node", F.col("succ").alias("p"))
    for _ in range(max_rounds):
        hop = ptr.select(F.col("node").alias("_n"), F.col("p").alias("_pp"))
        nxt = (ptr.join(hop, F.col("p") == F.col("_n"))
               .select("node", F.col("p").alias("old"), F.col("_pp").alias("p"))).checkpoint()
        changed = nxt.where(F.col("old") != F.col("p")).limit(1).count()
        ptr = nxt.select("node", "p")
        if changed == 0:
            break
    else:
        raise ValueError("pointers did not settle: the graph has a cycle longer than two")
    succ = base.select(F.col("node").alias("p"), F.col("succ").alias("p_succ"))
    rooted = ptr.join(succ, "p").select("node", F.least("p", "p_succ").alias("root"))
    sizes = rooted.groupBy("root").agg(F.min("node").alias("component_id"),
                                       F.count(F.lit(1)).alias("component_size"))
    return rooted.join(sizes, "root").select("node", "component_id", "component_size")
