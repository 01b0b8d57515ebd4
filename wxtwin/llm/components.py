"""Connected components of an undirected graph stored as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _simple(edges: DataFrame) -> DataFrame:
    """Each edge once, from the smaller to the larger node, without loops."""
    return (edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct())


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of
    ``edges`` (long columns ``a`` and ``b``; repeats and loops do no harm).

    In every round each node points to its smallest neighbour if that is
    smaller, pointers are followed to their ends, and the graph shrinks to
    these ends.  At least half of the nodes of a component go in a round, so
    the rounds are few and soon small.  Each step is written to a folder under
    ``work_dir`` and read again, which cuts the lineage and outlives lost
    executors.
    """
    spark, steps = edges.sparkSession, 0

    def stored(df: DataFrame) -> DataFrame:
        nonlocal steps
        path, steps = f"{work_dir}/{steps}", steps + 1
        df.write.parquet(path)
        return spark.read.parquet(path)

    edges, labels = stored(_simple(edges)), None
    while labels is None or edges.limit(1).count():
        ends = edges.groupBy("b").agg(F.min("a").alias("to")).select(F.col("b").alias("node"), "to")
        ends = stored(ends.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("to")).distinct())
                      .groupBy("node").agg(F.min("to").alias("to")))
        while ends.where("to <> node").join(ends.where("to <> node").select(F.col("node").alias("to")),
                                            "to", "left_semi").limit(1).count():
            ends = stored(ends.join(ends.select(F.col("node").alias("to"), F.col("to").alias("on")), "to")
                          .select("node", F.col("on").alias("to")))
        if labels is None:
            labels = ends.select("node", F.col("to").alias("component"))
        else:
            labels = (labels.join(ends.select(F.col("node").alias("component"), "to"), "component", "left")
                      .select("node", F.coalesce("to", "component").alias("component")))
        labels = stored(labels)
        edges = stored(_simple(
            edges.join(ends.select(F.col("node").alias("a"), F.col("to").alias("a_end")), "a")
            .join(ends.select(F.col("node").alias("b"), F.col("to").alias("b_end")), "b")
            .select(F.col("a_end").alias("a"), F.col("b_end").alias("b"))))
    return labels
