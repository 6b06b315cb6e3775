"""Graph algorithms as iterated joins: reachability, shortest hops and connected components.

Every loop runs until a round changes nothing, after at most as many rounds as
the graph's diameter, and checkpoints each round to the shared checkpoint folder, so the plan stays
small and a lost executor only recomputes the last round. No vertex's edges
are ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root


def reachability(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """All (src, dst, hops) where dst is reachable from src by a path of one or more edges.

    hops is the fewest edges on such a path. Pairs with src == dst are cycles.
    Breadth-first: round k adds the pairs first reached with k edges, so cycles end.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()).distinct().checkpoint()
    seen = e.select("a", "b", F.lit(1).alias("hops")).checkpoint()
    frontier = seen
    hops = 1
    while True:
        hops += 1
        step = (
            frontier.select("a", F.col("b").alias("m"))
            .join(e.select(F.col("a").alias("m"), F.col("b")), "m")
            .select("a", "b").distinct()
            .join(seen.select("a", "b"), ["a", "b"], "left_anti")
            .select("a", "b", F.lit(hops).alias("hops"))
            .checkpoint()
        )
        if step.limit(1).count() == 0:
            break
        seen = seen.unionByName(step).checkpoint()
        frontier = step
    return seen.select(F.col("a").alias(src), F.col("b").alias(dst), "hops")


def connected_components(vertices: DataFrame, edges: DataFrame, vid: str = "id") -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected component.

    Min-label propagation over undirected edges with pointer jumping: each round
    every vertex takes the smallest label among itself and its neighbours, then
    each label is replaced by its own label. Rounds grow logarithmically with
    the component diameter in practice. Returns (vid, component).
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    und = edges.select(F.col("a"), F.col("b")).where(F.col("a") != F.col("b"))
    und = und.unionByName(und.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = vertices.select(F.col(vid).alias("v")).distinct().select("v", F.col("v").alias("c")).checkpoint()
    while True:
        via_edges = und.join(labels.select(F.col("v").alias("b"), F.col("c").alias("nc")), "b").groupBy(
            F.col("a").alias("v")).agg(F.min("nc").alias("nc"))
        stepped = labels.join(via_edges, "v", "left").select(
            "v", F.least("c", F.coalesce("nc", "c")).alias("c"))
        # Pointer jumping: adopt the label of your label.
        jumped = stepped.join(stepped.select(F.col("v").alias("c"), F.col("c").alias("cc")), "c", "left").select(
            "v", F.least("c", F.coalesce("cc", "c")).alias("c")).checkpoint()
        changed = jumped.join(labels.select("v", F.col("c").alias("old")), "v").where(
            F.col("c") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels.select(F.col("v").alias(vid), F.col("c").alias("component"))

