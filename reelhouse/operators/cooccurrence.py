"""Pair co-occurrence counts: in how many groups two items meet.

For a set of (group, item) memberships, the number of groups holding both items
a and b is entry (a, b) of A^T A, where A is the group x item 0/1 matrix. With
few items the matrix is dense: groups are hashed into row blocks, which numpy
multiplies, one block per task. With many items it is sparse, and the pairs
inside each group are listed and counted, so the work grows with the pairs that
occur. A group holding a large share of all items (such as a walk-in account
that rented nearly everything) is left out of the listing: a pair that enough
groups hold is also held by others, and only those pairs are looked up in it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root

_PARTIAL_SCHEMA = "item_a long, item_b long, n long"
_PAIRS_PER_TASK = 4_000_000


def _block_product():
    """The per-task multiply, built as a closure so it ships to Python workers by value."""

    def multiply(pdf: pd.DataFrame) -> pd.DataFrame:
        groups, rows = np.unique(pdf["g"].to_numpy(), return_inverse=True)
        ids, cols = np.unique(pdf["item"].to_numpy(), return_inverse=True)
        held = np.zeros((len(groups), len(ids)), dtype=np.float32)
        held[rows, cols] = 1.0
        prod = np.triu(held.T @ held, k=1)
        a, b = np.nonzero(prod)
        return pd.DataFrame({"item_a": ids[a], "item_b": ids[b], "n": prod[a, b].astype(np.int64)})

    return multiply


def _listed_pairs(inc: DataFrame, min_count: int, large: int) -> DataFrame:
    """Counts from the pairs inside each group, but for up to min_count - 1 groups of more than ``large`` items."""
    often = inc.groupBy("item").agg(F.count("*").alias("held")).where(F.col("held") >= min_count)
    checkpoint_root(inc.sparkSession)
    inc = inc.join(often.select("item"), "item").checkpoint()
    sizes = inc.groupBy("g").agg(F.count("*").alias("size"))
    hubs = [r["g"] for r in sizes.where(F.col("size") > large).orderBy(F.desc("size"), "g").limit(min_count - 1).collect()]
    in_hub = F.col("g").isin(hubs)
    pairs = sizes.where(~in_hub).agg(F.sum(F.col("size") * (F.col("size") - 1) / 2)).first()[0] or 0
    rest = inc.where(~in_hub).repartition(max(1, math.ceil(pairs / _PAIRS_PER_TASK)), "g")
    counts = rest.select("g", F.col("item").alias("item_a")).join(rest.select("g", F.col("item").alias("item_b")), "g").where(
        "item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("n")).where(F.col("n") >= min_count - len(hubs))
    if not hubs:
        return counts
    members = inc.where(in_hub).groupBy("item").agg(F.collect_set("g").alias("hubs"))
    for side in ("a", "b"):
        counts = counts.join(members.select(F.col("item").alias(f"item_{side}"), F.col("hubs").alias(f"hubs_{side}")),
                             f"item_{side}", "left")
    both = F.when(F.col("hubs_a").isNotNull() & F.col("hubs_b").isNotNull(),
                  F.size(F.array_intersect("hubs_a", "hubs_b"))).otherwise(0)
    return counts.select("item_a", "item_b", (F.col("n") + both).alias("n")).where(F.col("n") >= min_count)


def pair_counts(memberships: DataFrame, group_col: str, item_col: str, min_count: int = 1,
                groups_per_block: int = 4096, items_per_tile: int = 2048) -> DataFrame:
    """(item_a, item_b, n) for item_a < item_b held together by n >= min_count groups.

    Up to about items_per_tile items are counted as a dense matrix, more from
    listed pairs. Approximate distinct counts choose between the two and set
    the block count; the result is exact either way.
    """
    inc = memberships.select(F.col(group_col).cast("long").alias("g"), F.col(item_col).cast("long").alias("item")
                             ).where(F.col("g").isNotNull() & F.col("item").isNotNull()).distinct()
    sizes = inc.agg(F.approx_count_distinct("g").alias("groups"), F.approx_count_distinct("item").alias("items")
                    ).first()
    if sizes["items"] > items_per_tile:
        return _listed_pairs(inc, min_count, items_per_tile)
    blocks = max(1, math.ceil(sizes["groups"] / groups_per_block))
    placed = inc.select(F.pmod(F.xxhash64("g"), F.lit(blocks)).alias("block"), "g", "item")
    partial = placed.groupBy("block").applyInPandas(_block_product(), _PARTIAL_SCHEMA)
    return partial.groupBy("item_a", "item_b").agg(F.sum("n").cast("long").alias("n")).where(
        F.col("n") >= min_count)
