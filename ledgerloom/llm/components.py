"""Connected components by distributed union-find.

Every partition first reduces its links to a spanning forest.  If few links are left,
they take no rounds: one more forest joins them.  Otherwise each round
points every node to its smallest known parent, moves it on to that parent's
parent, and keeps the links between competing parents, until all trees are
stars.  A node with very many links is pre-aggregated before the shuffle, and
both sides of every join are written tables, so adaptive execution can split it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import Scratch

FEW_LINKS = 50_000          # a fixed bound, so no task's share grows with the corpus


def _forest(batches, names=("child", "parent")):
    """Union-find over one partition's links; yields (child, root) per linked node."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    for batch in batches:
        for a, b in zip(batch["child"].to_pylist(), batch["parent"].to_pylist(), strict=True):
            a, b = find(a), find(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = np.fromiter(parent, np.int64, len(parent))
    roots = np.fromiter(map(find, parent), np.int64, len(parent))
    for lo in range(0, len(nodes), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(nodes[lo:lo + 100_000]),
                                          pa.array(roots[lo:lo + 100_000])], names)


def connected_components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """``links`` (a, b: long) -> one row (node, component) per linked node.

    ``component`` is the smallest node that can be reached.  Nodes that occur in
    no link, or only in links to themselves, are absent; links with NULL are ignored.
    """
    edges = scratch.write(
        links.where("a != b").select(F.greatest("a", "b").alias("child"),
                                     F.least("a", "b").alias("parent"))
        .mapInArrow(_forest, "child long, parent long")
        .withColumn("moved", F.lit(True)))
    if edges.count() <= FEW_LINKS:
        joined = scratch.write(edges.select("child", "parent").coalesce(1)
                               .mapInArrow(lambda links: _forest(links, ("node", "component")), "node long, component long"))
        scratch.drop(edges)
        return joined
    while True:
        first = scratch.write(edges.groupBy("child").agg(F.min("parent").alias("parent")))
        up = first.select(F.col("child").alias("parent"), F.col("parent").alias("grand"))
        stepped = first.join(up, "parent", "left").select(
            "child", F.coalesce("grand", "parent").alias("parent"),
            F.col("grand").isNotNull().alias("moved"))
        rivals = (edges.select("child", F.col("parent").alias("other")).join(first, "child")
                  .where("other != parent")
                  .select(F.col("other").alias("child"), "parent", F.lit(True).alias("moved")))
        following = scratch.write(stepped.union(rivals).groupBy("child", "parent")
                                  .agg(F.max("moved").alias("moved")))
        scratch.drop(edges)
        if following.where("moved").isEmpty():
            scratch.drop(following)
            return first.select(F.col("child").alias("node"), F.col("parent").alias("component"))
        scratch.drop(first)
        edges = following
