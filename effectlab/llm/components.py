"""Connected components of an edge table, by alternating star contractions.

Every round replaces each node's edges with edges to the smallest node it
knows.  The number of rounds grows with the logarithm of the longest chain,
and no node's neighbours are ever gathered in one row: a hub is only
aggregated with ``min`` and joined, both of which Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.session import Workspace


def _contract(edges: DataFrame, toward_smaller: bool) -> DataFrame:
    """One star step over edges ``(a, b)`` with ``a > b``.

    Toward smaller: each node links its smaller neighbours and itself to the
    smallest of them.  Otherwise each node links its larger neighbours to the
    smallest node in its whole neighbourhood.
    """
    if toward_smaller:
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        own = low.select("a", F.col("low").alias("b"))
        moved = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return own.union(moved).where("a <> b").distinct()
    both = edges.union(edges.select(F.col("b"), F.col("a")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    larger = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return (larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .where("a <> b").distinct())


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``(node, component)`` for every node with an edge; the component is its smallest node.

    ``edges`` has two long columns, ``a`` and ``b``, in any order; loops, repeats
    and null ends are ignored.  An empty edge table gives an empty result.
    """
    edges = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    current, mark, turn = work.write(edges, f"{name}-0"), None, 0
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b"), F.col("b"))).distinct()
        mark, turn = found, turn + 1
        current = work.write(_contract(_contract(current, False), True), f"{name}-{turn}")
