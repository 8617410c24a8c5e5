"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The component of every node that has a link to another node.

    ``links`` has columns ``a`` and ``b`` of one orderable type; order, repeats and links of a
    node to itself don't matter. Returns ``node`` and ``component``, the smallest node reachable;
    the smallest node itself is not listed.

    Each round links every node's larger neighbours to its smallest neighbour (large star), then
    its smaller neighbours and itself to the smallest of them (small star). The number of links
    never grows, and after a few rounds each component is a star around its smallest node.
    """

    def directed(df: DataFrame) -> DataFrame:
        a, b = F.greatest("a", "b"), F.least("a", "b")
        return df.where("a <> b").select(a.alias("a"), b.alias("b")).distinct()

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    current, seen, turn = scratch.save(directed(links), "links-0"), None, 0
    while (now := state(current)) != seen and now[0]:
        seen, turn = now, turn + 1
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        lowest = lowest.select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        current = scratch.save(directed(small), f"links-{turn}")
        scratch.drop(f"links-{turn - 1}")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
