"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_smallest(links: DataFrame) -> DataFrame:
    """Each link ``node, other`` with the smallest id around its node, the node included."""
    around = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(around, "node").withColumn("low", F.least("low", "node"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node under the smallest id around it."""
    both = links.union(links.select("other", "node"))
    return _with_smallest(both).where("other > node").select(
        F.col("other").alias("node"), F.col("low").alias("other")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours under the smallest of them."""
    low = _with_smallest(links)
    return low.select("other", "low").union(low.select("node", "low")).toDF("node", "other").where(
        "node > other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``src, dst``); the root is the smallest id.

    Self-links, repeated links and links with a NULL end are ignored. Each round
    is checkpointed to the shared folder, so lineage stays short and a lost
    executor costs at most one round. The number of rounds grows with the
    logarithm of the longest chain.
    """
    ends = links.where("src <> dst").select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other"))
    now = ends.distinct().checkpoint()
    state = None
    while True:
        found = now.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if found == state or not found[0]:
            break
        state = found
        now = _small_star(_large_star(now)).checkpoint()
    return now.select("node", F.col("other").alias("root")).union(
        now.select("other", "other").distinct())
