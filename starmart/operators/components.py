"""Connected components of links between records.

Two tools: one for the links that a single task has found, and one for the whole
link table, which never leaves Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links left[i]-right[i]: the lowest node each one reaches.

    Tasks use it to send on at most one link per node, however dense a group is.
    """
    root = np.arange(n)
    while True:
        a, b = root[left], root[right]
        low, high = np.minimum(a, b), np.maximum(a, b)
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while not (root[root] == root).all():
            root = root[root]


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link to another one.

    ``links`` has two columns of one orderable type, a link per row, in either
    direction, repeated or not; rows with a null or with two equal ends link
    nothing. Returns ``node, component``, where ``component`` is the lowest node of
    the group. Nodes without links are absent, and no links give an empty table.

    Alternates the "large star" and "small star" steps of Kiveris et al. (2014):
    every node repeatedly points its neighbours at the lowest node it knows, so the
    number of rounds grows with the logarithm of a chain's length. The lowest
    neighbours are checkpointed before they are joined, so that both sides of the join
    are exchanged and Spark can split the rows of a node with very many links.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    pairs = (
        links.where(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .distinct()
        .checkpoint()
    )
    seen = _signature(pairs)
    while seen[0]:
        both = pairs.union(pairs.select("low", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        lowest = lowest.select("node", F.least("node", "low").alias("low")).checkpoint()
        above = both.where("other > node").join(lowest, "node")
        large = above.select(F.col("other").alias("node"), "low").distinct().checkpoint()

        lowest = large.groupBy("node").agg(F.min("low").alias("lowest")).checkpoint()
        below = large.join(lowest, "node").where("low > lowest").select("low", "lowest")
        pairs = below.union(lowest).toDF("node", "low").distinct().checkpoint()
        now = _signature(pairs)
        if now == seen:
            break
        seen = now
    return pairs.union(pairs.select("low", "low").distinct()).toDF("node", "component")


def _signature(pairs: DataFrame) -> tuple:
    """Equal for equal sets of pairs."""
    marks = (F.xxhash64(*ends).cast("decimal(20,0)") for ends in (("node", "low"), ("low", "node")))
    return tuple(pairs.agg(F.count("*"), *map(F.sum, marks)).first())
