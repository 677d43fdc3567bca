"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodal.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    lowest = both.groupBy("node").agg(F.min("root").alias("low"))
    return both.join(lowest, "node").filter("root > node").select(F.col("root").alias("node"), F.least("low", "node").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("root").alias("low"))
    moved = links.join(lowest, "node").filter("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.unionByName(lowest.withColumnRenamed("low", "root")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node of its component.

    ``links`` has two bigint columns, ``node`` and ``root``, in any direction
    and with repeats; the result has one row per node that is linked to a
    smaller one. Stars are merged until nothing changes, which takes a number
    of passes that grows with the logarithm of the longest path. Each pass is
    written to the shared folder.
    """
    pairs = links.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
    current = stored(pairs.filter("node > root").distinct(), "components")
    before, now = None, _state(current)
    while now != before:
        current = stored(_small_star(_large_star(current)), "components")
        before, now = now, _state(current)
    return current
