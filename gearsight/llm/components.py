"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearsight.llm.common import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node reaches over ``links`` (a, b).

    Each pass connects the larger neighbours of every node to its smallest
    neighbour, then the smaller ones likewise. Links never outnumber the input,
    and paths shrink by half or more, so the passes grow with the logarithm of
    the longest path. Every pass is written to the checkpoint folder.
    """
    edges = stored(_pairs(links.select("a", "b")), "links")
    before, now = None, _signature(edges)
    while now != before:
        large = _star(edges, F.col("b") > F.col("a"))
        edges = stored(_star(large, F.col("b") <= F.col("a")), "links")
        before, now = now, _signature(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _signature(edges: DataFrame) -> tuple:
    """Tells whether a pass has changed any link."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _pairs(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return (
        links.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _star(edges: DataFrame, chosen) -> DataFrame:
    """Connects, for each node, the chosen neighbours to its smallest neighbour (itself included)."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = both.filter(chosen).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    # A node's own link to its smallest neighbour stays, or the smaller side would lose it.
    own = least.filter(F.col("least") < F.col("a")).select("a", F.col("least").alias("b"))
    return _pairs(linked.unionAll(own))
