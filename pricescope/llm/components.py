"""Connected components of a graph that is only known as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.session import materialize


def _toward_smallest(edges: DataFrame, name: str) -> DataFrame:
    """Link every neighbour in ``edges(node, other)`` to the smallest node around ``node``.

    The minima are stored before they are joined, so that both sides of the
    join are plain shuffles and Spark can split the links of a crowded node
    over many tasks.
    """
    smallest = materialize(
        edges.groupBy("node").agg(F.min("other").alias("smallest")).select("node", F.least("node", "smallest").alias("smallest")),
        f"{name}-smallest",
    )
    return edges.join(smallest, "node")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node of ``edges(node, other)`` hangs on one other node, which hangs on none itself."""
    hangs, holds = F.struct(F.col("node").alias("end"), F.lit(1).alias("hangs")), F.struct(F.col("other").alias("end"), F.lit(0).alias("hangs"))
    ends = edges.select(F.inline(F.array(hangs, holds))).groupBy("end").agg(F.sum("hangs").alias("hangs"), F.count("*").alias("n"))
    return ends.where((F.col("hangs") > 1) | ((F.col("hangs") == 1) & (F.col("n") > 1))).isEmpty()


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """Give each node of ``links(a, b)`` the smallest node that it is connected to.

    Returns ``node, component``; nodes without a link to another node are left
    out, and so are links with a null end. Works by turns of "large star" and
    "small star" steps: each hangs neighbours onto smaller nodes until every
    component is one star. The number of turns grows with the logarithm of
    the longest path, and links that form stars already need none. No link
    reaches the driver, and each turn's links are written to the shared folder,
    so a lost executor costs one turn at most.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), name
    )
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _toward_smallest(both, name).where("other > node").select(F.col("other").alias("node"), F.col("smallest").alias("other"))
        large = materialize(large.distinct(), name)
        small = _toward_smallest(large, name)
        small = small.select(F.explode(F.array("node", "other")).alias("node"), F.col("smallest").alias("other"))
        edges = materialize(small.where("node <> other").distinct(), name)
    found = edges.select("node", F.col("other").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
