"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.tables import written


def _stars(edges: DataFrame, near: DataFrame) -> DataFrame:
    """Link each node's neighbours in ``edges``, and the node, to the smallest of them all.

    The smallest ones are written first: between plain tables, adaptive execution can split the join
    where one node has very many neighbours.
    """
    smallest = near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("smallest"))
    return edges.join(written(smallest, "smallest"), "node")


def connected(links: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every node that has a link: columns ``node`` and ``component``, its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest one, then its smaller neighbours and itself. Both keep components whole and never
    add links, and a few rounds turn each component into a star. Null ends and loops are ignored.
    """
    edges = written(links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
                    .filter(f"{left} != {right}").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _stars(both, both).filter("other > node").select(F.col("other").alias("node"),
                                                                 F.col("smallest").alias("other"))
        large = large.filter("node != other").distinct()
        small = _stars(large, large)
        small = (small.select(F.col("other").alias("node"), F.col("smallest").alias("other"))
                 .union(small.select("node", F.col("smallest").alias("other"))))
        edges = written(small.filter("node != other").distinct(), "links")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
    stars = edges.select("node", F.col("other").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
