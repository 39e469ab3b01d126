"""Connected components of a graph given by its links.

Links are turned towards smaller nodes until every component is a star around
its smallest node.  Each round first links a node's larger neighbours to the
smallest node it knows, then its smaller ones.  The number of rounds grows with
the logarithm of a component's diameter, so long chains settle as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import stored


def _star(ends: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours ``v`` of each ``u`` to the smallest node around it."""
    least = ends.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = ends.join(least, "u")
    if larger:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    return joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.withColumnRenamed("m", "v")).where("u != v").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(``node``, ``component``) for each node of a link: the smallest node that it can reach.

    Nodes are of any type that has an order.  A link to itself keeps its node; a
    link with a null end is left out.
    """
    links = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    nodes = links.select("u").unionByName(links.select(F.col("v").alias("u"))).distinct()
    nodes = stored(nodes, "nodes")
    stars = stored(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = stored(_star(stored(_star(both, True), "large-stars"), False), "small-stars")
    return nodes.join(stars, "u", "left").select(F.col("u").alias("node"), F.coalesce("v", "u").alias("component"))
