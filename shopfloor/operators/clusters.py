"""Clusters of customer codes linked by shared names or spellings.

The graph has codes on one side and folded tokens (a folded code or a folded
name) on the other.  Each code is linked to the smallest code that shares the
token, and a cluster is a connected component of those links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.components import connected_components
from shopfloor.operators.dimensions import present
from shopfloor.operators.feed_quality import fold_name
from shopfloor.session import stored


def customer_link_edges(feed: DataFrame, master: DataFrame) -> DataFrame:
    """(cust_code, token) pairs: each code's folded code and folded names."""
    f = feed.where(present("cust_code")).select("cust_code", "cust_name")
    m = master.select("cust_code", "cust_name")
    rows = f.unionByName(m).distinct()
    by_code = rows.select("cust_code", F.concat(F.lit("C:"), fold_name(F.col("cust_code"))).alias("token"))
    by_name = rows.where(F.col("cust_name").isNotNull()).select(
        "cust_code", F.concat(F.lit("N:"), fold_name(F.col("cust_name"))).alias("token")
    )
    return by_code.unionByName(by_name).distinct()


def customer_name_clusters(feed: DataFrame, master: DataFrame) -> DataFrame:
    """Codes in clusters of two or more, with the cluster's smallest code and size."""
    edges = stored(customer_link_edges(feed, master), "customer-tokens")
    hubs = edges.groupBy("token").agg(F.min("cust_code").alias("hub"))
    comp = connected_components(edges.join(hubs, "token"), "cust_code", "hub").withColumnRenamed("node", "cust_code")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        comp.join(sizes, "component")
        .where(F.col("cluster_size") >= 2)
        .select("cust_code", F.col("component").alias("cluster_id"), "cluster_size")
    )
