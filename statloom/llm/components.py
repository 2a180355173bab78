"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.common import cut


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that occurs in ``links``.

    ``links`` has two columns of one orderable type, a node in each. The
    result has ``node`` and ``root``, the smallest node reachable from it.
    Links with a null end and links from a node to itself join nothing.

    Large-star and small-star steps alternate: each node hands its
    neighbours to the smallest node it sees, until every component is a star
    around its smallest node. A step moves no more rows than there are links
    and takes one row per node from each task, so a hub costs no single
    task more than its share; rounds grow with the logarithm of the nodes.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = cut(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                .where("u is not null and v is not null and u != v").distinct())
    mark = _mark(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut(small.unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("root"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _mark(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    h = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(h), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())
