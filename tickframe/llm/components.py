"""Connected components of a graph given as an edge table, without gathering the graph anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over ``edges`` (columns a and b).

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones. The edges end as stars around the components'
    smallest nodes. Each step is one aggregation and one join, and each round is a written table.
    Nodes without an edge to another node, and edges with a null end, have no row.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = cut_lineage(links.where((F.col("u") != F.col("v")) & edges["a"].isNotNull() & edges["b"].isNotNull()).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        joined = larger.join(smallest, "u")
        smaller = joined.select(F.greatest("v", "m").alias("u"), F.least("v", "m").alias("v")).unionByName(
            smallest.select("u", F.col("m").alias("v")))
        links = cut_lineage(smaller.where("u != v").distinct(), "links")
