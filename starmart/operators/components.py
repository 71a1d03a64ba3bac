"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import written


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, whose first two columns are its ends.

    ``component`` is the smallest node reachable. Alternates two star
    contractions: every neighbour above a node is linked to the smallest node
    known next to it, then every node's lower neighbours are linked to their
    minimum. Each pass only groups and joins edges, so a node with millions of
    neighbours is reduced by partial minima, and the number of passes grows
    with the logarithm of the longest chain. Nodes may be of any type that has
    an order. Self-loops, repeated edges and edges with a null end are allowed
    and link nothing.
    """
    spark = edges.sparkSession
    a, b = (F.col(c) for c in edges.columns[:2])
    links = written(spark, edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                    .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "edges")
    state = _state(links)
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u")
                 .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                         F.col("m").alias("v")).distinct())
        links, before = written(spark, small, "edges"), state
        state = _state(links)
        if state == before:
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
