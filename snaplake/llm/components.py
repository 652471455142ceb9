"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.sources.files import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph with the edges (a, b) in ``links``.

    Returns node and component, its smallest member, for every node that isn't the smallest itself.
    Nodes without links to others don't appear; edges may repeat, and those with a null end or two
    equal ends are ignored.

    Each round hangs a node's larger neighbours, then all its neighbours, onto the smallest node it
    sees, until every component is a star. The number of rounds grows with the logarithm of the
    longest path. Neighbourhoods are only ever aggregated or joined, never gathered.
    """
    # greatest() and least() skip nulls, so an edge with a null end has two equal ends here.
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u <> v").distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        large = (both.where("v > u").join(smallest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(smallest, "u").where("v <> m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).union(smallest))
        edges = cut_lineage(small.distinct())
