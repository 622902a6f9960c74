"""Connected components of a link table that never leaves the cluster.

Every round links the larger neighbours of each node to its smallest one, then
the smaller neighbours likewise.  Links turn into stars around the smallest
node of each component in a number of rounds that grows with the logarithm of
its size.  Each round only takes minima and joins, so a node with very many
links is pre-aggregated and its join can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.plans.locations import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has columns a and b, whole numbers; direction, repeats and
    links of a node to itself do not matter.  Returns id and component for nodes
    that are linked to another one.
    """

    def down(high, low) -> DataFrame:
        return F.greatest(high, low).alias("a"), F.least(high, low).alias("b")

    edges = saved(links.where("a <> b").select(*down("a", "b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(*down("b", "m")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.select(*down("b", "m")).union(joined.select(*down("a", "m"))).where("a <> b").distinct()
        edges = saved(small, "stars")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = state
