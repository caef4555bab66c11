"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from every id that an edge (a, b) names: id, component.

    Edges are redrawn towards the smallest neighbour, alternately for larger
    and for smaller neighbours, until they form stars. The number of passes
    grows with the logarithm of the longest path, and no pass makes more edges
    than it was given. Loops and nulls are ignored.

    Edges form stars once no id has two smaller neighbours, or a smaller and a
    larger one. A further pass would draw the same edges again.
    """
    stars = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        stars = cut_lineage(smaller)
        ends = stars.select("a", F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
            stars.select(F.col("b").alias("a"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))
        met = ends.groupBy("a").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
        if not met.where("smaller > 1 or smaller = 1 and larger = 1").count():
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
