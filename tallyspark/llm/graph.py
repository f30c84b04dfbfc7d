"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns node, root.

    ``links`` has two columns of nodes, in any order and direction. Two steps alternate:
    hang every larger neighbour of a node on the smallest one, then every smaller
    neighbour. Each keeps the components, and few rounds leave one star per component.
    Neighbourhoods are only ever reduced to their minimum, so hubs stay spread out.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct()
    pairs = materialize(pairs, "links")
    while True:
        both = pairs.union(pairs.select("root", "node"))
        larger = materialize(_hang(both, F.col("other") > F.col("node")), "links")
        smaller = materialize(_hang(larger, F.lit(True)), "links")
        if pairs.exceptAll(smaller).isEmpty() and smaller.exceptAll(pairs).isEmpty():
            roots = smaller.select(F.col("root").alias("node"), "root").distinct()
            return smaller.union(roots)
        pairs = smaller


def _hang(links: DataFrame, moved) -> DataFrame:
    """Link each node's neighbours for which ``moved`` holds, and the node itself, to
    the smallest among them all."""
    near = links.toDF("node", "other")
    least = materialize(near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root")), "least")
    hung = near.where(moved).join(least, "node").select(F.col("other").alias("node"), "root")
    return hung.union(least).where("node <> root").distinct()
