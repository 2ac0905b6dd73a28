"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeloom.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of the component of every node that has an edge.

    edges: (a, b), undirected, nodes of one orderable type; self-loops and repeats are allowed.
    Returns (node, component), staged. Alternating stars: each round ties a node's larger
    neighbours, then its smaller ones, to the smallest node it knows. Long chains shrink by a
    factor each round, so few rounds are needed; they go on until every node knows one label only.
    """
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        known = current.select(F.explode(F.array("a", "b")).alias("node"), "b")
        labels = staged(known.groupBy("node").agg(F.min("b").alias("component"), F.max("b").alias("other")), "component-labels")
        if labels.where("component < other").isEmpty():
            return labels.select("node", "component")
        large = current.join(labels, F.col("b") == F.col("node")).select("a", F.col("component").alias("b")).distinct()
        least = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("u")).select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        current = staged(small.distinct(), "component-edges")
