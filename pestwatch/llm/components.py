"""Connected components of an undirected graph, by labels that spread and jump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long); a component is named by its smallest node.

    In each pass a node takes the smallest label among its neighbours and then
    the label of that label, so long chains shrink by halves. Each pass is
    written to the checkpoint folder: a lost executor costs one pass.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")).checkpoint()
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        spread = labels.join(near, labels["node"] == near["a"]).select("node", F.col("component").alias("old"), F.least("component", "near").alias("component")).checkpoint()
        onward = spread.select(F.col("node").alias("via"), F.col("component").alias("next"))
        moved = spread.join(onward, spread["component"] == onward["via"]).select("node", "old", F.least("component", "next").alias("component")).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("old != component").isEmpty():
            return labels
