"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of the links ``(a, b)``; the label is the least node of its component.

    Each round gives a node the least label among its neighbours and then the
    label of that label, so the rounds grow with the logarithm of a
    component's width. The links and labels stay in Spark.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        of_label = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        after = materialize(lower.join(of_label, "label", "left").select("node", "old", F.least("label", "further").alias("label")))
        labels = after.select("node", "label")
        if after.where(F.col("old") != F.col("label")).isEmpty():
            return labels
