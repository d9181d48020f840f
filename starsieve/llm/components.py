"""Connected components of a graph of any size, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b), every linked node with the smallest node of its component: (node, component).

    Each step takes the least label among a node's neighbours, then the label
    of that label, so long chains shrink quickly.  Labels are written to the
    shared folder after each step.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        moved = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        roots = moved.select(F.col("node").alias("component"), F.col("component").alias("root"))
        after = written(moved.join(roots, "component").select("node", "before", F.least("component", "root").alias("component")), "labels")
        labels = after.select("node", "component")
        if after.where("component <> before").isEmpty():
            return labels
