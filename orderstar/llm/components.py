"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for links ``a``, ``b``.

    Every node takes the smallest label among its neighbours and then that label's own label,
    so labels travel ever further; the work ends when no label changes. Only the number of
    changes reaches the driver. Each step is checkpointed, which cuts the lineage.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both = both.checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("node"), F.min("b")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        nearest = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        ahead = labels.select(F.col("node").alias("new"), F.col("component").alias("further"))
        moved = nearest.join(ahead, "new").select(
            "node", "old", F.least("new", "further").alias("component")).checkpoint()
        labels = moved.drop("old")
        if moved.where("old <> component").isEmpty():
            return labels
