"""Group things that are linked, directly or through others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node of its group.

    Returns (node, component).  Each pass hands every node the smallest label among its
    neighbours' and its own, and then that label's own label, so that long chains shorten
    by more than half.  ``store`` writes a table and returns it read back; it ends the
    lineage of every pass, so a lost executor costs one pass at most.
    """
    both = store(links.select("a", "b").unionByName(
        links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    while True:
        heard = (both.join(labels.withColumnRenamed("node", "b"), "b")
                 .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("heard")))
        lower = (labels.join(heard, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "heard").alias("label")))
        following = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        after = store(lower.join(following, "label").select(
            "node", F.least("label", "next").alias("component"), "before"))
        labels = after.select("node", "component")
        if after.where(F.col("component") != F.col("before")).isEmpty():
            return labels
