"""Connected components of an edge table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach.

    Returns (node, component).  Each pass gives a node the smallest label among
    its neighbours and then follows that label one step further, so long chains
    shorten quickly.  Passes end when no label changes; every pass is stored.
    """
    both = stored(edges.select("a", "b").unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "component-edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                    .select("node", F.least("node", "near").alias("component")), "components")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = (labels.join(near, "node")
                 .select("node", F.col("component").alias("before"),
                         F.least("component", "near").alias("label")))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        after = stored(lower.join(jump, "label")
                       .select("node", F.least("label", "next").alias("component"), "before"),
                       "components")
        labels = after.select("node", "component")
        if after.where("component != before").isEmpty():
            return labels
