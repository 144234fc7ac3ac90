"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``, both long).

    The component is its smallest node. Each round gives a node the least label around it
    and then that label's own label, so the rounds grow with the logarithm of a
    component's width. Rounds are saved tables, and a node of any degree is combined
    before the shuffle.
    """
    both = edges.where("a <> b").select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = saved(both.distinct(), "graph-edges")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "graph-labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("low"))
        ahead = labels.select(F.col("node").alias("low"), F.col("label").alias("next"))
        jumped = lower.join(ahead, "low", "left").select(
            "node", F.least("low", F.coalesce("next", "low")).alias("label"), F.col("label").alias("old")
        )
        result = saved(jumped, "graph-labels")
        labels = result.select("node", "label")
        if result.where("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")
