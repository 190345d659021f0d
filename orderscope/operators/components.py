"""Connected components of an undirected graph held as an edge DataFrame.

Every node starts with the smallest id among itself and its neighbours as its label.  In
each round it takes the smallest label among its neighbours, then the label of the node
that its own label names.  The second step doubles the distance that labels travel, so a
long chain needs few rounds.  The loop ends when no label has changed; that count is the only
value brought to the driver per round.  Each round's labels (one row per node) are
checkpointed to the session's shared checkpoint folder, which keeps the plan from growing with
the number of rounds and lets a lost executor resume from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.sources.publish import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component``: the smallest node id reachable from each node with an edge."""
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(F.col("a") != F.col("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("label").alias("near"))
        closer = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = closer.join(further, "label").select("node", "old", F.least("label", "next").alias("label")).checkpoint()
        labels = moved.drop("old")
        if moved.filter("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")
