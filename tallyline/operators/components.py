"""Connected components of an edge list, as iterated DataFrame joins.

Min-label propagation with pointer jumping: every node starts labelled
with itself; each round a node takes the smallest label among itself and
its neighbours, then jumps to its label's label. Labels only decrease, and
the loop stops when a round changes none, so the result is exact (each
node ends with the smallest node of its component) with no round cap.

Each round is a join and a grouped ``min`` (partial aggregation keeps
high-degree nodes cheap); the labels are checkpointed to the shared
folder every round so the lineage stays one round long and a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label of every node: the smallest node id in its component.

    ``edges`` holds undirected links as (src, dst) of one orderable type.
    Returns (node, component).
    """
    both = (
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .distinct()
    ).checkpoint(eager=True)
    labels = (
        both.groupBy("a")
        .agg(F.least(F.min("b"), F.first("a")).alias("label"))
        .select(F.col("a").alias("node"), "label")
    ).checkpoint(eager=True)
    while True:
        # Smallest label among the node and its neighbours.
        spread = (
            both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b")
            .groupBy("a")
            .agg(F.min("nl").alias("nl"))
            .select(F.col("a").alias("node"), "nl")
        )
        stepped = labels.join(spread, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        # Pointer jumping: adopt the label's own label.
        jumped = (
            stepped.alias("s")
            .join(stepped.alias("t"), F.col("s.label") == F.col("t.node"), "left")
            .select(
                F.col("s.node").alias("node"),
                F.col("s.old").alias("old"),
                F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label")))
                .alias("label"),
            )
        ).checkpoint(eager=True)
        labels = jumped.select("node", "label")
        if jumped.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")
