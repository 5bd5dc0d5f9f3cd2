"""Connected components of a large graph by label propagation with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.common import keep


def components(links: DataFrame) -> DataFrame:
    """node, component (the smallest node reachable) for every node of ``links`` (a, b).

    In each step a node takes the smallest label among its neighbours', then its label's own
    label, until no label changes. Each step is written to the shared folder.
    """
    edges = keep(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges").toDF("node", "other")
    labels = keep(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    changed = not labels.isEmpty()
    while changed:
        near = edges.join(labels.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        lower = keep(labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("component")), "labels")
        jump = lower.select(F.col("node").alias("component"), F.col("component").alias("further"))
        stepped = keep(lower.join(jump, "component").select("node", "before", F.col("further").alias("component")), "labels")
        changed = not stepped.where("component != before").isEmpty()
        labels = stepped.select("node", "component")
    return labels
