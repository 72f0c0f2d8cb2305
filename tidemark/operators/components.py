"""Connected components of a link table, by labels that spread and jump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.sinks import stored


def components(links: DataFrame, job: str = "components") -> DataFrame:
    """The smallest id reachable from each linked node: ``node``, ``component``.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats, self-links
    and nulls don't matter. In each round every node takes the smallest label
    among its neighbours and then the label of that label, so the distance
    covered about doubles. A node with very many links is only ever the join key
    of plain rows, which Spark splits, or reduced to one row per task by its
    partial minimum. Each round is stored, so a lost executor costs one round.
    """
    links = links.where("a <> b")
    both = links.selectExpr("a as node", "b as other").unionAll(links.selectExpr("b as node", "a as other"))
    edges = stored(both.distinct(), job)
    labels = stored(edges.groupBy("node").agg(F.min("other").alias("low"))
                    .select("node", F.least("node", "low").alias("component")), job)
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        spread = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                  F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        moved = stored(spread.join(jump, "component", "left")
                       .select("node", "old", F.coalesce("beyond", "component").alias("component")), job)
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
