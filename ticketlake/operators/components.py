"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of the edges ``(id, root)``; the component is its smallest id.

    Every node takes the smallest label among its neighbours and then that
    label's own label, until no label changes. Labels are written to the
    checkpoint folder each round; an edge list is joined, never gathered.
    """
    edges = edges.where("id != root").select("id", "root").distinct()
    both = checkpointed(edges.union(edges.select("root", "id")).toDF("id", "other"))
    labels = checkpointed(both.groupBy("id").agg(F.least(F.min("other"), F.first("id")).alias("component")))
    while True:
        offers = both.join(labels.toDF("other", "component"), "other").groupBy("id").agg(F.min("component").alias("offer"))
        nearer = labels.join(offers, "id").select("id", F.col("component").alias("old"), F.least("component", "offer").alias("new"))
        jump = labels.toDF("new", "further")
        moved = checkpointed(nearer.join(jump, "new", "left").select(
            "id", "old", F.least("new", F.coalesce("further", "new")).alias("component")))
        labels = moved.select("id", "component")
        if moved.where("component != old").isEmpty():
            return labels
