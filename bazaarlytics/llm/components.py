"""Connected components of a link table by repeated contraction, all on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlytics.sources.sinks import saved


def components(links: DataFrame) -> DataFrame:
    """Label every end of the links (a, b) with its component's smallest id: (id, component).

    Each pass points every vertex at its smallest neighbour and replaces vertices by what
    they point at, which at least halves the vertices that still have links.  Only the
    vertices' ids move; a vertex with very many links is summed up inside the tasks first.
    """
    links = links.where("a <> b").select("a", "b")
    links = saved(links.union(links.select("b", "a")).distinct())
    labels = None
    while True:
        parents = saved(links.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")))
        if labels is None:
            labels = parents.select(F.col("a").alias("id"), F.col("parent").alias("component"))
        else:
            labels = labels.join(parents, labels.component == parents.a, "left").select(
                "id", F.coalesce("parent", "component").alias("component")
            )
        of_b = parents.select(F.col("a").alias("b"), F.col("parent").alias("parent_b"))
        links = saved(
            links.join(parents, "a").join(of_b, "b").where("parent <> parent_b")
            .select(F.col("parent").alias("a"), F.col("parent_b").alias("b")).distinct()
        )
        if links.isEmpty():
            return saved(labels)
