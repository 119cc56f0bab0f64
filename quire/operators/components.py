"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import work_dir


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it is joined to.

    Each round hooks every node to its smallest neighbour and contracts the
    graph by those hooks.  Nodes should sort in a random order (begin them with
    a hash): then every round removes a share of them, whatever the graph.
    Returns (node, component); an empty edge table gives no rows.
    """
    edges = _written(edges.select("a", "b").where("a <> b").distinct(), "edges")
    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    first = True
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        hooks = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("next"))
        hooks = _written(hooks.select("node", F.least("node", "next").alias("next")), "hooks")
        if first:
            labels, first = hooks.select("node", F.col("next").alias("component")), False
        else:
            step = hooks.select(F.col("node").alias("component"), "next")
            labels = _written(labels.join(step, "component", "left").select(
                "node", F.coalesce("next", "component").alias("component")
            ), "labels")
        to = lambda side: hooks.select(F.col("node").alias(side), F.col("next").alias(f"{side}_next"))
        edges = _written(
            edges.join(to("a"), "a").join(to("b"), "b")
            .select(F.least("a_next", "b_next").alias("a"), F.greatest("a_next", "b_next").alias("b"))
            .where("a <> b").distinct(),
            "edges",
        )
    return labels
