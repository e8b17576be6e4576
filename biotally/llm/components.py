"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotally.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """One row ``(node, component)`` per linked node; ``component`` is the smallest node that links reach.

    ``links`` has two integer columns of any names; links with a null end or equal ends count for nothing. The method
    alternates large-star and small-star steps: each node's larger neighbours are hung on its smallest one, then its
    smaller neighbours, until every component is a star around its smallest node. A step only takes minima per node
    and joins on them. The minima are stored first: Spark then splits the join of a node with very many links over
    tasks, and no component meets in one task.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns)
    edges = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where("high is not null and low is not null and high > low").distinct(), "links")
    shape = _shape(edges)
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select("low", "high"))
        smallest = stored(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")), "least")
        hung = (both.join(smallest, "node").where("other > node")
                .select(F.col("other").alias("high"), F.col("least").alias("low")))
        smallest = stored(hung.groupBy("high").agg(F.min("low").alias("least")), "least")
        step = (hung.join(smallest, "high").where("low > least")
                .select(F.col("low").alias("high"), F.col("least").alias("low"))
                .union(smallest.select("high", "least")).distinct())
        edges = stored(step, "links")
        before, shape = shape, _shape(edges)
        if shape == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())


def _shape(edges: DataFrame) -> tuple:
    """Count and summed hash of the links: equal only if the links are."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
