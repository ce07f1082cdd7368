"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplens.llm.tables import written


def _linked_to_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    return edges.join(least, "u").where(F.col("v") != F.col("least")).select(
        F.col("v").alias("u"), F.col("least").alias("v")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of the undirected ``edges`` (u, v) to the least id it can reach.

    Returns (id, component_id) for each node that occurs in an edge between two
    different nodes. Alternates two steps until the edges stay the same: link
    larger neighbours of each node to its least one, then smaller neighbours
    (the star contractions of Kiveris et al., 2014). Each round is written to
    the shared folder, and no node's neighbours are gathered in one place.
    """
    edges = edges.where("u != v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    )
    edges = written(edges.distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        edges = _linked_to_least(both.where("v > u"), least).union(
            # The least node of a star has no larger-to-smaller edge of its own to lose.
            edges.join(least, "u").where("v = least").select("u", "v")
        )
        edges = edges.distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("least"))
        edges = _linked_to_least(edges, least).union(least.select("u", F.col("least").alias("v")))
        edges = written(edges.where("u != v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
                edges.select("v", "v").distinct()
            )
        state = now
