"""Connected components of large undirected graphs, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlens.llm.batches import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every larger neighbour of a
    node is linked to the node's smallest neighbour, then every smaller one is.
    Each keeps the components as they are and turns them into stars.  The
    links never grow beyond their first number, each round is written to the
    shared folder, and only a count and a checksum come to the driver.  Null
    nodes and links of a node to itself are ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = written(edges, "components")
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        linked = smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(linked.union(least.select("a", F.col("least").alias("b"))).distinct(), "components")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _state(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("checksum")).first()
    return row["n"], row["checksum"]
