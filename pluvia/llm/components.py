"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.llm.common import join_aggregated, saved


def _hooked(edges: DataFrame) -> DataFrame:
    """Point every node's neighbours above it at its least neighbour (or itself)."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return join_aggregated(both.where("b > a"), least, ["a"]).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _flattened(edges: DataFrame) -> DataFrame:
    """Point a node and its neighbours below it at the least of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return (
        join_aggregated(down, least, ["a"]).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        .union(least.select("a", F.col("m").alias("b")))
        .distinct()
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (a, b): label is the smallest node reachable, itself included.

    Alternates the two star contractions above until nothing changes; that takes a number of steps
    logarithmic in the number of nodes, never in the length of a chain. Every step is a partial aggregate and a
    join that can be split, so a node with very many neighbours needn't be gathered in one task. Self-loops and repeated
    edges are allowed; an edge with a null end is ignored.
    """
    loops = edges.where("a = b").select("a", "b")
    current = saved(edges.where("a <> b").select("a", "b").distinct(), "component_edges")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        current = saved(_flattened(_hooked(current)), "component_edges")
    return (
        current.select(F.col("a").alias("node"), F.col("b").alias("label"))
        .union(current.select(F.col("b"), F.col("b")))
        .union(loops)
        .groupBy("node").agg(F.min("label").alias("label"))
    )
