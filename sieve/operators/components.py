"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with the smallest node it can reach.

    ``edges`` has the columns ``a`` and ``b``; repeated edges, loops and edges in both
    directions are fine, edges with a null end are ignored. Returns ``node`` and
    ``root``, one row for each node that has an edge to another.

    Each round merges every node into one of its neighbours, chosen by a hash that differs
    from round to round, and goes on with the edges between what is left. That shrinks any
    graph, chains too, by a constant factor, so all rounds together move little more than
    the first. The way back through the rounds gives each node its component.
    """
    spark = edges.sparkSession
    current = _between(edges, "edges")
    merges = []
    while not current.isEmpty():
        merged = _merged(current, len(merges))
        merges.append(merged)
        # The merges were written, so that the joins can split a node with very many edges.
        half = current.join(merged.withColumnsRenamed({"node": "a", "into": "_a"}), "a").select("b", F.col("_a").alias("a"))
        current = _between(half.join(merged.withColumnsRenamed({"node": "b", "into": "_b"}), "b").select("a", F.col("_b").alias("b")), "edges")
    if not merges:
        return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = merges.pop()
    while merges:
        later = found.select(F.col("into").alias("_last"), F.col("node").alias("into"))
        found = cut_lineage(spark, merges.pop().join(later, "into", "left").select(
            "node", F.coalesce("_last", "into").alias("into")), "components")
    smallest = cut_lineage(spark, found.groupBy("into").agg(F.min("node").alias("root")), "smallest")
    return found.join(smallest, "into").select("node", "root")


def _between(edges: DataFrame, name: str) -> DataFrame:
    """Each edge between two different nodes once, written to the shared folder."""
    return cut_lineage(edges.sparkSession, edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)


def _merged(edges: DataFrame, turn: int) -> DataFrame:
    """Each ``node`` and the one it merges ``into``: of itself and its neighbours, that with the smallest hash this turn."""
    def rank(node: str) -> Column:
        return F.xxhash64(F.lit(turn), node)

    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = both.groupBy("a").agg(F.min_by("b", rank("b")).alias("b"))
    return cut_lineage(edges.sparkSession, nearest.select(
        F.col("a").alias("node"), F.when(rank("b") < rank("a"), F.col("b")).otherwise(F.col("a")).alias("into")), "merges")
