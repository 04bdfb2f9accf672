"""Connected components of a graph given as edges, computed in Spark tables only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from narrata.session import discard, written


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them.

    ``larger_only`` moves a node's larger neighbours (and leaves it its own link), else its
    smaller ones and itself move. Taking turns, the two turn every component into a star around
    its smallest node while the number of edges never grows.
    """
    if larger_only:
        near = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    centre = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = near.join(centre, "a")
    if larger_only:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            centre.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    The rounds needed grow with the logarithm of the largest component. Every round is written to
    the shared scratch folder, so a lost executor costs a few tasks and no earlier round. An empty
    graph gives an empty table.
    """
    current = written(edges.select("a", "b").where("a <> b").distinct(), "edges")
    seen = None
    while True:
        following = written(_toward_smallest(_toward_smallest(current, True), False), "edges")
        discard(current)
        current = following
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
