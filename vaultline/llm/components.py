"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.sources.storage import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest_neighbour(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of every node to the smallest of them. ``larger``:
    only neighbours above the node move (all edges seen from both ends);
    otherwise the node and its smaller neighbours do."""
    seen = _both_ways(edges) if larger else edges
    least = seen.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("n", "m").alias("m"))
    near = seen.join(least, F.col("a") == F.col("n"))
    if larger:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            least.select(F.col("n").alias("a"), F.col("m").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node with an edge.

    ``edges`` has two columns of one orderable type, in any direction, with
    repeats and self-loops allowed. Returns ``(node, component)``, the
    component being its smallest node. Alternates two steps that hang nodes
    below their smallest neighbour until every component is a star; the
    number of passes grows with the logarithm of the graph's size. Each pass
    is written to the shared checkpoint folder. No edges give no rows.
    """
    x, y = edges.columns
    now = materialize(
        edges.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a > b").distinct(), "components"
    )
    state = None
    while True:
        now = materialize(_to_smallest_neighbour(_to_smallest_neighbour(now, True), False), "components")
        row = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
