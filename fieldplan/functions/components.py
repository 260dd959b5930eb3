"""Connected components of a graph too large for one machine.

Alternating stars: every node hands its larger neighbours, then its smaller
ones, to the smallest node it knows.  Each round keeps the components and
shortens their paths, until every node is linked to its component's smallest
node alone.  Rounds are written to the shared work folder, so neither lineage
nor a lost executor leads back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldplan.session import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Reconnect each node's larger (or smaller) neighbours to the smallest node around it.

    The minimum is a map-side aggregate joined back, not a window, so a node
    with very many neighbours is split over tasks.
    """
    around = edges.union(edges.select("b", "a")).toDF("node", "near") if larger else edges.select("b", "a").toDF("node", "near")
    least = around.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
    joined = around.join(least, "node")
    moved = joined.filter(F.col("near") > F.col("node")) if larger else joined.union(least.select("node", F.col("node"), "least"))
    return moved.select(F.col("least").alias("a"), F.col("near").alias("b")).filter("a < b").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``) but the smallest of each component."""
    digest = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    current = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct(), "edges")
    before, now = None, digest(current)
    while before != now:
        current = stored(_star(_star(current, larger=True), larger=False), "edges")
        before, now = now, digest(current)
    return current.select(F.col("b").alias("node"), F.col("a").alias("component"))
