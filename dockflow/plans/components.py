"""Connected components of graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.session import saved, shuffled


def _relinked(around: DataFrame) -> DataFrame:
    """Link every node of ``around`` (node, other) to the smallest of its neighbours and itself."""
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    return around.join(shuffled(least.select(F.col("node").alias("at"), F.least("node", "least").alias("least"))),
                       F.col("node") == F.col("at"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``, no nulls).

    ``component`` is the smallest node of the component.  Alternates two steps until nothing
    changes: link each node's larger neighbours to its smallest one, then its smaller ones
    (large-star and small-star).  Paths shrink with every round, so the number of rounds grows
    with the logarithm of the longest one, and a hub's links are never gathered in one task.
    """
    nodes = saved(links.select(F.col("a").alias("node")).union(links.select("b")).distinct(), "nodes")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    edges = saved(edges.distinct(), "edges")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        both = edges.union(edges.select("other", "node"))
        large = saved(_relinked(both).where("other > node").select(
            F.col("other").alias("node"), F.col("least").alias("other")).distinct(), "large-star")
        small = _relinked(large)
        edges = saved(small.select(F.col("other").alias("node"), F.col("least").alias("other"))
                      .union(small.select("node", "least")).where("node <> other").distinct(), "small-star")
    return nodes.join(shuffled(edges), "node", "left").select("node", F.coalesce("other", "node").alias("component"))
