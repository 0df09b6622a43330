"""The station network formed by trips: connected components and PageRank.

Both are iterative graph algorithms written as DataFrame joins and aggregations.  The
edge table is small next to the trip log (one row per distinct station pair), every
iteration aggregates partially before it shuffles (a hub station's many edges are
pre-reduced in each task), and each iteration is checkpointed so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.common import broadcast_if_small
from dockflow.plans.components import connected_components
from dockflow.session import ensure_checkpoint_dir, saved


def _stations_in_trips(trips: DataFrame) -> DataFrame:
    starts = trips.where(F.col("start_station").isNotNull()).select(F.col("start_station").alias("id"))
    ends = trips.where(F.col("end_station").isNotNull()).select(F.col("end_station").alias("id"))
    return starts.union(ends).distinct()


def trip_network_components(trips: DataFrame) -> DataFrame:
    """Connected components of the undirected station graph linked by trips.

    ``component`` is the smallest station id of the component, ``size`` its vertex count.
    A station whose trips all return to it is a component of its own.
    """
    pairs = trips.where(F.col("start_station").isNotNull() & F.col("end_station").isNotNull()).select(
        F.col("start_station").alias("a"), F.col("end_station").alias("b"))
    alone = _stations_in_trips(trips).select(F.col("id").alias("a"), F.col("id").alias("b"))
    labels = saved(connected_components(pairs.distinct().union(alone)), "components")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("station_id"), "component", "size")


def station_pagerank(trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """PageRank of stations in the trip flow graph, edges weighted by trip counts.

    Vertices: stations occurring as start or end.  w(a, b): distinct trips from a to b
    with a != b.  Dangling vertices (no outgoing weight) spread their rank evenly.
    Iterates until the largest relative change of a rank is below ``tolerance``.  Changes
    shrink at least by ``damping`` per iteration, so this always ends.
    """
    spark = trips.sparkSession
    ensure_checkpoint_dir(spark)
    t = trips.dropDuplicates(["trip_id"])
    vertices = _stations_in_trips(t).checkpoint()
    n = vertices.count()
    if n == 0:
        return vertices.select(F.col("id").alias("station_id"), F.lit(None).cast("double").alias("pagerank"))
    w = (t.where(F.col("start_station").isNotNull() & F.col("end_station").isNotNull()
                 & (F.col("start_station") != F.col("end_station")))
         .groupBy(F.col("start_station").alias("a"), F.col("end_station").alias("b"))
         .agg(F.count(F.lit(1)).alias("w")))
    out = w.groupBy("a").agg(F.sum("w").alias("out"))
    edges = w.join(out, "a").select("a", "b", (F.col("w") / F.col("out")).alias("p")).checkpoint()
    has_out = out.select(F.col("a").alias("id"), F.lit(True).alias("has_out"))
    ranks = (vertices.join(has_out, "id", "left")
             .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                     F.lit(1.0 / n).alias("pr"))).checkpoint()
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("pr")).first()[0] or 0.0
    base = (1.0 - damping) / n
    while True:
        src = broadcast_if_small(ranks.select(F.col("id").alias("a"), F.col("pr").alias("pa")))
        inflow = edges.join(src, "a").groupBy("b").agg(F.sum(F.col("p") * F.col("pa")).alias("inflow"))
        new = (ranks.join(inflow, ranks["id"] == inflow["b"], "left")
               .select("id", "has_out", F.col("pr").alias("old"),
                       (F.lit(base) + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0))
                                                        + F.lit(dangling / n))).alias("pr"))
               .checkpoint())
        stats = new.agg(F.max(F.abs(F.col("pr") - F.col("old")) / F.col("pr")).alias("delta"),
                        F.sum(F.when(~F.col("has_out"), F.col("pr")).otherwise(0.0)).alias("dangling")).first()
        ranks = new.select("id", "has_out", "pr")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tolerance:
            break
    return ranks.select(F.col("id").alias("station_id"), F.col("pr").alias("pagerank"))
