"""Connected components on long chains, hubs and small random graphs."""

import random

from pyspark.sql import functions as F

from dockflow.llm.simhash import linked_groups
from dockflow.operators.graph import trip_network_components
from dockflow.plans.components import connected_components


def components(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_chain_of_more_than_a_thousand_stations(spark):
    ids = list(range(1, 1301))
    random.Random(3).shuffle(ids)
    trips = spark.createDataFrame(list(zip(ids, ids[1:])), "start_station long, end_station long")
    rows = trip_network_components(trips).collect()
    assert {(r.component, r["size"]) for r in rows} == {(1, 1300)} and len(rows) == 1300


def test_random_graph_with_a_hub(spark):
    random.seed(5)
    links = [(random.randrange(60), random.randrange(60)) for _ in range(35)] + [(100, n) for n in range(101, 160)] + [(7, 7)]
    parent = {n: n for link in links for n in link}

    def root(n):
        return n if parent[n] == n else root(parent[n])

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    assert components(spark, links) == {n: root(n) for n in parent}


def test_links_are_never_broadcast(spark):
    """Few bytes in a file can be many rows: such tables stay out of the memory of Spark's driver."""
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.concat(F.lit("made up text "), F.col("id") % 7).alias("text"))
    links = spark.range(50).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    for found in (connected_components(links), linked_groups(docs)):
        assert found.count() >= 50
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
