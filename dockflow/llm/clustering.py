"""Exact k-means clustering that skips most distance computations.

Every vector keeps its distances to all centroids from the round in which they were last computed.
The history of the centroids is kept too, so a stored distance is off by no more than the norm of
the centroid's total displacement since that round; summing the moves of single rounds would give a
looser bound.  Where the bounds show that no other centroid can be as near as the present one, the
vector stays.  All others are compared with every centroid anew.

Vectors hold whole numbers, and distances, sums and means are computed without rounding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.session import saved

SMALL = 1 << 21  # below this, products and sums over 64 components are exact in doubles
SLACK = 1e-9  # covers the rounding of roots and norms
MOST = (1 << 63) - 1
VECTOR = T.ArrayType(T.DoubleType())


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: ``scale`` times each component, rounded down.

    Keeps the rows whose ``embedding`` has exactly ``size`` components, none null or non-finite.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    kept = vectors.select("vec_id", "embedding").where((F.size("embedding") == size) & finite)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            whole = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False)) + 0.0
            yield pa.RecordBatch.from_arrays([batch.column(0), as_lists(whole.reshape(-1, size))], ["vec_id", "vector"])

    schema = T.StructType([vectors.schema["vec_id"]]).add("vector", VECTOR)
    return kept.select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(run, schema)


def as_lists(rows: np.ndarray) -> pa.Array:
    steps = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(steps, pa.array(rows.ravel()))


def as_rows(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole(rows: np.ndarray) -> np.ndarray:
    """The same numbers as Python integers, which never overflow."""
    return np.array([[int(x) for x in row] for row in rows], dtype=object).reshape(rows.shape)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centre."""
    if max(np.abs(points).max(initial=0), np.abs(centres).max(initial=0)) >= SMALL:
        points, centres = whole(points), whole(centres)
    return (points * points).sum(1)[:, None] - 2 * (points @ centres.T) + (centres * centres).sum(1)


def displacement(history: list[np.ndarray]) -> np.ndarray:
    """How far each centroid now lies from its place in each earlier round."""
    now = history[-1]
    return np.array([np.sqrt(((now - then).astype(float) ** 2).sum(1)) for then in history])


def assign(points: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """Assign every vector to its nearest centroid of the last round, ties to the smaller number.

    ``points`` holds ``vec_id`` and ``vector``, and from the second round on also what this function
    returned before: ``cluster``, and the distances to all centroids in the round ``seen``.
    """
    shared = points.sparkSession.sparkContext.broadcast((history, displacement(history)))
    first = "cluster" not in points.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        history, moved = shared.value
        k, size = history[-1].shape
        for batch in batches:
            rows = as_rows(batch.column(1), size)
            if first:
                cluster, seen = np.zeros(len(rows), np.int32), np.zeros(len(rows), np.int32)
                distances, stale = np.zeros((len(rows), k)), np.ones(len(rows), bool)
            else:
                cluster, seen = (batch.column(i).to_numpy().copy() for i in (2, 3))
                distances = as_rows(batch.column(4), k).copy()
                off = moved[seen]
                nearest = distances - off - SLACK * (distances + off)
                each = np.arange(len(rows))
                own = (distances + off)[each, cluster] * (1 + SLACK)
                nearest[each, cluster] = np.inf
                stale = ~(own < nearest.min(1))
            if stale.any():
                exact = squared_distances(rows[stale], history[-1])
                cluster[stale] = exact.argmin(1)
                seen[stale] = len(history) - 1
                distances[stale] = np.sqrt(exact.astype(float))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(cluster), pa.array(seen), as_lists(distances)],
                ["vec_id", "vector", "cluster", "seen", "distances"])

    schema = T.StructType([points.schema["vec_id"]]).add("vector", VECTOR).add("cluster", T.IntegerType()).add(
        "seen", T.IntegerType()).add("distances", VECTOR)
    return points.mapInArrow(run, schema)


def means(assigned: DataFrame, before: np.ndarray) -> np.ndarray:
    """Mean of each cluster's vectors, rounded down; empty clusters keep their centroid.

    Each task returns one sum for each cluster, so what reaches the driver is bounded by the clusters.
    """
    k, size = before.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(k, np.int64), np.zeros((k, size), object)
        for batch in batches:
            cluster, rows = batch.column(0).to_numpy(), as_rows(batch.column(1), size)
            if np.abs(rows).max(initial=0) >= SMALL:
                rows = whole(rows)
            for c in np.unique(cluster):
                count[c] += (cluster == c).sum()
                total[c] += [int(x) for x in rows[cluster == c].sum(0)]
        for c in np.flatnonzero(count):
            yield pa.RecordBatch.from_arrays(
                [pa.array([c] * size, pa.int32()), pa.array(range(size), pa.int32()), pa.array([count[c]] * size),
                 pa.array(list(total[c]), pa.decimal128(38, 0))], ["cluster", "place", "n", "total"])

    sums = assigned.select("cluster", "vector").mapInArrow(run, "cluster int, place int, n long, total decimal(38,0)")
    out = before.astype(object)
    for row in sums.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        out[row.cluster, row.place] = int(row.total) // row.n
    return out.astype(float) if np.abs(out).max() < SMALL else out


def first_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids, with the seed before them, have the smallest SHA-256 digests."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(digest.asc_nulls_last(), "vector").limit(k).collect()
    return np.array([row.vector for row in rows])


def measured(assigned: DataFrame, centres: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and the squared ``distance`` to its centroid, null where it passes a long."""
    shared = assigned.sparkSession.sparkContext.broadcast(centres)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, own = as_rows(batch.column(2), shared.value.shape[1]), shared.value[batch.column(1).to_numpy()]
            if max(np.abs(rows).max(initial=0), np.abs(own).max(initial=0)) >= SMALL:
                rows, own = whole(rows), whole(own)
            found = [int(d) if d <= MOST else None for d in ((rows - own) ** 2).sum(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.int64())], ["vec_id", "cluster", "distance"])

    schema = T.StructType([assigned.schema["vec_id"]]).add("cluster", T.IntegerType()).add("distance", T.LongType())
    return assigned.select("vec_id", "cluster", "vector").mapInArrow(run, schema)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                    seed: int = 1) -> DataFrame:
    """Cluster of every vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Rows without exactly
    ``size`` finite components are left out.  Components are multiplied by ``scale`` and rounded down;
    they may reach 1e27 in size.  Each of the ``rounds`` assigns all vectors and moves the centroids to
    their means; then all vectors are assigned once more.  ``distance`` is squared, ``cluster_inertia`` and
    ``inertia`` sum it over the cluster and over all; a value that passes a long is null.  Repeated rows
    count one by one.  With fewer than ``k`` vectors each starts a cluster; without any, the result is empty.
    """
    points = saved(whole_vectors(vectors, size, scale), "points")
    start = first_centroids(points, k, seed)
    if not len(start):
        return points.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia",
                                 "'' AS centroid_sha256")
    history, state = [start], points
    for _ in range(rounds):
        state = saved(assign(state, history), "assigned")
        history.append(means(state, history[-1]))
    final = saved(measured(assign(state, history), history[-1]), "clusters")
    digests = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in history[-1]]
    exact = lambda name: F.expr(f"try_cast({name} AS bigint)").alias(name)
    missed = F.max(F.col("distance").isNull())
    sums = final.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum"), missed.alias("missed"))
    all_sum = sums.agg(F.sum("sum").alias("all"), F.max("missed").alias("any")).first()
    sums = sums.select("cluster", F.expr("if(missed, null, sum)").alias("cluster_inertia"),
                       F.lit(None if all_sum["any"] else all_sum["all"]).cast("decimal(38,0)").alias("inertia"))
    return final.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", exact("cluster_inertia"), exact("inertia"),
        F.array(*map(F.lit, digests))[F.col("cluster")].alias("centroid_sha256"))
