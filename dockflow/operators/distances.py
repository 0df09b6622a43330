"""Distances over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.geodesy import geodesic


def geodesic_distances(df: DataFrame, lon1: str, lat1: str, lon2: str, lat2: str) -> DataFrame:
    """Every row of ``df`` with ``distance_m`` and ``converged`` from (lon1, lat1) to (lon2, lat2).

    A projection only: no shuffle, one vectorised pass per batch of rows.  Rows are kept
    as they are, repeated rows included; invalid points give NULL in both columns.
    """
    g = df.select("*", geodesic(F.col(lon1), F.col(lat1), F.col(lon2), F.col(lat2)).alias("_g"))
    return g.select(*[F.col(f"`{c}`") for c in df.columns],
                    F.col("_g.distance_m").alias("distance_m"),
                    F.col("_g.converged").alias("converged"))
