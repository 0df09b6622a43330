"""Parquet tables of a bike-share network, one folder per data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("stations", "station_status", "trips", "requests", "station_snapshots", "refused_returns", "trip_riders",
          "request_riders")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet``.

    Parquet keeps the scan prunable: Catalyst pushes filters and the needed columns down
    into the reader, so later projections decide what is actually read.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stations(spark: SparkSession, root: str) -> DataFrame:
    """The station list."""
    return read_table(spark, root, "stations")


def station_status(spark: SparkSession, root: str) -> DataFrame:
    """The status feed, in arrival order."""
    return read_table(spark, root, "station_status")


def trips(spark: SparkSession, root: str) -> DataFrame:
    """The trip log."""
    return read_table(spark, root, "trips")


def requests(spark: SparkSession, root: str) -> DataFrame:
    """Riders' requests."""
    return read_table(spark, root, "requests")
