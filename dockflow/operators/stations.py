"""Station list profiling: status filters and per-region counts.

Statuses and regions are compared exactly as stored: ``'active'``, ``'Active '`` and NULL
are neither active nor inactive, and ``'Downtown'`` and ``'Downtown '`` are two regions.
The station list is a small dimension table, but every function is a plain DataFrame
plan and stays correct at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVE = "Active"
INACTIVE = "Inactive"


def active_stations(stations: DataFrame) -> DataFrame:
    """Stations whose status is exactly ``'Active'``, all columns unchanged."""
    return stations.where(F.col("status") == F.lit(ACTIVE))


def inactive_stations(stations: DataFrame) -> DataFrame:
    """Stations whose status is exactly ``'Inactive'``; not the complement of the active set."""
    return stations.where(F.col("status") == F.lit(INACTIVE))


def active_station_count(stations: DataFrame) -> DataFrame:
    """One row, ``active_count``: the number of active stations (0 when there are none)."""
    return stations.agg(
        F.count_if(F.col("status") == F.lit(ACTIVE)).cast("bigint").alias("active_count"))


def _count_by_region(stations: DataFrame, count_name: str) -> DataFrame:
    return (stations.where(F.col("region").isNotNull())
            .groupBy("region")
            .agg(F.count(F.lit(1)).alias(count_name))
            .orderBy("region"))


def active_by_region(stations: DataFrame) -> DataFrame:
    """``region, active_count`` over active stations; NULL regions dropped, sorted by region."""
    return _count_by_region(active_stations(stations), "active_count")


def inactive_by_region(stations: DataFrame) -> DataFrame:
    """``region, inactive_count`` over inactive stations; NULL regions dropped, sorted."""
    return _count_by_region(inactive_stations(stations), "inactive_count")


def distinct_regions(stations: DataFrame) -> DataFrame:
    """Every distinct non-null region of the list, whatever the status, sorted."""
    return (stations.select("region").where(F.col("region").isNotNull())
            .distinct().orderBy("region"))


def status_by_region(stations: DataFrame) -> DataFrame:
    """``region, active_count, inactive_count``: both notebook counts in one pass.

    A region appears when it holds at least one active or inactive station; stations
    with any other status count nowhere.
    """
    status = F.col("status")
    return (stations
            .where(F.col("region").isNotNull() & status.isin(ACTIVE, INACTIVE))
            .groupBy("region")
            .agg(F.count_if(status == F.lit(ACTIVE)).cast("bigint").alias("active_count"),
                 F.count_if(status == F.lit(INACTIVE)).cast("bigint").alias("inactive_count"))
            .orderBy("region"))
