"""Stations over time: their history from dated station lists, and the network's daily figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.timecols import utc_day, utc_hour
from dockflow.operators.common import is_number, once_per_key
from dockflow.operators.feed import dedupe_status_reports
from dockflow.operators.nearest import unique_requests
from dockflow.operators.stations import ACTIVE, INACTIVE

ATTRIBUTES = ["name", "region", "status", "lon", "lat", "capacity", "go_live_date"]


def distinct_listings(snapshots: DataFrame) -> DataFrame:
    """``station_id, snapshot_date, state``: each station once per snapshot, with its attributes as a struct."""
    return snapshots.groupBy("station_id", "snapshot_date").agg(F.min(F.struct(*ATTRIBUTES)).alias("state"))


def station_history(snapshots: DataFrame) -> DataFrame:
    """From when to when each station had which attributes.

    One row per longest run of successive snapshots that list a station unchanged: ``valid_from`` is
    the run's first date, ``valid_to`` the date of the snapshot after it, null while the run lasts.
    A snapshot without the station ends its run.
    """
    # Dates are few, whatever the number of stations, so they can be numbered in one task.
    by_date = Window.orderBy("snapshot_date")
    dates = snapshots.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(by_date).alias("nth"), F.lead("snapshot_date").over(by_date).alias("next_date"))
    listed = distinct_listings(snapshots).join(dates, "snapshot_date")
    own = Window.partitionBy("station_id").orderBy("nth")
    same = (F.lag("nth").over(own) == F.col("nth") - 1) & F.lag("state").over(own).eqNullSafe(F.col("state"))
    runs = listed.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("run", F.sum("starts").over(own))
    return (runs.groupBy("station_id", "run")
            .agg(F.min("snapshot_date").alias("valid_from"), F.max(F.struct("nth", "next_date")).alias("last"),
                 F.min(F.struct("nth", "state")).alias("first"))
            .select("station_id", "valid_from", F.col("last.next_date").alias("valid_to"), "first.state.*"))


def station_report_by_snapshot(snapshots: DataFrame) -> DataFrame:
    """Active and inactive stations per snapshot and region, for regions that have any of them."""
    is_active, is_inactive = (F.col("state.status") == F.lit(s) for s in (ACTIVE, INACTIVE))
    return (distinct_listings(snapshots).where(F.col("state.region").isNotNull() & (is_active | is_inactive))
            .groupBy("snapshot_date", F.col("state.region").alias("region"))
            .agg(F.count_if(is_active).alias("active_count"), F.count_if(is_inactive).alias("inactive_count")))


def lost_returns_by_station(refusals: DataFrame, trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Returns that riders tried at full stations, how many ended elsewhere, and the busiest hour's number.

    Repeated tries of one trip at a station are one return; a refusal without a trip stands for itself.
    """
    full = refusals.where(F.col("station_id").isNotNull() & (F.lower(F.trim("reason")) == "full"))
    alone = F.when(F.col("trip_id").isNull(), F.col("refusal_id")).alias("alone")
    a_return = ["station_id", "trip_id", "alone"]
    tries = full.select("station_id", "trip_id", alone, utc_hour(F.col("refused_at")).alias("hour")).distinct()
    peak = (tries.where("hour is not null").groupBy("station_id", "hour").agg(F.count("*").alias("n"))
            .groupBy("station_id").agg(F.max("n").alias("peak")))
    ended = trips.select("trip_id", F.col("end_station").alias("station_id"), F.lit(True).alias("ended_here")).distinct()
    counts = (tries.select(*a_return).distinct().join(ended, ["trip_id", "station_id"], "left").groupBy("station_id")
              .agg(F.count("*").alias("turned_away"), F.count_if(F.col("ended_here").isNull()).alias("lost")))
    return (counts.join(peak, "station_id", "left").join(stations.select("station_id", "capacity"), "station_id", "left")
            .select("station_id", "capacity", "turned_away", "lost", F.coalesce("peak", F.lit(0)).alias("peak_turned_away")))


def stock_by_day(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """``day`` and the change of all active stations' vehicles and free docks from the end of the day before.

    A station keeps its counts over days without reports, so only days with reports change the sums.
    """
    newest = F.max(F.struct("reported_at", "event_id", "devices_available", "docks_available")).alias("r")
    ends = feed.where("station_id is not null and reported_at is not null").groupBy(
        "station_id", utc_day(F.col("reported_at")).alias("day")).agg(newest)
    active = stations.where(F.col("status") == F.lit(ACTIVE)).select("station_id")
    own = Window.partitionBy("station_id").orderBy("day")
    counts = {name: F.greatest(F.coalesce(f"r.{name}", F.lit(0)), F.lit(0)) for name in ("devices_available", "docks_available")}
    held = ends.join(active, "station_id").select("station_id", "day", *(c.alias(name) for name, c in counts.items()))
    change = lambda name: (F.col(name) - F.coalesce(F.lag(name).over(own), F.lit(0))).alias(name)
    return held.select("day", *map(change, counts)).groupBy("day").agg(*(F.sum(name).alias(name) for name in counts))


def network_kpis_daily(trips: DataFrame, requests: DataFrame, stations: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per UTC day with a trip, request or report: the network's key figures.

    Vehicles and free docks are those at the day's end, by each active station's newest report.
    """
    day = lambda at: utc_day(F.col(at)).alias("day")
    reports = dedupe_status_reports(feed)
    rides = once_per_key(trips, "trip_id").where("start_time is not null").groupBy(day("start_time")).agg(
        F.count("*").alias("trips"), F.avg(F.when(is_number(F.col("duration")), F.col("duration"))).alias("mean_duration"),
        F.count_distinct("bike_id").alias("vehicles_used"))
    asked = unique_requests(requests).groupBy(day("requested_at")).agg(F.count("*").alias("requests"))
    reported = reports.where("reported_at is not null").select(day("reported_at")).distinct()
    parts = rides.unionByName(asked, True).unionByName(reported, True).unionByName(stock_by_day(reports, stations), True)
    figures = parts.groupBy("day").agg(*(F.max(c).alias(c) for c in parts.columns if c != "day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    none = F.lit(0).cast("long")
    total = lambda name: F.coalesce(F.sum(name).over(so_far), none).alias(name)
    return figures.select(
        "day", F.coalesce("trips", none).alias("trips"), "mean_duration", F.coalesce("vehicles_used", none).alias("vehicles_used"),
        F.coalesce("requests", none).alias("requests"), total("devices_available"), total("docks_available"))
