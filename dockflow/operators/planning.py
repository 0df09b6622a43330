"""Planning reports: demand hotspots, next-day demand forecasts and truck rebalancing.

These answer open questions, so their rules are stated in each docstring.  All of them
are aggregations and equi-joins on bounded keys (grid cells, station-hours), so they
grow with the data without a single hot group.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.geodesy import MIN_RADIUS, geodesic, unit_vector, valid_point
from dockflow.functions.timecols import hour_of_day, utc_day
from dockflow.operators.feed import reduce_to_latest
from dockflow.operators.nearest import located_active_stations, unique_requests
from dockflow.operators.trips import dedupe_trips
from dockflow.plans.spatial import k_nearest


def _cell_cols(lon: str, lat: str, metres: float) -> list[F.Column]:
    side = 2.0 * math.sin(metres / MIN_RADIUS / 2.0)
    x, y, z = unit_vector(F.col(lon), F.col(lat))
    return [F.floor(v / F.lit(side)).cast("long").alias(n) for v, n in ((x, "_cx"), (y, "_cy"), (z, "_cz"))]


def demand_hotspots(requests: DataFrame, stations: DataFrame, cell_metres: float = 500.0,
                    served_metres: float = 400.0, min_requests: int = 3) -> DataFrame:
    """Clusters of rider requests that no active station serves well.

    Each distinct request with a valid origin gets its nearest active station (exact
    search).  Requests are grouped into cells about ``cell_metres`` wide on the sphere;
    a cell is a hotspot when at least ``min_requests`` of its requests have no station
    within ``served_metres``.  Rows come most underserved first.  Columns: hotspot (a
    stable id of the cell), lon,
    lat (centroid of the cell's underserved requests), requests, underserved,
    mean_nearest_m (over underserved requests with a station), nearest_station (the
    station nearest the centroid's requests most often).
    """
    reqs = (unique_requests(requests).where(valid_point(F.col("lon"), F.col("lat")))
            .select("request_id", "lon", "lat"))
    targets = located_active_stations(stations).select(
        "station_id", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat"))
    near = k_nearest(reqs, targets, 1, query_id="request_id", q_lon="lon", q_lat="lat",
                     target_id="station_id", t_lon="s_lon", t_lat="s_lat").select(
        "request_id", "station_id", "distance_m")
    located = reqs.join(near, "request_id", "left").select("*", *_cell_cols("lon", "lat", cell_metres))
    under = F.col("distance_m").isNull() | (F.col("distance_m") > F.lit(served_metres))
    cells = (located.groupBy("_cx", "_cy", "_cz")
             .agg(F.count(F.lit(1)).alias("requests"),
                  F.count_if(under).cast("bigint").alias("underserved"),
                  F.avg(F.when(under, F.col("lon"))).alias("lon"),
                  F.avg(F.when(under, F.col("lat"))).alias("lat"),
                  F.avg(F.when(under, F.col("distance_m"))).alias("mean_nearest_m"),
                  F.mode(F.when(under, F.col("station_id"))).alias("nearest_station"))
             .where(F.col("underserved") >= F.lit(min_requests)))
    # A stable id per cell; the report is sorted with a distributed range sort, so no
    # single task has to number every hotspot.
    return (cells.withColumn("hotspot", F.xxhash64("_cx", "_cy", "_cz"))
            .orderBy(F.col("underserved").desc(), "hotspot")
            .select("hotspot", "lon", "lat", "requests", "underserved", "mean_nearest_m",
                    "nearest_station"))


def _fading(age: F.Column, half_life: float) -> F.Column:
    """Weight of a day that lies ``age`` days back."""
    return F.pow(F.lit(0.5), age / F.lit(half_life))


def _fading_total(days: int, half_life: float, step: int = 1) -> float:
    """Weight of every ``step``-th of the last ``days`` days together."""
    return sum(0.5 ** (age / half_life) for age in range(step - 1, max(days, step), step))


def demand_forecast(trips: DataFrame, stations: DataFrame, half_life: float = 14.0,
                    weekday_half_life: float = 28.0, weekday_weight: float = 0.5,
                    as_of: dt.date | None = None) -> DataFrame:
    """Hourly departures per station for the day after ``as_of`` (default: the last trip day).

    The forecast for hour h of the next day blends the mean departures at hour h over all
    past days with the mean over past days of the same weekday.  A day counts half as much
    for every ``half_life`` (``weekday_half_life``) days that it lies back, and days without
    trips count as zero.  Every listed station and every other start station gets 24 rows.
    Only trips up to ``as_of`` are used, so a past day can be forecast and checked.
    Columns: station_id, name, hour (UTC timestamp), forecast_departures.
    """
    t = (dedupe_trips(trips).where(F.col("start_station").isNotNull() & F.col("start_time").isNotNull())
         .select(F.col("start_station").alias("station_id"), utc_day(F.col("start_time")).alias("day"),
                 hour_of_day(F.col("start_time")).alias("h")))
    if as_of is not None:
        t = t.where(F.col("day") <= F.lit(as_of))
    first_day, newest = t.agg(F.min("day"), F.max("day")).first()
    last_day = as_of or newest
    if first_day is None:
        return stations.select("station_id", "name").where(F.lit(False)).select(
            "station_id", "name", F.lit(None).cast("timestamp").alias("hour"),
            F.lit(None).cast("double").alias("forecast_departures"))
    days = (last_day - first_day).days + 1
    age = F.datediff(F.lit(last_day), F.col("day"))
    same = F.dayofweek("day") == F.dayofweek(F.date_add(F.lit(last_day), 1))
    means = t.groupBy("station_id", "h").agg(
        (F.sum(_fading(age, half_life)) / F.lit(_fading_total(days, half_life))).alias("m_all"),
        (F.sum(F.when(same, _fading(age, weekday_half_life)).otherwise(0.0))
         / F.lit(_fading_total(days, weekday_half_life, 7))).alias("m_week"))
    hours = stations.select("station_id").union(t.select("station_id")).distinct().select(
        "station_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    blended = hours.join(means, ["station_id", "h"], "left").select(
        "station_id", "h", (F.lit(1.0 - weekday_weight) * F.coalesce("m_all", F.lit(0.0))
                            + F.lit(weekday_weight) * F.coalesce("m_week", F.lit(0.0))).alias("forecast_departures"))
    start = F.lit(((last_day - dt.date(1970, 1, 1)).days + 1) * 86400)
    return (blended.join(stations.select("station_id", "name"), "station_id", "left")
            .select("station_id", "name",
                    F.timestamp_seconds(start + F.col("h") * F.lit(3600)).alias("hour"),
                    "forecast_departures"))


def rebalancing_plan(stations: DataFrame, feed: DataFrame, trips: DataFrame,
                     half_life: float = 14.0, fill: float = 0.5, cell_metres: float = 3000.0) -> DataFrame:
    """Truck moves for the next day from stations that will overflow to ones that will run dry.

    For every active located station with a capacity and a current report, the expected
    count tomorrow is its current vehicles plus its mean daily net flow (arrivals minus
    departures), in which a day counts half as much for every ``half_life`` days that it
    lies back.  Its surplus is that minus ``fill`` x capacity, rounded to whole vehicles; a
    station gives no more vehicles than it has and takes no more than it has free docks.  Within each cell of about
    ``cell_metres`` (trucks work locally), donors and receivers are lined up by size and
    matched by their cumulative surplus and deficit, the classic greedy transport
    heuristic; a move is the overlap of a donor's and a receiver's interval.
    Columns: from_station, to_station, vehicles, distance_m.
    """
    cur = reduce_to_latest(feed).select("station_id", "devices_available", "docks_available")
    t = dedupe_trips(trips)
    first_day, last_day = t.agg(F.min(utc_day(F.col("start_time"))), F.max(utc_day(F.col("start_time")))).first()
    flows = None
    if last_day is not None:
        def weighted(station: str, time: str, name: str) -> DataFrame:
            day = utc_day(F.col(time))
            age = F.greatest(F.datediff(F.lit(last_day), day), F.lit(0))
            return (t.where(F.col(station).isNotNull() & day.isNotNull()).groupBy(F.col(station).alias("station_id"))
                    .agg(F.sum(_fading(age, half_life)).alias(name)))

        total = _fading_total((last_day - first_day).days + 1, half_life)
        flows = weighted("start_station", "start_time", "dep").join(
            weighted("end_station", "end_time", "arr"), "station_id", "full").select(
            "station_id", ((F.coalesce("arr", F.lit(0.0)) - F.coalesce("dep", F.lit(0.0))) / F.lit(total)).alias("net"))
    base = (stations.where((F.col("status") == "Active") & valid_point(F.col("lon"), F.col("lat"))
                           & (F.col("capacity") > 0))
            .select("station_id", "lon", "lat", "capacity")
            .join(cur.where(F.col("devices_available") >= 0), "station_id"))
    if flows is not None:
        base = base.join(flows, "station_id", "left")
    else:
        base = base.withColumn("net", F.lit(0.0))
    surplus = F.round(F.col("devices_available") + F.coalesce(F.col("net"), F.lit(0.0))
                      - F.lit(fill) * F.col("capacity")).cast("long")
    free = F.greatest(F.coalesce("docks_available", F.lit(0)), F.lit(0)).cast("long")
    surplus = F.greatest(F.least(surplus, F.col("devices_available").cast("long")), -free)
    sized = base.select("station_id", "lon", "lat", surplus.alias("surplus"),
                        *_cell_cols("lon", "lat", cell_metres))
    cell = ["_cx", "_cy", "_cz"]

    def intervals(df: DataFrame, amount: F.Column, prefix: str) -> DataFrame:
        w = Window.partitionBy(*cell).orderBy(amount.desc(), F.col("station_id")).rowsBetween(
            Window.unboundedPreceding, 0)
        sized_df = df.withColumn("_amt", amount)
        return sized_df.select(*cell, F.col("station_id").alias(f"{prefix}_station"),
                               F.col("lon").alias(f"{prefix}_lon"), F.col("lat").alias(f"{prefix}_lat"),
                               (F.sum("_amt").over(w) - F.col("_amt")).alias(f"{prefix}_lo"),
                               F.sum("_amt").over(w).alias(f"{prefix}_hi"))

    donors = intervals(sized.where(F.col("surplus") > 0), F.col("surplus"), "from")
    takers = intervals(sized.where(F.col("surplus") < 0), -F.col("surplus"), "to")
    moves = (donors.join(takers, cell)
             .withColumn("vehicles", F.least("from_hi", "to_hi") - F.greatest("from_lo", "to_lo"))
             .where(F.col("vehicles") > 0))
    return moves.select("from_station", "to_station", F.col("vehicles").cast("bigint"),
                        geodesic(F.col("from_lon"), F.col("from_lat"), F.col("to_lon"),
                                 F.col("to_lat"))["distance_m"].alias("distance_m"))
