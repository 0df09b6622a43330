"""Trip log analytics: cleaning, flows between stations, demand and vehicle usage.

Trip exports can repeat a trip as identical rows, so every measure that speaks of trips
first keeps each ``trip_id`` once.  Aggregations use Spark's partial (map-side)
aggregation, so a hub station with a large share of trips is pre-aggregated in every task
before the shuffle.  Days and hours are UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.geodesy import geodesic
from dockflow.functions.timecols import hour_of_day, minutes_between, utc_day
from dockflow.operators.common import broadcast_if_small, is_number, once_per_key, positive_number
from dockflow.plans.sequence import time_bucket, with_previous


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One row per ``trip_id``; repeated exports of a trip are identical, so any copy serves.

    For the same reason filters come before this step, where they reach the file scan.
    """
    return once_per_key(trips, "trip_id")


def mean_trip_duration(trips: DataFrame) -> DataFrame:
    """One row, ``mean_duration``: mean of the durations that are present and not NaN.

    Every stored row counts, repeated rows included, as the log stores them.  NULL when
    no duration is present.
    """
    d = F.col("duration")
    return trips.agg(F.avg(F.when(is_number(d), d)).alias("mean_duration"))


def _mean_positive_duration() -> F.Column:
    d = F.col("duration")
    return F.avg(F.when(positive_number(d), d))


def station_flows_daily(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow (arrivals - departures) per station and UTC day."""
    end = lambda which, departures, arrivals: F.struct(
        F.col(f"{which}_station").alias("station_id"), F.col(f"{which}_time").alias("time"),
        F.lit(departures).alias("dep"), F.lit(arrivals).alias("arr"))
    return (dedupe_trips(trips).select(F.inline(F.array(end("start", 1, 0), end("end", 0, 1))))
            .where(F.col("station_id").isNotNull() & F.col("time").isNotNull())
            .withColumn("day", utc_day(F.col("time")))
            .groupBy("station_id", "day")
            .agg(F.sum("dep").cast("bigint").alias("departures"),
                 F.sum("arr").cast("bigint").alias("arrivals"))
            .withColumn("net", F.col("arrivals") - F.col("departures")))


def od_matrix(trips: DataFrame) -> DataFrame:
    """Trip count and mean positive duration per (start_station, end_station) pair."""
    return (dedupe_trips(trips.where(F.col("start_station").isNotNull() & F.col("end_station").isNotNull()))
            .groupBy("start_station", "end_station")
            .agg(F.count(F.lit(1)).alias("trips"), _mean_positive_duration().alias("mean_duration")))


def top_routes(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most travelled one-way pairs: rank, start_station, end_station, trips.

    Ties are broken by start_station then end_station.  Spark plans ``orderBy().limit()``
    as a top-k that keeps ``n`` rows per task, never a global sort.
    """
    counts = (dedupe_trips(trips.where(F.col("start_station").isNotNull() & F.col("end_station").isNotNull()
                        & (F.col("start_station") != F.col("end_station"))))
              .groupBy("start_station", "end_station")
              .agg(F.count(F.lit(1)).alias("trips")))
    order = [F.col("trips").desc(), F.col("start_station"), F.col("end_station")]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                      "start_station", "end_station", "trips")


def _station_attrs(stations: DataFrame, prefix: str, *cols: str) -> DataFrame:
    return stations.select(F.col("station_id").alias(f"{prefix}_station"),
                           *[F.col(c).alias(f"{prefix}_{c}") for c in cols])


def trips_enriched(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Every distinct trip with the name and region of its start and end stations."""
    start = broadcast_if_small(_station_attrs(stations, "start", "name", "region"))
    end = broadcast_if_small(_station_attrs(stations, "end", "name", "region"))
    return (dedupe_trips(trips).select("trip_id", "start_station", "end_station")
            .join(start, "start_station", "left")
            .join(end, "end_station", "left")
            .select("trip_id", "start_station", "start_name", "start_region",
                    "end_station", "end_name", "end_region"))


def inter_region_flows(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trip counts between the regions of the start and end stations (regions as stored)."""
    regions = stations.where(F.col("region").isNotNull()).select("station_id", "region")
    start = broadcast_if_small(regions.select(F.col("station_id").alias("start_station"),
                                              F.col("region").alias("start_region")))
    end = broadcast_if_small(regions.select(F.col("station_id").alias("end_station"),
                                            F.col("region").alias("end_region")))
    return (dedupe_trips(trips).select("start_station", "end_station")
            .join(start, "start_station").join(end, "end_station")
            .groupBy("start_region", "end_region")
            .agg(F.count(F.lit(1)).alias("trips")))


def pass_type(c: F.Column) -> F.Column:
    """Pass type normalised for grouping: surrounding whitespace removed, lower case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def duration_by_passholder(trips: DataFrame) -> DataFrame:
    """Trip count and mean positive duration per normalised pass type and vehicle type."""
    return (dedupe_trips(trips.where(F.col("passholder_type").isNotNull() & F.col("bike_type").isNotNull()))
            .withColumn("pass_type", pass_type(F.col("passholder_type")))
            .groupBy("pass_type", "bike_type")
            .agg(F.count(F.lit(1)).alias("trips"), _mean_positive_duration().alias("mean_duration")))


def trips_cube(trips: DataFrame) -> DataFrame:
    """Counts and mean positive duration over every subset of pass, vehicle and route type.

    ``level`` has bit 4 set when pass_type is rolled up, 2 for bike_type and 1 for
    trip_route_category; ``cube`` computes all eight groupings in one aggregation.
    """
    return (dedupe_trips(trips)
            .withColumn("pass_type", pass_type(F.col("passholder_type")))
            .where(F.col("pass_type").isNotNull() & F.col("bike_type").isNotNull()
                   & F.col("trip_route_category").isNotNull())
            .cube("pass_type", "bike_type", "trip_route_category")
            .agg(F.grouping_id().cast("int").alias("level"),
                 F.count(F.lit(1)).alias("trips"),
                 _mean_positive_duration().alias("mean_duration"))
            .select("pass_type", "bike_type", "trip_route_category", "level", "trips",
                    "mean_duration"))


def hourly_demand_rollup(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures by start-station region and UTC hour, with region subtotals and a total."""
    regions = broadcast_if_small(stations.where(F.col("region").isNotNull())
                                 .select(F.col("station_id").alias("start_station"), "region"))
    return (dedupe_trips(trips.where(F.col("start_time").isNotNull()))
            .select("start_station", hour_of_day(F.col("start_time")).alias("hour_of_day"))
            .join(regions, "start_station")
            .rollup("region", "hour_of_day")
            .agg(F.count(F.lit(1)).alias("trips")))


def departures_per_station(trips: DataFrame) -> DataFrame:
    """``station_id, departures``: distinct trips per non-null start station."""
    return (dedupe_trips(trips.where(F.col("start_station").isNotNull()))
            .groupBy(F.col("start_station").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("departures")))


def station_rank_in_region(stations: DataFrame, trips: DataFrame) -> DataFrame:
    """Rank the stations of each region by departures; ties share a rank.

    rank = 1 + the number of stations of the region with strictly more departures.  The
    ranking window runs over distinct (region, departures) values, not over stations, so
    a region holding most stations does not become one oversized window partition.
    """
    listed = stations.where(F.col("region").isNotNull()).select("station_id", "region")
    counted = (listed.join(departures_per_station(trips), "station_id", "left")
                     .withColumn("departures", F.coalesce(F.col("departures"), F.lit(0)).cast("bigint")))
    levels = counted.groupBy("region", "departures").agg(F.count(F.lit(1)).alias("n"))
    above = Window.partitionBy("region").orderBy(F.col("departures").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = levels.select("region", "departures",
                          (F.lit(1) + F.coalesce(F.sum("n").over(above), F.lit(0)))
                          .cast("bigint").alias("rank"))
    return counted.join(ranks, ["region", "departures"]).select(
        "station_id", "region", "departures", "rank")


def peak_hour_by_station(trips: DataFrame) -> DataFrame:
    """Busiest UTC hour of day per start station (earliest on ties) and its share."""
    hourly = (dedupe_trips(trips.where(F.col("start_station").isNotNull() & F.col("start_time").isNotNull()))
              .groupBy("start_station", hour_of_day(F.col("start_time")).alias("hour"))
              .agg(F.count(F.lit(1)).alias("n")))
    best = F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour")))
    return (hourly.groupBy("start_station")
            .agg(best.alias("best"), F.sum("n").alias("total"))
            .select("start_station",
                    (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
                    F.col("best.n").alias("departures"),
                    (F.col("best.n") / F.col("total")).alias("share")))


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Per start station: trips with both ends known, those returning to it, and the share."""
    return (dedupe_trips(trips.where(F.col("start_station").isNotNull() & F.col("end_station").isNotNull()))
            .groupBy("start_station")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("start_station") == F.col("end_station")).cast("bigint")
                 .alias("round_trips"))
            .withColumn("share", F.col("round_trips") / F.col("trips")))


def duration_histogram(trips: DataFrame, width: int = 5, last_bin: int = 120) -> DataFrame:
    """Trips per ``width``-minute duration bin; durations of ``last_bin`` or more share a bin."""
    d = F.col("duration")
    bin_start = F.when(d >= F.lit(float(last_bin)), F.lit(last_bin)).otherwise(
        (F.floor(d / F.lit(float(width))) * F.lit(width)).cast("int"))
    return (dedupe_trips(trips.where(positive_number(d)))
            .groupBy(bin_start.cast("int").alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("trips")))


QUARTER_START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
QUARTER_END = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def station_utilisation(stations: DataFrame, trips: DataFrame,
                        start: dt.datetime = QUARTER_START,
                        end: dt.datetime = QUARTER_END) -> DataFrame:
    """Departures per dock per day over [start, end) for every station with capacity > 0."""
    days = (end - start).total_seconds() / 86400.0
    t0, t1 = (F.timestamp_seconds(F.lit(int(t.timestamp()))) for t in (start, end))
    began = F.col("start_time")
    in_period = (dedupe_trips(trips.where(F.col("start_station").isNotNull() & (began >= t0) & (began < t1))))
    departures = in_period.groupBy(F.col("start_station").alias("station_id")).agg(
        F.count(F.lit(1)).alias("departures"))
    return (stations.where(F.col("capacity") > 0).select("station_id", "capacity")
            .join(departures, "station_id", "left")
            .select("station_id", "capacity",
                    F.coalesce(F.col("departures"), F.lit(0)).cast("bigint").alias("departures"))
            .withColumn("trips_per_dock_day",
                        F.col("departures") / F.col("capacity") / F.lit(days)))


def bike_daily_usage(trips: DataFrame) -> DataFrame:
    """Trips, riding minutes and first and last start per vehicle and UTC day."""
    d = F.col("duration")
    return (dedupe_trips(trips.where(F.col("bike_id").isNotNull() & F.col("start_time").isNotNull()))
            .groupBy("bike_id", utc_day(F.col("start_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(F.sum(F.when(positive_number(d), d)), F.lit(0.0)).alias("ride_minutes"),
                 F.min("start_time").alias("first_start"),
                 F.max("start_time").alias("last_start")))


def _consecutive_trips(trips: DataFrame) -> DataFrame:
    """Each vehicle's trips in (start_time, trip_id) order, each with the trip before it.

    Uses the bucketed series helper (per vehicle and UTC day, bridged across days), so a
    vehicle with a very long history is not one window partition.
    """
    t = (dedupe_trips(trips.where(F.col("bike_id").isNotNull() & F.col("start_time").isNotNull()))
         .select("bike_id", "trip_id", "start_time", "end_time", "start_station", "end_station"))
    seq = with_previous(t, "bike_id", ["start_time", "trip_id"], ["trip_id", "end_time", "end_station"],
                        time_bucket(F.col("start_time")))
    return seq.where(F.col("has_prev"))


def bike_idle_gaps(trips: DataFrame) -> DataFrame:
    """Minutes each vehicle stood between the end of a trip and the start of its next."""
    return _consecutive_trips(trips).select(
        "bike_id", F.col("prev_trip_id").alias("trip_id"), F.col("trip_id").alias("next_trip_id"),
        minutes_between(F.col("start_time"), F.col("prev_end_time")).alias("idle_minutes"))


def bike_rebalancing_moves(trips: DataFrame) -> DataFrame:
    """Vehicle moves between trips: the next trip starts where the last one did not end."""
    pairs = _consecutive_trips(trips)
    return (pairs.where(F.col("prev_end_station").isNotNull() & F.col("start_station").isNotNull()
                        & (F.col("prev_end_station") != F.col("start_station")))
            .select("bike_id",
                    F.col("prev_trip_id").alias("after_trip"),
                    F.col("trip_id").alias("before_trip"),
                    F.col("prev_end_station").alias("from_station"),
                    F.col("start_station").alias("to_station"),
                    F.col("prev_end_time").alias("left_at"),
                    F.col("start_time").alias("picked_at")))


def trip_air_distance(trips: DataFrame) -> DataFrame:
    """Straight-line WGS84 length of every distinct trip and its implied speed.

    ``speed_kmh`` is NULL unless the distance is known and the duration is a number above 0.
    """
    d = F.col("duration")
    g = (dedupe_trips(trips)
         .select("trip_id", "duration",
                 geodesic(F.col("start_lon"), F.col("start_lat"),
                          F.col("end_lon"), F.col("end_lat")).alias("g")))
    dist = F.col("g.distance_m")
    return g.select(
        "trip_id", dist.alias("distance_m"), F.col("g.converged").alias("converged"),
        F.when(dist.isNotNull() & positive_number(d), (dist / F.lit(1000.0)) / (d / F.lit(60.0)))
        .alias("speed_kmh"))


def implausible_trips(trips: DataFrame, max_minutes: float = 1440.0,
                      max_kmh: float = 40.0) -> DataFrame:
    """Trips whose duration, timing or implied speed cannot be right, with the first reason.

    Rules in order: bad_duration (missing, NaN or not above 0), too_long (above
    ``max_minutes``), time_mismatch (end - start differs from duration by more than a
    minute), too_fast (air-line speed above ``max_kmh``).
    """
    d = F.col("duration")
    base = (dedupe_trips(trips)
            .select("trip_id", "duration", "start_time", "end_time",
                    geodesic(F.col("start_lon"), F.col("start_lat"),
                             F.col("end_lon"), F.col("end_lat"))["distance_m"].alias("dist")))
    elapsed = minutes_between(F.col("end_time"), F.col("start_time"))
    reason = (F.when(~positive_number(d), F.lit("bad_duration"))
              .when(d > F.lit(max_minutes), F.lit("too_long"))
              .when(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
                    & (F.abs(elapsed - d) > F.lit(1.0)), F.lit("time_mismatch"))
              .when(F.col("dist").isNotNull()
                    & ((F.col("dist") / F.lit(1000.0)) / (d / F.lit(60.0)) > F.lit(max_kmh)),
                    F.lit("too_fast")))
    return base.select("trip_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def duration_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of positive durations per vehicle type, exact counts.

    ``percentile_approx`` keeps a mergeable sketch per group (partial aggregation), with
    rank error about 1/``accuracy``; returned values are durations that occur.
    """
    d = F.col("duration")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return (dedupe_trips(trips.where(F.col("bike_type").isNotNull() & positive_number(d)))
            .groupBy("bike_type")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("bike_type", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def distinct_bikes_daily_approx(trips: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct vehicles leaving each station per UTC day (HyperLogLog++).

    Repeated trip rows carry the same bike, so no de-duplication pass is needed.
    """
    return (trips.where(F.col("start_station").isNotNull() & F.col("start_time").isNotNull()
                        & F.col("bike_id").isNotNull())
            .groupBy("start_station", utc_day(F.col("start_time")).alias("day"))
            .agg(F.greatest(F.approx_count_distinct("bike_id", rsd), F.lit(1)).cast("bigint")
                 .alias("bikes")))


def route_heavy_hitters_approx(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Station pairs carrying at least ``share`` of all trips with both stations known.

    Pair counts are computed exactly with a partially aggregated group-by (pairs are far
    fewer than trips); the total is a single scalar aggregate.
    """
    t = (dedupe_trips(trips.where(F.col("start_station").isNotNull() & F.col("end_station").isNotNull())))
    counts = t.groupBy("start_station", "end_station").agg(F.count(F.lit(1)).alias("trips"))
    total = counts.agg(F.sum("trips")).first()[0] or 0
    return counts.where(F.col("trips") >= F.lit(share * total))
