"""Rider-facing searches: nearest stations with a vehicle or a free dock, and routes.

A station qualifies for vehicles when its status is exactly ``'Active'``, its position is
valid and its current report (newest by ``(reported_at, event_id)``) shows more than zero
rentable vehicles; for docks, more than zero free docks.  The current state is reduced
first and only then tested, so an old non-zero count never survives a newer zero.
Searches are exact: see :mod:`dockflow.plans.spatial`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.geodesy import geodesic, valid_point
from dockflow.operators import asof
from dockflow.operators.common import broadcast_if_small
from dockflow.operators.feed import reduce_to_latest
from dockflow.operators.stations import ACTIVE
from dockflow.plans.spatial import k_nearest, within_radius
from dockflow.session import saved

KINDS = ("devices", "docks", "route")


def current_state(feed: DataFrame) -> DataFrame:
    """Each station's current report from a raw feed, or the table itself when it is
    already one row per station (the output of ``latest_availability``)."""
    return reduce_to_latest(feed) if "event_id" in feed.columns else feed


def located_active_stations(stations: DataFrame) -> DataFrame:
    """Active stations with a valid position: station_id, lon, lat."""
    return (stations.where((F.col("status") == F.lit(ACTIVE))
                           & valid_point(F.col("lon"), F.col("lat")))
            .select("station_id", "lon", "lat"))


def stations_with(stations: DataFrame, current: DataFrame, count: str) -> DataFrame:
    """Located active stations whose current ``count`` is above zero, with that count."""
    return (located_active_stations(stations)
            .join(current.select("station_id", count), "station_id")
            .where(F.col(count) > 0)
            .select("station_id", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat"),
                    F.col(count).alias("available")))


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id.

    App retries are identical rows; should copies ever differ, the smallest copy (NULLs
    first) is kept, so the choice does not depend on how rows are partitioned.
    """
    others = [c for c in requests.columns if c != "request_id"]
    return (requests.groupBy("request_id").agg(F.min(F.struct(*others)).alias("_r"))
            .select("request_id", *[F.col(f"_r.{c}").alias(c) for c in others]))


def _nearest(queries: DataFrame, targets: DataFrame, k: int | str, **names) -> DataFrame:
    return k_nearest(queries, targets, k, target_id="station_id", t_lon="s_lon", t_lat="s_lat",
                     **names)


def _nearest_for_requests(requests: DataFrame, stations: DataFrame, feed: DataFrame,
                          k: int, count: str) -> DataFrame:
    if k < 1:
        raise ValueError(f"k must be a positive integer, got {k}")
    targets = stations_with(stations, current_state(feed), count)
    queries = (unique_requests(requests).where(valid_point(F.col("lon"), F.col("lat")))
               .select("request_id", "lon", "lat"))
    found = _nearest(queries, targets, k, query_id="request_id", q_lon="lon", q_lat="lat")
    return found.select("request_id", "rank", "station_id", "distance_m",
                        F.col("available").alias(count))


def nearest_with_devices(requests: DataFrame, stations: DataFrame, feed: DataFrame,
                         k: int = 3) -> DataFrame:
    """For every distinct request with a valid origin, the k nearest stations with a vehicle.

    ``feed`` is the raw status feed or the current availability (``latest_availability``).
    """
    return _nearest_for_requests(requests, stations, feed, k, "devices_available")


def nearest_with_docks(requests: DataFrame, stations: DataFrame, feed: DataFrame,
                       k: int = 3) -> DataFrame:
    """For every distinct request with a valid origin, the k nearest stations with a free dock."""
    return _nearest_for_requests(requests, stations, feed, k, "docks_available")


def request_checks(requests: DataFrame) -> DataFrame:
    """Every distinct request with ``kind``, ``valid``, the first failing ``reason`` and ``copies``.

    Rules in order: bad_kind, bad_origin, bad_k (devices and docks need k >= 1),
    bad_destination (routes need a valid destination).
    """
    kind, k = F.col("kind"), F.col("k")
    per_id = (requests.groupBy("request_id")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min(F.struct(*[c for c in requests.columns if c != "request_id"])).alias("r")))
    r = per_id.select("request_id", "copies", "r.*")
    reason = (F.when(~F.coalesce(F.col("kind").isin(*KINDS), F.lit(False)), F.lit("bad_kind"))
              .when(~valid_point(F.col("lon"), F.col("lat")), F.lit("bad_origin"))
              .when(kind.isin("devices", "docks") & (k.isNull() | (k < 1)), F.lit("bad_k"))
              .when((kind == "route") & ~valid_point(F.col("dest_lon"), F.col("dest_lat")),
                    F.lit("bad_destination")))
    return r.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def request_validation(requests: DataFrame) -> DataFrame:
    """``request_id, kind, valid, reason, copies`` for every distinct request."""
    return request_checks(requests).select("request_id", "kind", "valid", "reason", "copies")


def _known_filter(feed: DataFrame, requests: DataFrame, count: Column):
    """For open requests, a pair filter keeping stations whose report ``known`` at ``requested_at`` has ``count`` > 0."""
    # Both lookup tables are read by every search pass, so they are materialised once.
    reports = saved(asof.dated_reports(feed), "reports")
    last = requests.agg(F.max(asof.day_of("requested_at"))).first()[0]
    by_day = saved(asof.known_by_day(reports, int(last or 0)), "known-by-day")

    def filter_for(open_requests: DataFrame):
        # Within a day, only reports of that day are looked at; those of other days are in ``by_day``.
        days = open_requests.select(asof.day_of("requested_at").alias("day")).distinct()
        of_days = reports.join(F.broadcast(days), "day", "left_semi").select(*reports.columns)

        def keep(pairs: DataFrame) -> DataFrame:
            known = asof.attach_known(pairs, of_days, by_day, "requested_at")
            return known.withColumn("available", count).where(F.col("available") > 0).drop("known")
        return keep
    return filter_for


def nearest_devices_at_request_time(requests: DataFrame, stations: DataFrame,
                                    feed: DataFrame) -> DataFrame:
    """Each vehicle request's k nearest stations that had a vehicle by the feed known then.

    Requests: kind exactly 'devices', k >= 1, valid origin.  A station counts when it is
    active, located, and its report known at ``requested_at`` (received by then, newest
    by (reported_at, event_id)) shows vehicles.
    """
    reqs = (request_checks(requests).where(F.col("valid") & (F.col("kind") == "devices"))
            .select("request_id", "requested_at", "lon", "lat", "k"))
    targets = located_active_stations(stations).select(
        "station_id", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat"))
    found = _nearest(reqs, targets, "k", query_id="request_id", q_lon="lon", q_lat="lat",
                     filter_for=_known_filter(feed, reqs, F.col("known.devices_available")))
    return found.select("request_id", "rank", "station_id", "distance_m",
                        F.col("available").alias("devices_available"))


def answer_requests(requests: DataFrame, stations: DataFrame, feed: DataFrame,
                    at_request_time: bool = False) -> DataFrame:
    """Answer every valid request by its kind.

    devices/docks: ranks 1..k of stations with a vehicle/free dock.  route: rank 1 is the
    nearest vehicle station to the origin, rank 2 the nearest dock station to the
    destination.  Vehicle searches (devices and route origins) run as one k-nearest job,
    dock searches (docks and route destinations) as another.
    Columns: request_id, kind, rank, station_id, distance_m, available.
    """
    ok = request_checks(requests).where(F.col("valid"))
    # ``leg`` is 1 or 2 for the ends of a route, else 0; with the group it also tells the kind.
    route = F.col("kind") == "route"
    query = lambda leg, lon, lat: [
        F.struct("request_id", F.when(route, F.lit(leg)).otherwise(F.lit(0)).alias("leg")).alias("qid"), "requested_at",
        lon.alias("lon"), lat.alias("lat"), F.when(route, F.lit(1)).otherwise(F.col("k")).alias("want")]
    vehicle_q = ok.where(F.col("kind").isin("devices", "route")).select(*query(1, F.col("lon"), F.col("lat")))
    dock_q = ok.where(F.col("kind").isin("docks", "route")).select(*query(
        2, F.when(route, F.col("dest_lon")).otherwise(F.col("lon")), F.when(route, F.col("dest_lat")).otherwise(F.col("lat"))))
    queries = (vehicle_q.withColumn("grp", F.lit(1))
               .unionByName(dock_q.withColumn("grp", F.lit(2))))
    if at_request_time:
        located = located_active_stations(stations).select(
            "station_id", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat"))
        targets = located.withColumn("grp", F.lit(1)).unionByName(located.withColumn("grp", F.lit(2)))
        both = _nearest(queries, targets, "want", query_id="qid", q_lon="lon", q_lat="lat",
                        group="grp", filter_for=_known_filter(feed, ok, F.when(
                            F.col("grp") == 1, F.col("known.devices_available")).otherwise(F.col("known.docks_available"))))
    else:
        current = current_state(feed)
        targets = (stations_with(stations, current, "devices_available").withColumn("grp", F.lit(1))
                   .unionByName(stations_with(stations, current, "docks_available").withColumn("grp", F.lit(2))))
        both = _nearest(queries, targets, "want", query_id="qid", q_lon="lon", q_lat="lat", group="grp")
    leg = F.col("qid.leg")
    kind = F.when(leg > 0, F.lit("route")).when(F.col("grp") == 1, F.lit("devices")).otherwise(F.lit("docks"))
    return both.select("qid.request_id", kind.alias("kind"), F.when(leg > 0, leg).otherwise(F.col("rank")).cast("bigint").alias("rank"),
                       "station_id", "distance_m", "available")


def plan_routes(requests: DataFrame, stations: DataFrame, feed: DataFrame) -> DataFrame:
    """A walk-ride-walk itinerary for every distinct route request.

    pickup: nearest station with a vehicle to the origin; dropoff: nearest station with a
    free dock to the destination.  Legs are geodesic metres; a missing end makes the legs
    that need it, the total and the waypoints NULL.
    """
    current = current_state(feed)
    routes = unique_requests(requests).where(F.col("kind") == F.lit("route")).select(
        "request_id", "lon", "lat", "dest_lon", "dest_lat")
    origin_q = (routes.where(valid_point(F.col("lon"), F.col("lat")))
                .select("request_id", "lon", "lat", F.lit(1).alias("grp")))
    dest_q = (routes.where(valid_point(F.col("dest_lon"), F.col("dest_lat")))
              .select("request_id", F.col("dest_lon").alias("lon"), F.col("dest_lat").alias("lat"),
                      F.lit(2).alias("grp")))
    queries = origin_q.unionByName(dest_q).withColumn("qid", F.struct("request_id", "grp"))
    targets = (stations_with(stations, current, "devices_available").withColumn("grp", F.lit(1))
               .unionByName(stations_with(stations, current, "docks_available").withColumn("grp", F.lit(2))))
    ends = saved(_nearest(queries, targets, 1, query_id="qid", q_lon="lon", q_lat="lat", group="grp"), "route-ends")
    pick = ends.where(F.col("grp") == 1).select(
        "request_id", F.col("station_id").alias("pickup_id"), F.col("s_lon").alias("p_lon"),
        F.col("s_lat").alias("p_lat"), F.col("distance_m").alias("walk_to_m"))
    drop = ends.where(F.col("grp") == 2).select(
        "request_id", F.col("station_id").alias("dropoff_id"), F.col("s_lon").alias("d_lon"),
        F.col("s_lat").alias("d_lat"), F.col("distance_m").alias("walk_from_m"))
    legs = routes.join(pick, "request_id", "left").join(drop, "request_id", "left")
    ride = F.when(F.col("pickup_id").isNull() | F.col("dropoff_id").isNull(), F.lit(None)) \
        .when(F.col("pickup_id") == F.col("dropoff_id"), F.lit(0.0)) \
        .otherwise(geodesic(F.col("p_lon"), F.col("p_lat"), F.col("d_lon"), F.col("d_lat"))["distance_m"])
    waypoints = F.when(F.col("pickup_id").isNotNull() & F.col("dropoff_id").isNotNull(),
                       F.array(point("lon", "lat"), point("p_lon", "p_lat"),
                               point("d_lon", "d_lat"), point("dest_lon", "dest_lat")))
    out = legs.withColumn("ride_m", ride.cast("double"))
    return out.select(
        "request_id", "pickup_id", "dropoff_id", "walk_to_m", "ride_m", "walk_from_m",
        (F.col("walk_to_m") + F.col("ride_m") + F.col("walk_from_m")).alias("total_m"),
        waypoints.alias("waypoints"))


def point(lon: str, lat: str) -> F.Column:
    """A (lon, lat) struct from two columns."""
    return F.struct(F.col(lon).alias("lon"), F.col(lat).alias("lat"))


def stations_within_radius(requests: DataFrame, stations: DataFrame,
                           metres: float = 500.0) -> DataFrame:
    """Every active located station within ``metres`` of each distinct valid request."""
    queries = (unique_requests(requests).where(valid_point(F.col("lon"), F.col("lat")))
               .select("request_id", "lon", "lat"))
    targets = located_active_stations(stations).select(
        "station_id", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat"))
    pairs = within_radius(queries, targets, metres, q_lon="lon", q_lat="lat",
                          t_lon="s_lon", t_lat="s_lat")
    return pairs.select("request_id", "station_id", "distance_m")


def coverage_gaps(requests: DataFrame, stations: DataFrame, metres: float = 400.0) -> DataFrame:
    """Requests with no active station within ``metres``, with their nearest station."""
    reqs = (unique_requests(requests).where(valid_point(F.col("lon"), F.col("lat")))
            .select("request_id", "requested_at", "lon", "lat"))
    targets = located_active_stations(stations).select(
        "station_id", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat"))
    near = _nearest(reqs.select("request_id", "lon", "lat"), targets, 1,
                    query_id="request_id", q_lon="lon", q_lat="lat").select(
        "request_id", F.col("station_id").alias("nearest_station"), F.col("distance_m").alias("nearest_m"))
    return (reqs.join(near, "request_id", "left")
            .where(F.col("nearest_m").isNull() | (F.col("nearest_m") > F.lit(metres)))
            .select("request_id", "requested_at", "lon", "lat", "nearest_station", "nearest_m"))


def station_neighbours(stations: DataFrame, k: int = 5) -> DataFrame:
    """For every active located station, its k nearest other active located stations."""
    located = located_active_stations(stations)
    queries = located.select(F.col("station_id").alias("from_id"), "lon", "lat")
    targets = located.select("station_id", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat"))
    found = k_nearest(queries, targets, k, query_id="from_id", q_lon="lon", q_lat="lat",
                      target_id="station_id", t_lon="s_lon", t_lat="s_lat",
                      exclude_same_id=True)
    return found.select(F.col("from_id").alias("station_id"), "rank",
                        F.col("station_id").alias("neighbour_id"), "distance_m")


def nearby_station_pairs(stations: DataFrame, metres: float = 2000.0) -> DataFrame:
    """Unordered pairs of active located stations within ``metres`` of each other."""
    base = (stations.where((F.col("status") == F.lit(ACTIVE))
                           & valid_point(F.col("lon"), F.col("lat")))
            .select("station_id", "lon", "lat", "region"))
    a = base.select(F.col("station_id").alias("station_a"), F.col("lon").alias("a_lon"),
                    F.col("lat").alias("a_lat"), F.col("region").alias("a_region"))
    b = base.select(F.col("station_id").alias("station_b"), F.col("lon").alias("b_lon"),
                    F.col("lat").alias("b_lat"), F.col("region").alias("b_region"))
    pairs = within_radius(a, b, metres, q_lon="a_lon", q_lat="a_lat", t_lon="b_lon", t_lat="b_lat",
                          pair_filter=F.col("station_a") < F.col("station_b"))
    same = F.coalesce(F.col("a_region") == F.col("b_region"), F.lit(False))
    return pairs.select("station_a", "station_b", "distance_m", same.alias("same_region"))


def snap_dockless_ends(trips: DataFrame, stations: DataFrame, metres: float = 250.0) -> DataFrame:
    """Trips that ended away from a dock, assigned to the nearest active located station."""
    ends = (trips.where(F.col("end_station").isNull()).dropDuplicates(["trip_id"])
            .where(valid_point(F.col("end_lon"), F.col("end_lat")))
            .select("trip_id", "end_lon", "end_lat"))
    targets = located_active_stations(stations).select(
        "station_id", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat"))
    near = _nearest(ends, targets, 1, query_id="trip_id", q_lon="end_lon", q_lat="end_lat")
    return near.select("trip_id", "station_id", "distance_m",
                       (F.col("distance_m") <= F.lit(metres)).alias("within_250m"))


def trip_coordinate_drift(trips: DataFrame, stations: DataFrame, metres: float = 200.0) -> DataFrame:
    """Trips whose recorded start point lies more than ``metres`` from their start station."""
    located = broadcast_if_small(
        stations.where(valid_point(F.col("lon"), F.col("lat")))
        .select(F.col("station_id").alias("start_station"), F.col("lon").alias("s_lon"),
                F.col("lat").alias("s_lat")))
    t = (trips.dropDuplicates(["trip_id"])
         .where(valid_point(F.col("start_lon"), F.col("start_lat")))
         .select("trip_id", "start_station", "start_lon", "start_lat"))
    d = geodesic(F.col("start_lon"), F.col("start_lat"), F.col("s_lon"), F.col("s_lat"))["distance_m"]
    return (t.join(located, "start_station")
            .select("trip_id", "start_station", d.alias("drift_m"))
            .where(F.col("drift_m") > F.lit(metres)))
