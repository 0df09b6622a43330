"""Batch queries over a folder of Parquet tables.

Each function reads the tables it needs from ``root`` and returns the result DataFrame
of the operator of the same name; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import (balances, distances, feed, graph, history, models, nearest as nr, outcomes, planning, stations as st,
                                trips as tr)
from dockflow.jobs import ingest
from dockflow.session import new_run_dir
from dockflow.sources import tables as tb


def active_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose status is exactly Active, all columns."""
    return st.active_stations(tb.stations(spark, root))


def inactive_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose status is exactly Inactive, all columns."""
    return st.inactive_stations(tb.stations(spark, root))


def active_station_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of active stations (one row; 0 when none)."""
    return st.active_station_count(tb.stations(spark, root))


def active_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Active stations per region, the notebook's regional profile."""
    return st.active_by_region(tb.stations(spark, root))


def inactive_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Inactive stations per region."""
    return st.inactive_by_region(tb.stations(spark, root))


def distinct_regions(spark: SparkSession, root: str) -> DataFrame:
    """Every region named in the station list."""
    return st.distinct_regions(tb.stations(spark, root))


def mean_trip_duration(spark: SparkSession, root: str) -> DataFrame:
    """Mean trip duration over the whole log, skipping missing values."""
    return tr.mean_trip_duration(tb.trips(spark, root))


def dedupe_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trip log with each trip once."""
    return tr.dedupe_trips(tb.trips(spark, root))


def station_flows_daily(spark: SparkSession, root: str) -> DataFrame:
    """Departures, arrivals and net flow per station and UTC day, for rebalancing."""
    return tr.station_flows_daily(tb.trips(spark, root))


def od_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean duration per origin-destination station pair."""
    return tr.od_matrix(tb.trips(spark, root))


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest one-way station pairs."""
    return tr.top_routes(tb.trips(spark, root))


def inter_region_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips between service regions."""
    return tr.inter_region_flows(tb.trips(spark, root), tb.stations(spark, root))


def duration_by_passholder(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean duration per pass type and vehicle type."""
    return tr.duration_by_passholder(tb.trips(spark, root))


def hourly_demand_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Departures by region and hour of day with subtotals."""
    return tr.hourly_demand_rollup(tb.trips(spark, root), tb.stations(spark, root))


def station_rank_in_region(spark: SparkSession, root: str) -> DataFrame:
    """Stations ranked by departures within their region."""
    return tr.station_rank_in_region(tb.stations(spark, root), tb.trips(spark, root))


def peak_hour_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Each station's busiest departure hour and its share."""
    return tr.peak_hour_by_station(tb.trips(spark, root))


def round_trip_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each station's trips that come back to it."""
    return tr.round_trip_share(tb.trips(spark, root))


def implausible_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose duration, timing or speed cannot be right, with the reason."""
    return tr.implausible_trips(tb.trips(spark, root))


def trips_cube(spark: SparkSession, root: str) -> DataFrame:
    """Trip counts and mean duration over all pass/vehicle/route subtotals."""
    return tr.trips_cube(tb.trips(spark, root))


def duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Trip durations in five-minute bins."""
    return tr.duration_histogram(tb.trips(spark, root))


def trips_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Trips with their start and end station names and regions."""
    return tr.trips_enriched(tb.trips(spark, root), tb.stations(spark, root))


def station_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Departures per dock per day over the quarter."""
    return tr.station_utilisation(tb.stations(spark, root), tb.trips(spark, root))


def bike_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Trips and riding minutes per vehicle per day."""
    return tr.bike_daily_usage(tb.trips(spark, root))


def bike_idle_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Minutes each vehicle stood between consecutive trips."""
    return tr.bike_idle_gaps(tb.trips(spark, root))


def bike_rebalancing_moves(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles moved by staff between trips."""
    return tr.bike_rebalancing_moves(tb.trips(spark, root))


def trip_air_distance(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line WGS84 length and implied speed of every trip, written as a table."""
    return ingest.trip_distance_job(spark, tb.trips(spark, root), new_run_dir(spark, "trip-distance"))


def duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p90/p99 trip duration per vehicle type."""
    return tr.duration_quantiles(tb.trips(spark, root))


def distinct_bikes_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct vehicles leaving each station per day."""
    return tr.distinct_bikes_daily_approx(tb.trips(spark, root))


def route_heavy_hitters_approx(spark: SparkSession, root: str) -> DataFrame:
    """Station pairs carrying at least one percent of trips."""
    return tr.route_heavy_hitters_approx(tb.trips(spark, root))


def latest_availability(spark: SparkSession, root: str) -> DataFrame:
    """Each station's newest report, robust to re-deliveries and late arrivals."""
    return feed.latest_availability(tb.station_status(spark, root))


def dedupe_status_reports(spark: SparkSession, root: str) -> DataFrame:
    """The feed with each event once, at its first receipt."""
    return feed.dedupe_status_reports(tb.station_status(spark, root))


def status_quality_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Feed health per station: re-deliveries, late, untimed and bad reports."""
    return feed.status_quality_by_station(tb.station_status(spark, root))


def quarantine_bad_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row marked valid or with the first rule it fails; writes the clean feed
    and the quarantine to a fresh folder below the session's shared work folder."""
    out = new_run_dir(spark, "quarantine")
    return ingest.quarantine_job(spark, tb.station_status(spark, root), tb.stations(spark, root),
                                 f"{out}/clean", f"{out}/quarantine")


def unknown_feed_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations reporting in the feed but missing from the list."""
    return feed.unknown_feed_stations(tb.station_status(spark, root), tb.stations(spark, root))


def unreported_stations(spark: SparkSession, root: str) -> DataFrame:
    """Active stations that never reported."""
    return feed.unreported_stations(tb.stations(spark, root), tb.station_status(spark, root))


def silent_stations(spark: SparkSession, root: str) -> DataFrame:
    """Active stations whose newest report is stale."""
    return feed.silent_stations(tb.stations(spark, root), tb.station_status(spark, root))


def feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods over six hours without a report from a station."""
    return feed.feed_gaps(tb.station_status(spark, root))


def capacity_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose current counts do not add up to their capacity."""
    return feed.capacity_mismatch(tb.stations(spark, root), tb.station_status(spark, root))


def availability_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle availability statistics per station and hour."""
    return feed.availability_hourly(tb.station_status(spark, root))


def empty_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a station had no vehicle to rent."""
    return feed.empty_episodes(tb.station_status(spark, root))


def empty_minutes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Minutes per station and day without a vehicle to rent."""
    return feed.empty_minutes_daily(tb.station_status(spark, root))


def full_minutes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Minutes per station and day without a free dock."""
    return feed.full_minutes_daily(tb.station_status(spark, root))


def availability_changes(spark: SparkSession, root: str) -> DataFrame:
    """The feed compacted to reports where a count changed."""
    return feed.availability_changes(tb.station_status(spark, root))


def availability_asof_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Every station's state at each hour of the quarter."""
    return feed.availability_asof_hourly(tb.station_status(spark, root))


def regional_availability_now(spark: SparkSession, root: str) -> DataFrame:
    """Current vehicles and free docks per region."""
    return feed.regional_availability_now(tb.stations(spark, root), tb.station_status(spark, root))


def geodesic_distances(spark: SparkSession, root: str) -> DataFrame:
    """WGS84 distance from each request's origin to its destination."""
    req = tb.requests(spark, root).select("request_id", "lon", "lat", "dest_lon", "dest_lat")
    return distances.geodesic_distances(req, "lon", "lat", "dest_lon", "dest_lat")


def nearest_with_devices(spark: SparkSession, root: str) -> DataFrame:
    """The 3 nearest stations with a vehicle for every request."""
    return nr.nearest_with_devices(tb.requests(spark, root), tb.stations(spark, root),
                                   tb.station_status(spark, root), k=3)


def nearest_with_docks(spark: SparkSession, root: str) -> DataFrame:
    """The 3 nearest stations with a free dock for every request."""
    return nr.nearest_with_docks(tb.requests(spark, root), tb.stations(spark, root),
                                 tb.station_status(spark, root), k=3)


def plan_routes(spark: SparkSession, root: str) -> DataFrame:
    """Walk-ride-walk itineraries for route requests."""
    return nr.plan_routes(tb.requests(spark, root), tb.stations(spark, root),
                          tb.station_status(spark, root))


def answer_requests(spark: SparkSession, root: str) -> DataFrame:
    """The app's answers to every request by its kind; writes answers and rejected requests."""
    out = new_run_dir(spark, "answers")
    return ingest.answer_requests_job(spark, tb.requests(spark, root), tb.stations(spark, root),
                                      tb.station_status(spark, root), f"{out}/answers", f"{out}/rejected")


def request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every request marked answerable or rejected, with the reason; writes the rejected ones."""
    return ingest.request_validation_job(spark, tb.requests(spark, root), new_run_dir(spark, "rejected"))


def stations_within_radius(spark: SparkSession, root: str) -> DataFrame:
    """Active stations within 500 m of each request."""
    return nr.stations_within_radius(tb.requests(spark, root), tb.stations(spark, root))


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Requests with no active station within 400 m, with the nearest one."""
    return nr.coverage_gaps(tb.requests(spark, root), tb.stations(spark, root))


def station_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Each active station's five nearest active stations."""
    return nr.station_neighbours(tb.stations(spark, root))


def nearby_station_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Active station pairs within two kilometres."""
    return nr.nearby_station_pairs(tb.stations(spark, root))


def snap_dockless_ends(spark: SparkSession, root: str) -> DataFrame:
    """Dockless trip ends assigned to the nearest active station."""
    return nr.snap_dockless_ends(tb.trips(spark, root), tb.stations(spark, root))


def trip_coordinate_drift(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose start point lies far from their start station."""
    return nr.trip_coordinate_drift(tb.trips(spark, root), tb.stations(spark, root))


def nearest_devices_at_request_time(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle requests answered by the feed as known at request time."""
    return nr.nearest_devices_at_request_time(tb.requests(spark, root), tb.stations(spark, root),
                                              tb.station_status(spark, root))


def trip_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Stations grouped into networks connected by trips."""
    return graph.trip_network_components(tb.trips(spark, root))


def station_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Stations ranked by importance as trip destinations."""
    return graph.station_pagerank(tb.trips(spark, root))


def demand_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Underserved clusters of rider requests, where stations are missing."""
    return planning.demand_hotspots(tb.requests(spark, root), tb.stations(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-day hourly departures per station."""
    return planning.demand_forecast(tb.trips(spark, root), tb.stations(spark, root))


def rebalancing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Truck moves from overflowing to emptying stations for the next day."""
    return planning.rebalancing_plan(tb.stations(spark, root), tb.station_status(spark, root),
                                     tb.trips(spark, root))


def empty_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance each station runs dry within 30 minutes, from a learned model."""
    return models.empty_risk_model(tb.station_status(spark, root), tb.stations(spark, root))


def trip_duration_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted trip durations from a learned model, with held-out error."""
    return models.trip_duration_model(tb.trips(spark, root))


def station_history(spark: SparkSession, root: str) -> DataFrame:
    """From when to when each station had which name, region, status, position and capacity."""
    return history.station_history(tb.read_table(spark, root, "station_snapshots"))


def station_report_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Active and inactive stations per region in every dated station list."""
    return history.station_report_by_snapshot(tb.read_table(spark, root, "station_snapshots"))


def lost_returns_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Returns turned away at full stations, and how many were lost to others."""
    return history.lost_returns_by_station(tb.read_table(spark, root, "refused_returns"), tb.trips(spark, root),
                                           tb.stations(spark, root))


def network_kpis_daily(spark: SparkSession, root: str) -> DataFrame:
    """The network's key figures per day: trips, riding time, vehicles, requests and stock."""
    return history.network_kpis_daily(tb.trips(spark, root), tb.requests(spark, root), tb.stations(spark, root),
                                      tb.station_status(spark, root))


def rides_under_way_daily(spark: SparkSession, root: str) -> DataFrame:
    """The most rides under way at once on each day, and when."""
    return balances.rides_under_way_daily(tb.trips(spark, root))


def station_stock_needs_daily(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles and docks that each station needs so that no rider of a day meets it empty or full."""
    return balances.station_stock_needs_daily(tb.trips(spark, root), tb.stations(spark, root))


def inventory_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles that came to or left a station without a trip, between successive reports."""
    return balances.inventory_reconciliation(tb.station_status(spark, root), tb.trips(spark, root))


def rider_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    """How many riders of each week's newcomers ride again in later weeks."""
    return balances.rider_retention_weekly(tb.trips(spark, root), tb.read_table(spark, root, "trip_riders"))


def answers_as_known(spark: SparkSession, root: str) -> DataFrame:
    """The app's answers to all requests, from the reports received by the time of each."""
    return nr.answer_requests(tb.requests(spark, root), tb.stations(spark, root), tb.station_status(spark, root),
                              at_request_time=True)


def stale_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Suggested stations that had already run out, as a late report shows."""
    return outcomes.stale_suggestions(answers_as_known(spark, root), tb.requests(spark, root), tb.station_status(spark, root))


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Whether riders reached a station that the app had suggested to them."""
    return outcomes.request_outcomes(
        answers_as_known(spark, root), tb.requests(spark, root), tb.trips(spark, root),
        tb.read_table(spark, root, "request_riders"), tb.read_table(spark, root, "trip_riders"))
