"""Physical plans: the distance is a projection, searches keep a partial top-k before shuffling."""

import contextlib
import io

from dockflow.operators import nearest as nr
from dockflow.operators.distances import geodesic_distances
from dockflow.operators import trips as tr
from dockflow.operators.feed import latest_availability
from dockflow.sources import tables as tb


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_distance_is_a_shuffle_free_projection(spark, sf001):
    req = tb.requests(spark, sf001)
    plan = _plan(geodesic_distances(req, "lon", "lat", "dest_lon", "dest_lat"))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython (") == 1


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(latest_availability(tb.station_status(spark, sf001)))
    assert "ReadSchema: struct<event_id:bigint,station_id:bigint,reported_at:timestamp,devices_available:int,docks_available:int>" in plan


def test_search_accepts_current_availability(spark, sf001):
    st, fd, rq = tb.stations(spark, sf001), tb.station_status(spark, sf001), tb.requests(spark, sf001)
    a = nr.nearest_with_devices(rq, st, fd, 2).collect()
    b = nr.nearest_with_devices(rq, st, latest_availability(fd), 2).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_daily_flows_read_the_trip_log_once(spark, sf001):
    assert _plan(tr.station_flows_daily(tb.trips(spark, sf001))).count("Scan parquet") == 2  # the tree and its details


def test_trip_filters_reach_the_scan(spark, sf001):
    stations, trips = tb.stations(spark, sf001), tb.trips(spark, sf001)
    assert "IsNotNull(start_station), IsNotNull(end_station)" in _plan(tr.od_matrix(trips))
    assert "GreaterThanOrEqual(start_time," in _plan(tr.station_utilisation(stations, trips))


def test_searches_at_request_time_move_only_reports_of_the_days_asked_about(spark, monkeypatch):
    station = spark.sql("select 1L station_id, 'Active' status, 10D lon, 50D lat")
    feed = spark.range(5).selectExpr("id event_id", "1L station_id", "timestamp_seconds(id * 86400) reported_at",
                                     "timestamp_seconds(id * 86400) received_at", "int(id) devices_available", "1 docks_available")
    asked = spark.sql("select 1L request_id, timestamp_seconds(3 * 86400 + 60) requested_at, 'devices' kind, 10D lon, 50D lat,"
                      " 1 k, 0D dest_lon, 0D dest_lat")
    moved = []
    monkeypatch.setattr(nr.asof, "attach_known", lambda pairs, reports, *more, do=nr.asof.attach_known: do(
        pairs, moved.append(reports) or reports, *more))
    assert [r.available for r in nr.answer_requests(asked, station, feed, at_request_time=True).collect()] == [3]
    assert [[r.day for r in reports.collect()] for reports in moved] == [[3]]
