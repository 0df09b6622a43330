"""Nearest-station searches against an all-pairs brute force, plus hand-made edge cases."""

import datetime as dt
import glob

import numpy as np
import pandas as pd
import pytest

from dockflow.functions.geodesy import vincenty_arrays
from dockflow.operators import nearest as nr
from dockflow.sources import tables as tb

FEED_SCHEMA = ("event_id long, station_id long, reported_at timestamp, received_at timestamp, "
               "devices_available int, docks_available int, docks_disabled int, "
               "is_renting boolean, is_returning boolean")
STATION_SCHEMA = ("station_id long, name string, region string, status string, lon double, "
                  "lat double, capacity int, go_live_date date")
REQUEST_SCHEMA = ("request_id long, requested_at timestamp, kind string, lon double, lat double, "
                  "k int, dest_lon double, dest_lat double")
T0 = dt.datetime(2026, 1, 1, 8, 0, 0)


def _valid(lon, lat):
    return np.isfinite(lon) & np.isfinite(lat) & (np.abs(lat) <= 90)


def _eligible(stations: pd.DataFrame, feed: pd.DataFrame, count: str) -> pd.DataFrame:
    cur = (feed.dropna(subset=["station_id", "reported_at"])
           .sort_values(["reported_at", "event_id"]).groupby("station_id").tail(1))
    s = stations[(stations.status == "Active")
                 & _valid(stations.lon.astype(float), stations.lat.astype(float))]
    s = s.merge(cur[["station_id", count]], on="station_id")
    return s[s[count] > 0]


def _brute(queries: pd.DataFrame, targets: pd.DataFrame, k: int):
    out = []
    for r in queries.itertuples():
        d, _, _ = vincenty_arrays(np.full(len(targets), r.lon), np.full(len(targets), r.lat),
                                  targets.lon.values, targets.lat.values)
        order = pd.DataFrame({"sid": targets.station_id.values, "d": d}).sort_values(["d", "sid"]).head(k)
        out += [(int(r.request_id), i + 1, int(s), round(float(x), 4))
                for i, (s, x) in enumerate(zip(order.sid, order.d))]
    return sorted(out)


def _rows(df):
    return sorted((int(a), int(b), int(c), round(float(d), 4))
                  for a, b, c, d in df.select("request_id", "rank", "station_id", "distance_m").collect())


@pytest.mark.parametrize("count,fn", [("devices_available", nr.nearest_with_devices),
                                      ("docks_available", nr.nearest_with_docks)])
def test_nearest_matches_all_pairs(spark, sf001, count, fn):
    st, fd, rq = tb.stations(spark, sf001), tb.station_status(spark, sf001), tb.requests(spark, sf001)
    reqs = rq.toPandas().drop_duplicates("request_id")
    reqs = reqs[_valid(reqs.lon.astype(float), reqs.lat.astype(float))]
    expected = _brute(reqs, _eligible(st.toPandas(), fd.toPandas(), count), 3)
    assert _rows(fn(rq, st, fd, 3)) == expected


def _small(spark):
    # Made-up network: two stations share a point, one is empty, one inactive, one unreported.
    stations = spark.createDataFrame([
        (1, "a", "R", "Active", -118.25, 34.05, 10, None),
        (2, "b", "R", "Active", -118.25, 34.05, 10, None),
        (3, "c", "R", "Active", -118.26, 34.05, 10, None),
        (4, "d", "R", "Inactive", -118.2501, 34.0501, 10, None),
        (5, "e", "R", "Active", -118.2502, 34.0502, 10, None),
        (6, "f", "R", "Active", None, None, 10, None),
        (7, "g", "R", "Active", -118.30, 34.10, 10, None),
    ], STATION_SCHEMA)
    feed = spark.createDataFrame([
        (10, 1, T0, T0, 2, 8, 0, True, True),
        (11, 2, T0, T0, 3, 7, 0, True, True),
        (12, 3, T0, T0, 0, 0, 0, True, True),
        (13, 4, T0, T0, 9, 1, 0, True, True),
        (14, 6, T0, T0, 9, 1, 0, True, True),
        # station 7: had vehicles, then a newer report says none
        (15, 7, T0, T0, 3, 5, 0, True, True),
        (16, 7, T0 + dt.timedelta(minutes=5), T0, 0, 8, 0, True, True),
    ], FEED_SCHEMA)
    requests = spark.createDataFrame([
        (100, T0, "devices", -118.2501, 34.0501, 3, None, None),
        (100, T0, "devices", -118.2501, 34.0501, 3, None, None),
        (101, T0, "devices", None, 34.0, 3, None, None),
        (102, T0, "route", -118.2501, 34.0501, None, -118.26, 34.05),
        (103, T0, "route", -118.2501, 34.0501, None, None, None),
    ], REQUEST_SCHEMA)
    return stations, feed, requests


def test_edge_cases(spark):
    stations, feed, requests = _small(spark)
    got = nr.nearest_with_devices(requests, stations, feed, 5).orderBy("request_id", "rank").collect()
    # 3 is empty, 4 inactive, 5 unreported, 6 unlocated, 7 emptied later: only 1 and 2 remain;
    # they share a point, so the lower id ranks first.
    assert [(r.request_id, r.rank, r.station_id) for r in got] == [(100, 1, 1), (100, 2, 2),
                                                                   (102, 1, 1), (102, 2, 2),
                                                                   (103, 1, 1), (103, 2, 2)]
    assert got[0].distance_m == pytest.approx(got[1].distance_m)


def test_k_prefix_law(spark, sf001):
    st, fd, rq = tb.stations(spark, sf001), tb.station_status(spark, sf001), tb.requests(spark, sf001)
    k2 = _rows(nr.nearest_with_docks(rq, st, fd, 2))
    k3 = [r for r in _rows(nr.nearest_with_docks(rq, st, fd, 3)) if r[1] <= 2]
    assert k2 == k3


def test_k_must_be_positive(spark):
    stations, feed, requests = _small(spark)
    with pytest.raises(ValueError):
        nr.nearest_with_devices(requests, stations, feed, 0)


def test_routes_keep_every_route_request(spark):
    stations, feed, requests = _small(spark)
    rows = {r.request_id: r for r in nr.plan_routes(requests, stations, feed).collect()}
    assert set(rows) == {102, 103}
    ok = rows[102]
    assert ok.pickup_id == 1 and ok.dropoff_id == 1 and ok.ride_m == 0.0
    assert ok.total_m == pytest.approx(ok.walk_to_m + ok.walk_from_m)
    assert [(w.lon, w.lat) for w in ok.waypoints][0] == (-118.2501, 34.0501)
    missing = rows[103]
    assert missing.dropoff_id is None and missing.total_m is None and missing.waypoints is None


def test_answer_requests_ranks_route_legs(spark):
    stations, feed, requests = _small(spark)
    got = nr.answer_requests(requests, stations, feed).orderBy("request_id", "rank").collect()
    assert [(r.request_id, r.kind, r.rank, r.station_id) for r in got] == [
        (100, "devices", 1, 1), (100, "devices", 2, 2), (102, "route", 1, 1), (102, "route", 2, 1)]


def test_request_validation_reasons(spark):
    stations, feed, requests = _small(spark)
    got = {r.request_id: (r.valid, r.reason, r.copies) for r in nr.request_validation(requests).collect()}
    assert got == {100: (True, None, 2), 101: (False, "bad_origin", 1), 102: (True, None, 1),
                   103: (False, "bad_destination", 1)}


def test_neighbours_include_co_located_station(spark):
    stations, _, _ = _small(spark)
    got = nr.station_neighbours(stations, 2).where("station_id = 1").orderBy("rank").collect()
    assert [r.neighbour_id for r in got] == [2, 5] and got[0].distance_m == 0.0


def test_radius_join_matches_all_pairs(spark, sf001):
    st, rq = tb.stations(spark, sf001), tb.requests(spark, sf001)
    s = st.toPandas()
    s = s[(s.status == "Active") & _valid(s.lon.astype(float), s.lat.astype(float))]
    reqs = rq.toPandas().drop_duplicates("request_id")
    reqs = reqs[_valid(reqs.lon.astype(float), reqs.lat.astype(float))]
    expected = [(a, c) for a, b, c, d in _brute(reqs, s, len(s)) if d <= 500]
    got = sorted((r.request_id, r.station_id) for r in nr.stations_within_radius(rq, st, 500).collect())
    assert got == sorted(expected)


def test_routes_without_any_eligible_station_have_null_legs(spark, sf001):
    routes = nr.plan_routes(tb.requests(spark, sf001), tb.stations(spark, sf001).where("false"),
                            tb.station_status(spark, sf001))
    assert routes.count() > 0
    assert routes.where("pickup_id is not null or total_m is not null or waypoints is not null").count() == 0
