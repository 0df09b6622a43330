"""Graph jobs and request-time searches against direct computations on small inputs."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from dockflow.functions.geodesy import vincenty_arrays
from dockflow.operators import graph
from dockflow.operators import nearest as nr
from dockflow.sources import tables as tb

TRIP_SCHEMA = ("trip_id long, duration double, start_time timestamp, end_time timestamp, "
               "start_station long, start_lat double, start_lon double, end_station long, "
               "end_lat double, end_lon double, bike_id long, plan_duration int, "
               "trip_route_category string, passholder_type string, bike_type string")


def _trip(i, a, b):
    t = dt.datetime(2026, 1, 1, 8)
    return (i, 10.0, t, t, a, None, None, b, None, None, 1, 1, None, None, None)


def test_components_on_a_made_up_graph(spark):
    trips = spark.createDataFrame([_trip(1, 1, 2), _trip(2, 2, 3), _trip(3, 3, 3), _trip(4, 7, 7),
                                   _trip(5, 9, None), _trip(6, 5, 4), _trip(6, 5, 4)], TRIP_SCHEMA)
    got = {r.station_id: (r.component, r.size) for r in graph.trip_network_components(trips).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 7: (7, 1), 9: (9, 1), 4: (4, 2), 5: (4, 2)}


def test_pagerank_matches_power_iteration(spark, sf001):
    trips = tb.trips(spark, sf001)
    got = {r.station_id: r.pagerank for r in graph.station_pagerank(trips).collect()}
    t = trips.toPandas().drop_duplicates("trip_id")
    ids = sorted(set(t.start_station.dropna().astype(int)) | set(t.end_station.dropna().astype(int)))
    idx = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b in t[["start_station", "end_station"]].dropna().astype(int).itertuples(index=False):
        if a != b:
            w[idx[a], idx[b]] += 1
    out = w.sum(1)
    p = np.full(n, 1.0 / n)
    for _ in range(3000):
        flow = (p[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0)
        p = 0.15 / n + 0.85 * (flow + p[out == 0].sum() / n)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for v, i in idx.items():
        assert got[v] == pytest.approx(p[i], rel=1e-6)


def test_request_time_search_matches_replay(spark, sf001):
    st, fd, rq = tb.stations(spark, sf001), tb.station_status(spark, sf001), tb.requests(spark, sf001)
    got = sorted((int(r.request_id), int(r.rank), int(r.station_id), round(r.distance_m, 4),
                  int(r.devices_available))
                 for r in nr.nearest_devices_at_request_time(rq, st, fd).collect())
    s, f = st.toPandas(), fd.toPandas().dropna(subset=["station_id", "reported_at"])
    r = rq.toPandas().drop_duplicates("request_id")

    def ok(lon, lat):
        return np.isfinite(lon) & np.isfinite(lat) & (np.abs(lat) <= 90)

    s = s[(s.status == "Active") & ok(s.lon.astype(float), s.lat.astype(float))]
    r = r[(r.kind == "devices") & r.k.notna() & (r.k >= 1) & ok(r.lon.astype(float), r.lat.astype(float))]
    expected = []
    for q in r.itertuples():
        known = (f[f.received_at <= q.requested_at].sort_values(["reported_at", "event_id"])
                 .groupby("station_id").tail(1))
        e = s.merge(known[["station_id", "devices_available"]], on="station_id")
        e = e[e.devices_available > 0]
        d, _, _ = vincenty_arrays(np.full(len(e), q.lon), np.full(len(e), q.lat), e.lon.values, e.lat.values)
        o = pd.DataFrame({"sid": e.station_id.values, "d": d, "v": e.devices_available.values})
        o = o.sort_values(["d", "sid"]).head(int(q.k))
        expected += [(q.request_id, i + 1, int(a), round(b, 4), int(c))
                     for i, (a, b, c) in enumerate(zip(o.sid, o.d, o.v))]
    assert got == sorted(expected)
