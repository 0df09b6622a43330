"""Landing jobs: validation rules, quarantines and idempotent re-runs on made-up CSV files."""

import os

from dockflow.jobs import ingest

STATIONS = (' station_id ,name,region,status,lon,lat,capacity,go_live_date\n'
            '1, Plaza ,Downtown ,Active,-118.2,34.0,10,2020-01-02\n'
            'x7,Bad id,R,Active,-118.2,34.0,10,\n'
            '3,Half,R,Active,-118.2,NA,10,\n'
            '4,North,R,Active,-118.2,91.5,10,\n'
            '5,East,R,Active,181.0,34.0,10,\n'
            '6,Neg,R,Active,-118.2,34.0,-1,\n'
            '7,Twice,R,Active,-118.2,34.0,5,\n'
            '7,Twice again,R,Active,-118.2,34.0,5,\n'
            '8,Nowhere,R,Pending,,,,\n')

TRIPS_A = (' trip_id ,duration,start_time,end_time,start_station,start_lat,start_lon,end_station,'
           'end_lat,end_lon,bike_id,plan_duration,trip_route_category,passholder_type,bike_type\n'
           '1,10,2026-01-05T10:00:00Z,2026-01-05T10:10:00Z,3000,,,3001,,,5,1,One Way,Walk-up,smart\n'
           '1,10,2026-01-05T10:00:00Z,2026-01-05T10:10:00Z,3000,,,3001,,,5,1,One Way,Walk-up,smart\n'
           '2,-3,2026-01-06T10:00:00Z,2026-01-06T10:10:00Z,3000,,,3001,,,5,1,One Way,Walk-up,smart\n'
           '3,10,,2026-01-06T10:10:00Z,3000,,,3001,,,5,1,One Way,Walk-up,smart\n')
TRIPS_B = (' trip_id ,duration,start_time,end_time,start_station,start_lat,start_lon,end_station,'
           'end_lat,end_lon,bike_id,plan_duration,trip_route_category,passholder_type,bike_type\n'
           '4,10,2026-02-05T10:00:00Z,2026-02-05T09:00:00Z,3000,,,3001,,,5,1,One Way,Walk-up,smart\n'
           '5,NaN,2025-12-20T10:00:00Z,,3000,,,,,,5,1,,Walk-up,smart\n')


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(text.encode("iso-8859-1"))


def test_station_rules(spark, scratch):
    _write(f"{scratch}/in", "stations.csv", STATIONS)
    good = ingest.ingest_stations(spark, f"{scratch}/in/stations.csv", f"{scratch}/table",
                                  f"{scratch}/quarantine", "2026-04-01")
    rows = {r.station_id: r for r in good.collect()}
    assert set(rows) == {1, 8}
    assert rows[1].name == " Plaza " and rows[1].region == "Downtown "
    bad = {(r.name, r.reason) for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert bad == {("Bad id", "bad_station_id"), ("Half", "half_position"),
                   ("North", "lat_out_of_range"), ("East", "lon_out_of_range"),
                   ("Neg", "negative_capacity"), ("Twice", "duplicate_station_id"),
                   ("Twice again", "duplicate_station_id")}


def test_trip_rules_and_reruns(spark, scratch):
    _write(f"{scratch}/in", "q1a.csv", TRIPS_A)
    _write(f"{scratch}/in", "q1b.csv", TRIPS_B)
    first = ingest.ingest_trips(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/quarantine")
    first_rows = sorted((r.trip_id, r.start_month) for r in first.collect())
    again = ingest.ingest_trips(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/quarantine")
    got = sorted((r.trip_id, r.start_month) for r in again.collect())
    assert got == first_rows == [(1, "2026-01"), (5, "2025-12")]
    reasons = sorted((r.trip_id, r.reason) for r in spark.read.parquet(f"{scratch}/quarantine").collect())
    assert reasons == [(2, "negative_duration"), (3, "no_start_time"), (4, "ends_before_start")]
