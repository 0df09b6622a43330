WITH feed AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, station_id NULLS FIRST, reported_at NULLS FIRST,
        devices_available NULLS FIRST, docks_available NULLS FIRST, docks_disabled NULLS FIRST, is_renting NULLS FIRST,
        is_returning NULLS FIRST) AS rn FROM station_status) WHERE rn = 1),
r AS (SELECT station_id, event_id, reported_at, devices_available AS n,
             lag(reported_at) OVER w AS since, lag(devices_available) OVER w AS before
      FROM feed WHERE station_id IS NOT NULL AND reported_at IS NOT NULL AND devices_available >= 0
      WINDOW w AS (PARTITION BY station_id ORDER BY reported_at, event_id)),
t AS (SELECT DISTINCT trip_id, start_station, start_time, end_station, end_time FROM trips),
d AS (SELECT event_id, count(*) AS n FROM r JOIN t ON start_station = station_id AND start_time > since AND start_time <= reported_at GROUP BY 1),
a AS (SELECT event_id, count(*) AS n FROM r JOIN t ON end_station = station_id AND end_time > since AND end_time <= reported_at GROUP BY 1)
SELECT station_id, event_id, since, reported_at, CAST(r.n - before AS BIGINT) AS change, coalesce(d.n, 0) AS departures,
       coalesce(a.n, 0) AS arrivals, CAST(r.n - before - coalesce(a.n, 0) + coalesce(d.n, 0) AS BIGINT) AS unexplained
FROM r LEFT JOIN d USING (event_id) LEFT JOIN a USING (event_id) WHERE since IS NOT NULL
