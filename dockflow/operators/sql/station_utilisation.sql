WITH t AS (SELECT DISTINCT * FROM trips),
d AS (SELECT start_station AS station_id, count(*) AS departures FROM t
      WHERE start_station IS NOT NULL
        AND start_time >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND start_time < TIMESTAMPTZ '2026-04-01 00:00:00+00'
      GROUP BY 1)
SELECT s.station_id, s.capacity, CAST(coalesce(d.departures, 0) AS BIGINT) AS departures,
       coalesce(d.departures, 0) / s.capacity / 90.0 AS trips_per_dock_day
FROM stations s LEFT JOIN d USING (station_id) WHERE s.capacity > 0
