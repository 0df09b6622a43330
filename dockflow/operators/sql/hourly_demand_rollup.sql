WITH t AS (SELECT DISTINCT * FROM trips),
j AS (SELECT s.region, CAST(CAST(floor(epoch(t.start_time) / 3600) AS BIGINT) % 24 AS INTEGER) AS hour_of_day
      FROM t JOIN stations s ON s.station_id = t.start_station
      WHERE s.region IS NOT NULL AND t.start_time IS NOT NULL)
SELECT region, hour_of_day, CAST(count(*) AS BIGINT) AS trips
FROM j GROUP BY ROLLUP (region, hour_of_day)
