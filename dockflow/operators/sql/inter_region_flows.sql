WITH t AS (SELECT DISTINCT * FROM trips)
SELECT s.region AS start_region, e.region AS end_region, CAST(count(*) AS BIGINT) AS trips
FROM t JOIN stations s ON s.station_id = t.start_station
       JOIN stations e ON e.station_id = t.end_station
WHERE s.region IS NOT NULL AND e.region IS NOT NULL
GROUP BY s.region, e.region
