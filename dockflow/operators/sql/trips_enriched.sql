WITH t AS (SELECT DISTINCT * FROM trips)
SELECT t.trip_id, t.start_station, s.name AS start_name, s.region AS start_region,
       t.end_station, e.name AS end_name, e.region AS end_region
FROM t LEFT JOIN stations s ON s.station_id = t.start_station
       LEFT JOIN stations e ON e.station_id = t.end_station
