WITH t AS (SELECT DISTINCT * FROM trips)
SELECT start_station, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE start_station = end_station) AS BIGINT) AS round_trips,
       count(*) FILTER (WHERE start_station = end_station) / count(*) AS share
FROM t WHERE start_station IS NOT NULL AND end_station IS NOT NULL
GROUP BY start_station
