WITH t AS (SELECT DISTINCT * FROM trips)
SELECT start_station, end_station, CAST(count(*) AS BIGINT) AS trips,
       avg(duration) FILTER (WHERE duration > 0 AND NOT isnan(duration)) AS mean_duration
FROM t WHERE start_station IS NOT NULL AND end_station IS NOT NULL
GROUP BY start_station, end_station
