WITH t AS (SELECT DISTINCT * FROM trips),
sides AS (
  SELECT start_station AS station_id, DATE '1970-01-01' + CAST(floor(epoch(start_time) / 86400) AS INTEGER) AS day, 1 AS dep, 0 AS arr
  FROM t WHERE start_station IS NOT NULL AND start_time IS NOT NULL
  UNION ALL
  SELECT end_station, DATE '1970-01-01' + CAST(floor(epoch(end_time) / 86400) AS INTEGER), 0, 1
  FROM t WHERE end_station IS NOT NULL AND end_time IS NOT NULL)
SELECT station_id, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM sides GROUP BY station_id, day
