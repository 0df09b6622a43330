WITH t AS (SELECT DISTINCT trip_id, start_station, start_time, end_station, end_time FROM trips),
c AS (SELECT start_station AS station_id, start_time AS moment, -1 AS n FROM t UNION ALL SELECT end_station, end_time, 1 FROM t),
l AS (SELECT station_id, CAST(moment AS DATE) AS day,
             sum(sum(n)) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment) AS level
      FROM c WHERE station_id IS NOT NULL AND moment IS NOT NULL GROUP BY station_id, moment),
b AS (SELECT station_id, day, least(min(level), 0) AS low, greatest(max(level), 0) AS high FROM l GROUP BY ALL)
SELECT station_id, day, CAST(-low AS BIGINT) AS vehicles_needed, CAST(high - low AS BIGINT) AS docks_needed, capacity,
       CASE WHEN capacity IS NOT NULL THEN CAST(greatest(high - low - capacity, 0) AS BIGINT) END AS docks_short
FROM b LEFT JOIN stations USING (station_id)
