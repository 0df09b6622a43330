WITH t AS (SELECT DISTINCT * FROM trips),
h AS (SELECT start_station, CAST(CAST(floor(epoch(start_time) / 3600) AS BIGINT) % 24 AS INTEGER) AS hr, count(*) AS n
      FROM t WHERE start_station IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY start_station ORDER BY n DESC, hr) AS rn,
             sum(n) OVER (PARTITION BY start_station) AS total FROM h)
SELECT start_station, hr AS peak_hour, CAST(n AS BIGINT) AS departures, n / total AS share
FROM r WHERE rn = 1
