WITH t AS (SELECT DISTINCT * FROM trips),
c AS (SELECT start_station, end_station, count(*) AS trips FROM t
      WHERE start_station IS NOT NULL AND end_station IS NOT NULL AND start_station <> end_station
      GROUP BY start_station, end_station)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station, end_station) AS BIGINT) AS rank,
       start_station, end_station, CAST(trips AS BIGINT) AS trips
FROM c ORDER BY rank LIMIT 10
