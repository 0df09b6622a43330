WITH t AS (SELECT DISTINCT ON (trip_id) * FROM trips WHERE start_station IS NOT NULL AND end_station IS NOT NULL),
c AS (SELECT start_station, end_station, count(*) AS trips FROM t GROUP BY 1, 2)
SELECT start_station, end_station, CAST(trips AS BIGINT) AS trips FROM c
WHERE trips >= 0.01e0 * (SELECT count(*) FROM t)
