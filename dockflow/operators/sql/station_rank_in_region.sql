WITH t AS (SELECT DISTINCT * FROM trips),
d AS (SELECT start_station AS station_id, count(*) AS departures FROM t
      WHERE start_station IS NOT NULL GROUP BY 1),
s AS (SELECT st.station_id, st.region, CAST(coalesce(d.departures, 0) AS BIGINT) AS departures
      FROM stations st LEFT JOIN d USING (station_id) WHERE st.region IS NOT NULL)
SELECT station_id, region, departures,
       CAST(rank() OVER (PARTITION BY region ORDER BY departures DESC) AS BIGINT) AS rank
FROM s
