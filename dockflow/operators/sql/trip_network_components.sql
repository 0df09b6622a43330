WITH RECURSIVE
v AS (SELECT start_station AS id FROM trips WHERE start_station IS NOT NULL
      UNION SELECT end_station FROM trips WHERE end_station IS NOT NULL),
e AS (SELECT start_station AS a, end_station AS b FROM trips
      WHERE start_station IS NOT NULL AND end_station IS NOT NULL AND start_station <> end_station
      UNION SELECT end_station, start_station FROM trips
      WHERE start_station IS NOT NULL AND end_station IS NOT NULL AND start_station <> end_station),
reach(id, src) AS (SELECT id, id FROM v
                   UNION SELECT e.b, r.src FROM reach r JOIN e ON e.a = r.id),
comp AS (SELECT id, min(src) AS component FROM reach GROUP BY id)
SELECT id AS station_id, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size FROM comp
