WITH e AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, station_id NULLS FIRST, reported_at NULLS FIRST,
         devices_available NULLS FIRST, docks_available NULLS FIRST, docks_disabled NULLS FIRST,
         is_renting NULLS FIRST, is_returning NULLS FIRST) AS rn
  FROM station_status WHERE station_id IS NOT NULL AND reported_at IS NOT NULL) WHERE rn = 1),
s AS (SELECT station_id, event_id, reported_at, devices_available AS v FROM e WHERE devices_available >= 0),
o AS (SELECT *, lag(v) OVER w AS prev_v, row_number() OVER w AS pos FROM s
      WINDOW w AS (PARTITION BY station_id ORDER BY reported_at, event_id)),
g AS (SELECT *, sum(CASE WHEN v = 0 AND (prev_v IS NULL OR prev_v <> 0) THEN 1 ELSE 0 END)
               OVER (PARTITION BY station_id ORDER BY pos) AS run FROM o),
runs AS (SELECT station_id, run, min(reported_at) FILTER (WHERE v = 0) AS started_at,
                count(*) FILTER (WHERE v = 0) AS reports,
                min(reported_at) FILTER (WHERE v <> 0) AS ended_at
         FROM g WHERE run > 0 GROUP BY station_id, run)
SELECT station_id, started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 60000000e0 AS minutes, CAST(reports AS BIGINT) AS reports
FROM runs WHERE reports > 0
