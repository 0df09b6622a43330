WITH e AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, station_id NULLS FIRST, reported_at NULLS FIRST,
         devices_available NULLS FIRST, docks_available NULLS FIRST, docks_disabled NULLS FIRST,
         is_renting NULLS FIRST, is_returning NULLS FIRST) AS rn
  FROM station_status WHERE station_id IS NOT NULL AND reported_at IS NOT NULL) WHERE rn = 1),
s AS (SELECT station_id, event_id, reported_at, docks_available AS v FROM e WHERE docks_available >= 0),
o AS (SELECT *, lag(v) OVER w AS prev_v, row_number() OVER w AS pos FROM s
      WINDOW w AS (PARTITION BY station_id ORDER BY reported_at, event_id)),
g AS (SELECT *, sum(CASE WHEN v = 0 AND (prev_v IS NULL OR prev_v <> 0) THEN 1 ELSE 0 END)
               OVER (PARTITION BY station_id ORDER BY pos) AS run FROM o),
runs AS (SELECT station_id, run, min(reported_at) FILTER (WHERE v = 0) AS started_at,
                count(*) FILTER (WHERE v = 0) AS reports,
                min(reported_at) FILTER (WHERE v <> 0) AS ended_at, max(reported_at) FILTER (WHERE v = 0) AS last_at
         FROM g WHERE run > 0 GROUP BY station_id, run)
,
spans AS (SELECT station_id, started_at AS s, coalesce(ended_at, last_at) AS e FROM runs WHERE reports > 0),
days AS (SELECT station_id, s, e, unnest(generate_series(CAST(floor(epoch(s) / 86400) AS BIGINT),
                                                        CAST(floor(epoch(e) / 86400) AS BIGINT))) AS d FROM spans),
ov AS (SELECT station_id, d, (least(epoch_us(e), (d + 1) * CAST(86400000000 AS BIGINT))
                              - greatest(epoch_us(s), d * CAST(86400000000 AS BIGINT))) / 60000000e0 AS m FROM days)
SELECT station_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, sum(m) AS full_minutes, CAST(count(*) AS BIGINT) AS episodes
FROM ov WHERE m > 0 GROUP BY station_id, d
