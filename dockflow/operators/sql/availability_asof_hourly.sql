WITH r AS (SELECT station_id, event_id, reported_at, devices_available, docks_available,
                  greatest(CAST(ceil(epoch(reported_at) / 3600) AS BIGINT), CAST(490896 AS BIGINT)) AS h
           FROM station_status WHERE station_id IS NOT NULL AND reported_at IS NOT NULL),
best AS (SELECT * FROM r WHERE h <= 493055
         QUALIFY row_number() OVER (PARTITION BY station_id, h ORDER BY reported_at DESC, event_id DESC, devices_available DESC NULLS LAST, docks_available DESC NULLS LAST) = 1),
firsts AS (SELECT station_id, min(h) AS h0 FROM best GROUP BY station_id),
grid AS (SELECT station_id, unnest(generate_series(h0, 493055)) AS h FROM firsts),
j AS (SELECT g.station_id, g.h, b.reported_at, b.devices_available, b.docks_available,
             count(b.reported_at) OVER (PARTITION BY g.station_id ORDER BY g.h) AS grp
      FROM grid g LEFT JOIN best b ON b.station_id = g.station_id AND b.h = g.h)
SELECT station_id, to_timestamp(h * 3600) AS at,
       first_value(reported_at) OVER w AS reported_at,
       first_value(devices_available) OVER w AS devices_available,
       first_value(docks_available) OVER w AS docks_available
FROM j WINDOW w AS (PARTITION BY station_id, grp ORDER BY h)
