WITH RECURSIVE
cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY reported_at DESC, event_id DESC, devices_available DESC NULLS LAST, docks_available DESC NULLS LAST, docks_disabled DESC NULLS LAST, is_renting DESC NULLS LAST, is_returning DESC NULLS LAST) AS rn
  FROM station_status WHERE station_id IS NOT NULL AND reported_at IS NOT NULL) WHERE rn = 1),
veh AS (SELECT s.station_id, s.lon, s.lat, c.devices_available AS available FROM stations s JOIN cur c USING (station_id)
        WHERE s.status = 'Active' AND (s.lon IS NOT NULL AND s.lat IS NOT NULL AND isfinite(s.lon) AND isfinite(s.lat) AND abs(s.lat) <= 90e0) AND c.devices_available > 0),
dock AS (SELECT s.station_id, s.lon, s.lat, c.docks_available AS available FROM stations s JOIN cur c USING (station_id)
         WHERE s.status = 'Active' AND (s.lon IS NOT NULL AND s.lat IS NOT NULL AND isfinite(s.lon) AND isfinite(s.lat) AND abs(s.lat) <= 90e0) AND c.docks_available > 0),
req AS (SELECT DISTINCT ON (request_id) * FROM requests ORDER BY request_id, requested_at, kind NULLS FIRST, lon NULLS FIRST, lat NULLS FIRST, k NULLS FIRST, dest_lon NULLS FIRST, dest_lat NULLS FIRST),
ok AS (SELECT * FROM req WHERE kind IN ('devices', 'docks', 'route') AND (lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat) AND abs(lat) <= 90e0)
       AND NOT (kind IN ('devices', 'docks') AND (k IS NULL OR k < 1))
       AND NOT (kind = 'route' AND NOT (dest_lon IS NOT NULL AND dest_lat IS NOT NULL AND isfinite(dest_lon) AND isfinite(dest_lat) AND abs(dest_lat) <= 90e0))),
legs AS (
  SELECT request_id, kind, 1 AS leg, lon, lat, CASE WHEN kind = 'route' THEN 1 ELSE k END AS want FROM ok WHERE kind IN ('devices', 'route')
  UNION ALL
  SELECT request_id, kind, 2, CASE WHEN kind = 'route' THEN dest_lon ELSE lon END,
         CASE WHEN kind = 'route' THEN dest_lat ELSE lat END, CASE WHEN kind = 'route' THEN 1 ELSE k END
  FROM ok WHERE kind IN ('docks', 'route')),
p AS (SELECT row_number() OVER () AS pid, * FROM (
        SELECT l.request_id, l.kind, l.leg, l.want, e.station_id, e.available, l.lon AS lon1, l.lat AS lat1, e.lon AS lon2, e.lat AS lat2
        FROM legs l, veh e WHERE l.leg = 1
        UNION ALL
        SELECT l.request_id, l.kind, l.leg, l.want, e.station_id, e.available, l.lon, l.lat, e.lon, e.lat
        FROM legs l, dock e WHERE l.leg = 2)),
vinc_pairs AS (SELECT pid, lon1, lat1, lon2, lat2 FROM p),
vinc_inv AS (
  SELECT pid,
         sin(atan((1e0 - 1e0/298.257223563e0) * tan(radians(lat1)))) AS su1,
         cos(atan((1e0 - 1e0/298.257223563e0) * tan(radians(lat1)))) AS cu1,
         sin(atan((1e0 - 1e0/298.257223563e0) * tan(radians(lat2)))) AS su2,
         cos(atan((1e0 - 1e0/298.257223563e0) * tan(radians(lat2)))) AS cu2,
         radians(lon2) - radians(lon1) AS big_l
  FROM vinc_pairs
  WHERE lon1 IS NOT NULL AND lat1 IS NOT NULL AND lon2 IS NOT NULL AND lat2 IS NOT NULL
    AND isfinite(lon1) AND isfinite(lat1) AND isfinite(lon2) AND isfinite(lat2)
    AND abs(lat1) <= 90e0 AND abs(lat2) <= 90e0),
vinc_it AS (
  SELECT pid, 0 AS n, big_l AS lam, 0e0 AS ss, 0e0 AS cs, 0e0 AS sig, 0e0 AS ca2, 0e0 AS c2sm,
         false AS done, false AS zero
  FROM vinc_inv
  UNION ALL
  SELECT pid, n + 1,
         CASE WHEN ss0 = 0e0 THEN lam ELSE new_lam END,
         ss0, cs0, sig0, ca20, c2sm0,
         ss0 = 0e0 OR abs(new_lam - lam) < 1e-12,
         ss0 = 0e0
  FROM (
    SELECT *, big_l + (1e0 - cc) * (1e0/298.257223563e0) * sa
              * (sig0 + cc * ss0 * (c2sm0 + cc * cs0 * (-1e0 + 2e0 * c2sm0 * c2sm0))) AS new_lam
    FROM (
      SELECT *, (1e0/298.257223563e0) / 16e0 * ca20 * (4e0 + (1e0/298.257223563e0) * (4e0 - 3e0 * ca20)) AS cc,
             CASE WHEN ca20 = 0e0 THEN 0e0 ELSE cs0 - 2e0 * su1 * su2 / ca20 END AS c2sm0
      FROM (
        SELECT *, 1e0 - sa * sa AS ca20
        FROM (
          SELECT *, atan2(ss0, cs0) AS sig0,
                 CASE WHEN ss0 = 0e0 THEN 0e0 ELSE cu1 * cu2 * sin(lam) / ss0 END AS sa
          FROM (
            SELECT i.pid, i.n, i.lam, v.su1, v.cu1, v.su2, v.cu2, v.big_l,
                   sqrt((v.cu2 * sin(i.lam)) * (v.cu2 * sin(i.lam))
                        + (v.cu1 * v.su2 - v.su1 * v.cu2 * cos(i.lam)) * (v.cu1 * v.su2 - v.su1 * v.cu2 * cos(i.lam))) AS ss0,
                   v.su1 * v.su2 + v.cu1 * v.cu2 * cos(i.lam) AS cs0
            FROM vinc_it i JOIN vinc_inv v ON v.pid = i.pid
            WHERE NOT i.done AND i.n < 200)))))),
vinc_last AS (
  SELECT *, ca2 * (6378137e0 * 6378137e0 - 6356752.314245179e0 * 6356752.314245179e0)
             / (6356752.314245179e0 * 6356752.314245179e0) AS u2
  FROM vinc_it QUALIFY row_number() OVER (PARTITION BY pid ORDER BY n DESC) = 1),
vinc_ab AS (
  SELECT *, 1e0 + u2 / 16384e0 * (4096e0 + u2 * (-768e0 + u2 * (320e0 - 175e0 * u2))) AS big_a,
         u2 / 1024e0 * (256e0 + u2 * (-128e0 + u2 * (74e0 - 47e0 * u2))) AS big_b
  FROM vinc_last),
vinc AS (
  SELECT pid, done AS converged,
         CASE WHEN zero THEN 0e0 ELSE 6356752.314245179e0 * big_a * (sig - big_b * ss * (c2sm + big_b / 4e0 * (
              cs * (-1e0 + 2e0 * c2sm * c2sm)
              - big_b / 6e0 * c2sm * (-3e0 + 4e0 * ss * ss) * (-3e0 + 4e0 * c2sm * c2sm)))) END AS distance_m
  FROM vinc_ab),
ranked AS (SELECT p.*, v.distance_m,
                  row_number() OVER (PARTITION BY p.request_id, p.leg ORDER BY v.distance_m, p.station_id) AS r
           FROM p JOIN vinc v ON v.pid = p.pid)
SELECT request_id, kind, CAST(CASE WHEN kind = 'route' THEN leg ELSE r END AS BIGINT) AS rank,
       station_id, distance_m, available
FROM ranked WHERE r <= want
