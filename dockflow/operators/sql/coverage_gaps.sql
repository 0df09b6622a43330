WITH RECURSIVE
req AS (SELECT DISTINCT ON (request_id) * FROM requests ORDER BY request_id, requested_at, kind NULLS FIRST, lon NULLS FIRST, lat NULLS FIRST, k NULLS FIRST, dest_lon NULLS FIRST, dest_lat NULLS FIRST),
q AS (SELECT * FROM req WHERE (lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat) AND abs(lat) <= 90e0)),
s AS (SELECT * FROM stations WHERE status = 'Active' AND (lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat) AND abs(lat) <= 90e0)),
p AS (SELECT row_number() OVER () AS pid, q.request_id, s.station_id, q.lon AS lon1, q.lat AS lat1,
             s.lon AS lon2, s.lat AS lat2 FROM q, s),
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
best AS (SELECT p.request_id, p.station_id, v.distance_m FROM p JOIN vinc v ON v.pid = p.pid
         QUALIFY row_number() OVER (PARTITION BY p.request_id ORDER BY v.distance_m, p.station_id) = 1)
SELECT q.request_id, q.requested_at, q.lon, q.lat, b.station_id AS nearest_station, b.distance_m AS nearest_m
FROM q LEFT JOIN best b ON b.request_id = q.request_id
WHERE b.distance_m IS NULL OR b.distance_m > 400e0
