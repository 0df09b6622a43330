WITH RECURSIVE
cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY reported_at DESC, event_id DESC, devices_available DESC NULLS LAST, docks_available DESC NULLS LAST, docks_disabled DESC NULLS LAST, is_renting DESC NULLS LAST, is_returning DESC NULLS LAST) AS rn
  FROM station_status WHERE station_id IS NOT NULL AND reported_at IS NOT NULL) WHERE rn = 1),
veh AS (SELECT s.station_id, s.lon, s.lat FROM stations s JOIN cur c USING (station_id)
        WHERE s.status = 'Active' AND (s.lon IS NOT NULL AND s.lat IS NOT NULL AND isfinite(s.lon) AND isfinite(s.lat) AND abs(s.lat) <= 90e0) AND c.devices_available > 0),
dock AS (SELECT s.station_id, s.lon, s.lat FROM stations s JOIN cur c USING (station_id)
         WHERE s.status = 'Active' AND (s.lon IS NOT NULL AND s.lat IS NOT NULL AND isfinite(s.lon) AND isfinite(s.lat) AND abs(s.lat) <= 90e0) AND c.docks_available > 0),
r AS (SELECT * FROM (SELECT DISTINCT ON (request_id) * FROM requests ORDER BY request_id, requested_at, kind NULLS FIRST, lon NULLS FIRST, lat NULLS FIRST, k NULLS FIRST, dest_lon NULLS FIRST, dest_lat NULLS FIRST) WHERE kind = 'route'),
p AS (SELECT row_number() OVER () AS pid, * FROM (
        SELECT r.request_id, 1 AS leg, e.station_id, e.lon AS slon, e.lat AS slat, r.lon AS lon1, r.lat AS lat1, e.lon AS lon2, e.lat AS lat2
        FROM r, veh e WHERE (r.lon IS NOT NULL AND r.lat IS NOT NULL AND isfinite(r.lon) AND isfinite(r.lat) AND abs(r.lat) <= 90e0)
        UNION ALL
        SELECT r.request_id, 2, e.station_id, e.lon, e.lat, r.dest_lon, r.dest_lat, e.lon, e.lat
        FROM r, dock e WHERE (r.dest_lon IS NOT NULL AND r.dest_lat IS NOT NULL AND isfinite(r.dest_lon) AND isfinite(r.dest_lat) AND abs(r.dest_lat) <= 90e0))),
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
best AS (SELECT p.request_id, p.leg, p.station_id, p.slon, p.slat, v.distance_m FROM p JOIN vinc v ON v.pid = p.pid
         QUALIFY row_number() OVER (PARTITION BY p.request_id, p.leg ORDER BY v.distance_m, p.station_id) = 1),
legs AS (SELECT r.request_id, r.lon, r.lat, r.dest_lon, r.dest_lat,
                a.station_id AS pickup_id, a.slon AS p_lon, a.slat AS p_lat, a.distance_m AS walk_to_m,
                b.station_id AS dropoff_id, b.slon AS d_lon, b.slat AS d_lat, b.distance_m AS walk_from_m
         FROM r LEFT JOIN best a ON a.request_id = r.request_id AND a.leg = 1
                LEFT JOIN best b ON b.request_id = r.request_id AND b.leg = 2),
rvinc_pairs AS (SELECT request_id AS pid, p_lon AS lon1, p_lat AS lat1, d_lon AS lon2, d_lat AS lat2 FROM legs
                WHERE pickup_id IS NOT NULL AND dropoff_id IS NOT NULL),
rvinc_inv AS (
  SELECT pid,
         sin(atan((1e0 - 1e0/298.257223563e0) * tan(radians(lat1)))) AS su1,
         cos(atan((1e0 - 1e0/298.257223563e0) * tan(radians(lat1)))) AS cu1,
         sin(atan((1e0 - 1e0/298.257223563e0) * tan(radians(lat2)))) AS su2,
         cos(atan((1e0 - 1e0/298.257223563e0) * tan(radians(lat2)))) AS cu2,
         radians(lon2) - radians(lon1) AS big_l
  FROM rvinc_pairs
  WHERE lon1 IS NOT NULL AND lat1 IS NOT NULL AND lon2 IS NOT NULL AND lat2 IS NOT NULL
    AND isfinite(lon1) AND isfinite(lat1) AND isfinite(lon2) AND isfinite(lat2)
    AND abs(lat1) <= 90e0 AND abs(lat2) <= 90e0),
rvinc_it AS (
  SELECT pid, 0 AS n, big_l AS lam, 0e0 AS ss, 0e0 AS cs, 0e0 AS sig, 0e0 AS ca2, 0e0 AS c2sm,
         false AS done, false AS zero
  FROM rvinc_inv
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
            FROM rvinc_it i JOIN rvinc_inv v ON v.pid = i.pid
            WHERE NOT i.done AND i.n < 200)))))),
rvinc_last AS (
  SELECT *, ca2 * (6378137e0 * 6378137e0 - 6356752.314245179e0 * 6356752.314245179e0)
             / (6356752.314245179e0 * 6356752.314245179e0) AS u2
  FROM rvinc_it QUALIFY row_number() OVER (PARTITION BY pid ORDER BY n DESC) = 1),
rvinc_ab AS (
  SELECT *, 1e0 + u2 / 16384e0 * (4096e0 + u2 * (-768e0 + u2 * (320e0 - 175e0 * u2))) AS big_a,
         u2 / 1024e0 * (256e0 + u2 * (-128e0 + u2 * (74e0 - 47e0 * u2))) AS big_b
  FROM rvinc_last),
rvinc AS (
  SELECT pid, done AS converged,
         CASE WHEN zero THEN 0e0 ELSE 6356752.314245179e0 * big_a * (sig - big_b * ss * (c2sm + big_b / 4e0 * (
              cs * (-1e0 + 2e0 * c2sm * c2sm)
              - big_b / 6e0 * c2sm * (-3e0 + 4e0 * ss * ss) * (-3e0 + 4e0 * c2sm * c2sm)))) END AS distance_m
  FROM rvinc_ab),
out AS (SELECT l.*, CASE WHEN l.pickup_id IS NULL OR l.dropoff_id IS NULL THEN NULL
                         WHEN l.pickup_id = l.dropoff_id THEN 0e0 ELSE v.distance_m END AS ride_m
        FROM legs l LEFT JOIN rvinc v ON v.pid = l.request_id)
SELECT request_id, pickup_id, dropoff_id, walk_to_m, ride_m, walk_from_m,
       walk_to_m + ride_m + walk_from_m AS total_m,
       CASE WHEN pickup_id IS NOT NULL AND dropoff_id IS NOT NULL THEN
         [{'lon': lon, 'lat': lat}, {'lon': p_lon, 'lat': p_lat}, {'lon': d_lon, 'lat': d_lat},
          {'lon': dest_lon, 'lat': dest_lat}] END AS waypoints
FROM out
