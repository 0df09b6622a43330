WITH c AS (SELECT request_id, count(*) AS copies FROM requests GROUP BY request_id),
req AS (SELECT DISTINCT ON (request_id) * FROM requests ORDER BY request_id, requested_at, kind NULLS FIRST, lon NULLS FIRST, lat NULLS FIRST, k NULLS FIRST, dest_lon NULLS FIRST, dest_lat NULLS FIRST),
r AS (SELECT req.request_id, req.kind, c.copies,
             CASE WHEN kind IS NULL OR kind NOT IN ('devices', 'docks', 'route') THEN 'bad_kind'
                  WHEN NOT (lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat) AND abs(lat) <= 90e0) THEN 'bad_origin'
                  WHEN kind IN ('devices', 'docks') AND (k IS NULL OR k < 1) THEN 'bad_k'
                  WHEN kind = 'route' AND NOT (dest_lon IS NOT NULL AND dest_lat IS NOT NULL AND isfinite(dest_lon) AND isfinite(dest_lat) AND abs(dest_lat) <= 90e0) THEN 'bad_destination' END AS reason
      FROM req JOIN c USING (request_id))
SELECT request_id, kind, reason IS NULL AS valid, reason, CAST(copies AS BIGINT) AS copies FROM r
