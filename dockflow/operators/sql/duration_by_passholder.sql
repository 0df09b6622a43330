WITH t AS (SELECT DISTINCT * FROM trips)
SELECT lower(regexp_replace(passholder_type, '^\s+|\s+$', '', 'g')) AS pass_type, bike_type,
       CAST(count(*) AS BIGINT) AS trips,
       avg(duration) FILTER (WHERE duration > 0 AND NOT isnan(duration)) AS mean_duration
FROM t WHERE passholder_type IS NOT NULL AND bike_type IS NOT NULL
GROUP BY 1, 2
