WITH t AS (SELECT *, lower(regexp_replace(passholder_type, '^\s+|\s+$', '', 'g')) AS pass_type
           FROM (SELECT DISTINCT * FROM trips))
SELECT pass_type, bike_type, trip_route_category,
       CAST(grouping(pass_type, bike_type, trip_route_category) AS INTEGER) AS level,
       CAST(count(*) AS BIGINT) AS trips,
       avg(duration) FILTER (WHERE duration > 0 AND NOT isnan(duration)) AS mean_duration
FROM t WHERE pass_type IS NOT NULL AND bike_type IS NOT NULL AND trip_route_category IS NOT NULL
GROUP BY CUBE (pass_type, bike_type, trip_route_category)
