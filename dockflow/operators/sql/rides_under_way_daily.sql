WITH t AS (SELECT DISTINCT trip_id, start_time AS s, end_time AS e FROM trips WHERE end_time > start_time),
p AS (SELECT trip_id, CAST(d AS DATE) AS day, greatest(s, d) AS s, least(e, d + INTERVAL 1 DAY) AS e
      FROM (SELECT *, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d FROM t)),
c AS (SELECT day, s AS moment, 1 AS n FROM p UNION ALL SELECT day, e, -1 FROM p),
l AS (SELECT day, moment, sum(sum(n)) OVER (PARTITION BY day ORDER BY moment) AS level FROM c GROUP BY day, moment),
top AS (SELECT day, level, moment FROM l QUALIFY row_number() OVER (PARTITION BY day ORDER BY level DESC, moment) = 1)
SELECT day, count(*) AS rides, CAST(any_value(level) AS BIGINT) AS peak, any_value(moment) AS peak_at,
       sum(epoch_us(e) - epoch_us(s)) / 86400e6 AS mean_under_way
FROM p JOIN top USING (day) GROUP BY day
