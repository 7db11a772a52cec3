-- Follows _facts.sql, which defines facts.
,
t AS (SELECT rto, "date", CAST(sum("count") AS BIGINT) AS total_vehicles FROM facts WHERE "date" IS NOT NULL GROUP BY rto, "date"),
s AS (SELECT *, avg(CAST(total_vehicles AS DOUBLE)) OVER (PARTITION BY rto) AS mean,
             stddev_pop(CAST(total_vehicles AS DOUBLE)) OVER (PARTITION BY rto) AS sd,
             count(*) OVER (PARTITION BY rto) AS months FROM t)
SELECT rto, "date", total_vehicles, mean, sd, (total_vehicles - mean) / sd AS z
FROM s WHERE months >= 6 AND sd > 0 AND abs((total_vehicles - mean) / sd) >= 3
ORDER BY rto ASC NULLS LAST, "date"
