-- Follows _facts.sql, which defines facts.
,
p AS (SELECT rto, "date", CASE WHEN sum("count") = 0 THEN NULL
             ELSE CAST(coalesce(sum("count") FILTER (WHERE fuel = 'EV'), 0) AS DOUBLE) / sum("count") END AS y
      FROM facts WHERE "date" IS NOT NULL GROUP BY rto, "date"),
q AS (SELECT rto, CAST((year("date") - 2024) * 12 + month("date") - 1 AS DOUBLE) AS x, y FROM p WHERE y IS NOT NULL)
SELECT rto, CAST(count(*) AS BIGINT) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM q GROUP BY rto HAVING count(*) >= 3 AND count(DISTINCT x) >= 2
ORDER BY slope DESC NULLS LAST, rto ASC NULLS LAST
