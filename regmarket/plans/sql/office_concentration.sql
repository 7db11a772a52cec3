-- Follows _facts.sql, which defines facts.
,
b AS (SELECT rto, CAST(year("date") AS INTEGER) AS "year", brand, sum("count") AS t FROM facts
      WHERE "date" IS NOT NULL AND brand IS NOT NULL AND "count" > 0 GROUP BY 1, 2, 3)
SELECT rto, "year", CAST(count(*) AS BIGINT) AS makers,
       sum(CAST(t AS DOUBLE) * t) / (CAST(sum(t) AS DOUBLE) * sum(t)) AS hhi,
       CAST(max(t) AS DOUBLE) / sum(t) AS top_share
FROM b GROUP BY rto, "year" ORDER BY rto ASC NULLS LAST, "year"
