-- Follows _facts.sql, which defines facts.
,
t AS (SELECT "date", brand, CAST(sum("count") AS BIGINT) AS total_vehicles FROM facts WHERE "date" IS NOT NULL GROUP BY "date", brand)
SELECT "date", brand, total_vehicles,
       CASE WHEN sum(total_vehicles) OVER (PARTITION BY "date") = 0 THEN NULL
            ELSE CAST(total_vehicles AS DOUBLE) / sum(total_vehicles) OVER (PARTITION BY "date") END AS share,
       CAST(dense_rank() OVER (PARTITION BY "date" ORDER BY total_vehicles DESC) AS INTEGER) AS "rank"
FROM t ORDER BY "date", "rank", brand ASC NULLS LAST
