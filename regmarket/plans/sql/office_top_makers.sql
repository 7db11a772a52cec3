-- Follows _facts.sql, which defines facts.
,
t AS (SELECT rto, brand, CAST(sum("count") AS BIGINT) AS total_vehicles FROM facts GROUP BY rto, brand),
r AS (SELECT rto, CAST(row_number() OVER (PARTITION BY rto ORDER BY total_vehicles DESC, brand ASC NULLS LAST) AS INTEGER) AS "rank",
             brand, total_vehicles,
             CASE WHEN sum(total_vehicles) OVER (PARTITION BY rto) = 0 THEN NULL
                  ELSE CAST(total_vehicles AS DOUBLE) / sum(total_vehicles) OVER (PARTITION BY rto) END AS share
      FROM t)
SELECT * FROM r WHERE "rank" <= 3 ORDER BY rto ASC NULLS LAST, "rank"
