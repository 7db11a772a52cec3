-- Follows _facts.sql, which defines facts.
,
t AS (SELECT brand,
             count(*) FILTER (WHERE "date" BETWEEN DATE '2024-01-01' AND DATE '2024-09-30') AS na,
             count(*) FILTER (WHERE "date" BETWEEN DATE '2025-01-01' AND DATE '2025-09-30') AS nb,
             CAST(coalesce(sum("count") FILTER (WHERE "date" BETWEEN DATE '2024-01-01' AND DATE '2024-09-30'), 0) AS BIGINT) AS total_a,
             CAST(coalesce(sum("count") FILTER (WHERE "date" BETWEEN DATE '2025-01-01' AND DATE '2025-09-30'), 0) AS BIGINT) AS total_b
      FROM facts
      WHERE "date" BETWEEN DATE '2024-01-01' AND DATE '2024-09-30' OR "date" BETWEEN DATE '2025-01-01' AND DATE '2025-09-30'
      GROUP BY brand),
s AS (SELECT brand, total_a, total_b,
             CASE WHEN sum(total_a) OVER () = 0 THEN NULL WHEN na = 0 THEN 0.0
                  ELSE CAST(total_a AS DOUBLE) / sum(total_a) OVER () END AS share_a,
             CASE WHEN sum(total_b) OVER () = 0 THEN NULL WHEN nb = 0 THEN 0.0
                  ELSE CAST(total_b AS DOUBLE) / sum(total_b) OVER () END AS share_b
      FROM t)
SELECT brand, total_a, total_b, share_a, share_b, share_b - share_a AS shift FROM s
ORDER BY shift DESC NULLS LAST, brand ASC NULLS LAST
