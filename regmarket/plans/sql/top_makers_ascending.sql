-- Follows _facts.sql, which defines facts.
,
t AS (SELECT brand, CAST(sum("count") AS BIGINT) AS total_vehicles FROM facts GROUP BY brand
      ORDER BY total_vehicles DESC, brand ASC NULLS LAST LIMIT 10)
SELECT brand, total_vehicles FROM t ORDER BY total_vehicles ASC, brand DESC NULLS FIRST
