-- Follows _facts.sql, which defines facts.
,
t AS (SELECT rto, CAST(sum("count") AS BIGINT) AS total_vehicles FROM facts GROUP BY rto
      ORDER BY total_vehicles DESC, rto ASC NULLS LAST LIMIT 10)
SELECT rto, total_vehicles FROM t ORDER BY total_vehicles ASC, rto DESC NULLS FIRST
