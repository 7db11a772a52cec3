-- Follows _facts.sql, which defines facts.
SELECT rto, CAST(sum("count") AS BIGINT) AS total_vehicles FROM facts GROUP BY rto ORDER BY total_vehicles ASC, rto ASC NULLS LAST
