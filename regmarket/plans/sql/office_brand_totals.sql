-- Follows _facts.sql, which defines facts.
SELECT rto, brand, CAST(sum("count") AS BIGINT) AS total_vehicles FROM facts GROUP BY rto, brand ORDER BY rto ASC NULLS LAST, total_vehicles DESC, brand ASC NULLS LAST
