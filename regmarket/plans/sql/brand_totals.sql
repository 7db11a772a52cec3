-- Follows _facts.sql, which defines facts.
SELECT brand, CAST(sum("count") AS BIGINT) AS total_vehicles FROM facts GROUP BY brand ORDER BY total_vehicles DESC, brand ASC NULLS LAST
