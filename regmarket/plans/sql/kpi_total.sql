-- Follows _facts.sql, which defines facts.
SELECT CAST(coalesce(sum("count"), 0) AS BIGINT) AS total_vehicles FROM facts
