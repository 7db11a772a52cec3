-- Follows _facts.sql, which defines facts.
SELECT fuel, CAST(sum("count") AS BIGINT) AS total_vehicles FROM facts GROUP BY fuel
