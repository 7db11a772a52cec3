-- Follows _facts.sql, which defines facts.
SELECT CAST(coalesce(sum("count") FILTER (WHERE brand = 'KESTREL MOTORS' AND fuel = 'EV'), 0) AS BIGINT) AS total_vehicles FROM facts
