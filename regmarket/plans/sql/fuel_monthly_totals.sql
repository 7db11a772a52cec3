-- Follows _facts.sql, which defines facts.
SELECT month_year, "date", fuel, CAST(sum("count") AS BIGINT) AS total_vehicles FROM facts GROUP BY month_year, "date", fuel ORDER BY "date" ASC NULLS LAST, fuel
