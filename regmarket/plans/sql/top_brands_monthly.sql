-- Follows _facts.sql, which defines facts.
,
top AS (SELECT brand FROM facts GROUP BY brand ORDER BY sum("count") DESC, brand ASC NULLS LAST LIMIT 5)
SELECT month_year, "date", brand, CAST(sum("count") AS BIGINT) AS total_vehicles
FROM facts WHERE EXISTS (SELECT 1 FROM top WHERE top.brand IS NOT DISTINCT FROM facts.brand)
GROUP BY month_year, "date", brand ORDER BY "date" ASC NULLS LAST, brand
