-- Follows _facts.sql, which defines facts.
,
p AS (SELECT * FROM facts WHERE "date" IS NOT NULL AND brand IS NOT NULL AND "count" > 0),
f AS (SELECT brand, min("date") AS first_date FROM p GROUP BY brand)
SELECT f.brand, f.first_date, CAST(count(DISTINCT p.rto) AS BIGINT) AS first_rto_count,
       CAST(sum(p."count") AS BIGINT) AS first_month_total
FROM f JOIN p ON p.brand = f.brand AND p."date" = f.first_date
GROUP BY f.brand, f.first_date ORDER BY f.first_date, f.brand
