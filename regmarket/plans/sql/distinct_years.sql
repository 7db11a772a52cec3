-- Follows _facts.sql, which defines facts.
SELECT DISTINCT CAST(year("date") AS INTEGER) AS "year" FROM facts WHERE "date" IS NOT NULL ORDER BY 1
