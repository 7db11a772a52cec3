-- Follows _facts.sql, which defines facts.
SELECT DISTINCT month_year, "date" FROM facts WHERE "date" IS NOT NULL AND year("date") IN (2025) ORDER BY "date"
