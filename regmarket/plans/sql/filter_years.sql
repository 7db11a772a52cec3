-- Follows _facts.sql, which defines facts.
SELECT * FROM facts WHERE "date" IS NOT NULL AND year("date") IN (2024)
