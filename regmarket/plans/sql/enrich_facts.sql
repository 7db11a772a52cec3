-- Follows _facts.sql, which defines facts.
SELECT * FROM facts
