-- Follows _facts.sql, which defines facts.
SELECT brand, CAST(sum("count") AS BIGINT) AS total FROM facts GROUP BY brand ORDER BY total DESC, brand ASC NULLS LAST LIMIT 5
