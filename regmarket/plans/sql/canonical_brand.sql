SELECT s.brand AS brand_raw, coalesce(a.canonical, s.brand) AS brand, CAST(count(*) AS BIGINT) AS "rows"
FROM loaded_facts s LEFT JOIN maker_aliases a ON s.brand = a.alias
WHERE s.brand IS NOT NULL GROUP BY s.brand, a.canonical
