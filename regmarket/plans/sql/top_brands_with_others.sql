-- Follows _facts.sql, which defines facts.
,
t AS (SELECT brand, CAST(sum("count") AS BIGINT) AS total_vehicles FROM facts GROUP BY brand),
r AS (SELECT *, row_number() OVER (ORDER BY total_vehicles DESC, brand ASC NULLS LAST) AS rn FROM t),
o AS (
    SELECT brand, total_vehicles, 0 AS part, rn FROM r WHERE rn <= 6
    UNION ALL
    SELECT 'Others', CAST(sum(total_vehicles) AS BIGINT), 1, 7 FROM r WHERE rn > 6 HAVING sum(total_vehicles) > 0
)
SELECT brand, total_vehicles, (100.0 * total_vehicles / sum(total_vehicles) OVER ())::DOUBLE AS percent
FROM o ORDER BY rn
