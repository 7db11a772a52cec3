-- Follows _facts.sql, which defines facts.
,
t AS (SELECT brand, "date", CAST(sum("count") AS BIGINT) AS total_vehicles FROM facts
      WHERE "date" IS NOT NULL AND brand IS NOT NULL GROUP BY brand, "date")
SELECT cur.brand, cur."date", cur.total_vehicles, prev.total_vehicles AS prior,
       CASE WHEN prev.total_vehicles IS NULL OR prev.total_vehicles = 0 THEN NULL
            ELSE CAST(cur.total_vehicles - prev.total_vehicles AS DOUBLE) / prev.total_vehicles END AS growth
FROM t cur LEFT JOIN t prev ON prev.brand = cur.brand AND prev."date" = CAST(cur."date" - INTERVAL 12 MONTH AS DATE)
ORDER BY cur.brand, cur."date"
