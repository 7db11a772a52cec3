-- Follows _facts.sql, which defines facts.
,
t AS (SELECT fuel, "date", CAST(sum("count") AS BIGINT) AS total_vehicles FROM facts WHERE "date" IS NOT NULL GROUP BY fuel, "date")
SELECT cur.fuel, cur."date", cur.total_vehicles, CAST(sum(w.total_vehicles) AS BIGINT) AS rolling_3m,
       CAST(count(*) AS INTEGER) AS months
FROM t cur JOIN t w ON w.fuel = cur.fuel AND w."date" BETWEEN CAST(cur."date" - INTERVAL 2 MONTH AS DATE) AND cur."date"
GROUP BY cur.fuel, cur."date", cur.total_vehicles ORDER BY cur.fuel, cur."date"
