-- Follows _facts.sql, which defines facts.
,
t AS (SELECT "date", CAST(sum("count") AS BIGINT) AS total_vehicles,
             CAST(coalesce(sum("count") FILTER (WHERE fuel = 'EV'), 0) AS BIGINT) AS ev_vehicles
      FROM facts WHERE "date" IS NOT NULL GROUP BY "date")
SELECT cur."date", cur.total_vehicles, cur.ev_vehicles,
       CASE WHEN prev.total_vehicles IS NULL OR prev.total_vehicles = 0 THEN NULL
            ELSE CAST(cur.total_vehicles - prev.total_vehicles AS DOUBLE) / prev.total_vehicles END AS total_growth,
       CASE WHEN prev.ev_vehicles IS NULL OR prev.ev_vehicles = 0 THEN NULL
            ELSE CAST(cur.ev_vehicles - prev.ev_vehicles AS DOUBLE) / prev.ev_vehicles END AS ev_growth
FROM t cur LEFT JOIN t prev ON prev."date" = CAST(cur."date" - INTERVAL 12 MONTH AS DATE)
ORDER BY cur."date"
