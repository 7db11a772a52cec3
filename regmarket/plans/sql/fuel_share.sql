-- Follows _facts.sql, which defines facts.
,
t AS (SELECT fuel, CAST(sum("count") AS BIGINT) AS total_vehicles FROM facts GROUP BY fuel)
SELECT fuel, total_vehicles,
       CASE WHEN sum(total_vehicles) OVER () = 0 THEN NULL
            ELSE 100.0 * total_vehicles / sum(total_vehicles) OVER () END::DOUBLE AS percent
FROM t
