-- Follows _facts.sql, which defines facts.
SELECT CAST(coalesce(sum("count"), 0) AS BIGINT) AS total,
       CAST(coalesce(sum("count") FILTER (WHERE fuel = 'EV'), 0) AS BIGINT) AS ev_total,
       CAST(coalesce(sum("count") FILTER (WHERE brand = 'KESTREL MOTORS'), 0) AS BIGINT) AS brand_total,
       CAST(coalesce(sum("count") FILTER (WHERE brand = 'KESTREL MOTORS' AND fuel = 'EV'), 0) AS BIGINT) AS brand_ev_total
FROM facts
