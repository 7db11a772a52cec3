-- Follows _facts.sql, which defines facts.
,
t AS (SELECT rto, CAST(sum("count") AS BIGINT) AS total_vehicles,
             CAST(coalesce(sum("count") FILTER (WHERE fuel = 'EV'), 0) AS BIGINT) AS ev_vehicles FROM facts GROUP BY rto),
s AS (SELECT *, CASE WHEN total_vehicles = 0 THEN NULL ELSE CAST(ev_vehicles AS DOUBLE) / total_vehicles END AS ev_share FROM t)
SELECT rto, total_vehicles, ev_vehicles, ev_share,
       CAST(row_number() OVER (ORDER BY ev_share DESC NULLS LAST, total_vehicles DESC, rto ASC NULLS LAST) AS INTEGER) AS "rank"
FROM s ORDER BY "rank"
