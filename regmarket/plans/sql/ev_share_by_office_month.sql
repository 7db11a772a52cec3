-- Follows _facts.sql, which defines facts.
SELECT rto, "date", CAST(sum("count") AS BIGINT) AS total_vehicles,
       CAST(coalesce(sum("count") FILTER (WHERE fuel = 'EV'), 0) AS BIGINT) AS ev_vehicles,
       CASE WHEN sum("count") = 0 THEN NULL
            ELSE CAST(coalesce(sum("count") FILTER (WHERE fuel = 'EV'), 0) AS DOUBLE) / sum("count") END AS ev_share
FROM facts WHERE "date" IS NOT NULL GROUP BY rto, "date" ORDER BY rto ASC NULLS LAST, "date"
