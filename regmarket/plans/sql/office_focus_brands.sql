-- Follows _facts.sql, which defines facts.
SELECT rto, CASE WHEN brand IN ('KESTREL MOTORS', 'ORBIS AUTO', 'MERIDIAN MOTOR INDIA LTD') THEN brand ELSE 'Others' END AS brand,
       CAST(sum("count") AS BIGINT) AS total_vehicles
FROM facts GROUP BY 1, 2 ORDER BY rto ASC NULLS LAST, brand
