-- Follows _facts.sql, which defines facts.
,
chosen AS (SELECT rto, sum("count") AS office_total FROM facts GROUP BY rto
           ORDER BY office_total DESC, rto ASC NULLS LAST LIMIT 10),
mix AS (SELECT rto, CASE WHEN brand IN ('KESTREL MOTORS', 'ORBIS AUTO', 'MERIDIAN MOTOR INDIA LTD') THEN brand ELSE 'Others' END AS brand,
               CAST(sum("count") AS BIGINT) AS total_vehicles FROM facts GROUP BY 1, 2)
SELECT mix.rto, mix.brand, mix.total_vehicles
FROM mix JOIN chosen ON mix.rto IS NOT DISTINCT FROM chosen.rto
ORDER BY chosen.office_total, mix.rto ASC NULLS LAST, mix.brand
