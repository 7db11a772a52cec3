WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY reg_id ORDER BY received_at DESC, registered_at DESC NULLS LAST,
                                 office_code DESC NULLS LAST, state DESC NULLS LAST, vehicle_class DESC NULLS LAST,
                                 maker DESC NULLS LAST, fuel DESC NULLS LAST) AS rn
    FROM registrations
),
dedup AS (
    SELECT reg_id, registered_at, received_at, office_code, state, vehicle_class, maker, fuel FROM ranked WHERE rn = 1
),
c AS (SELECT vehicle_class, CAST(date_trunc('month', registered_at) AS DATE) AS month_start, fuel, count(*) AS n
      FROM dedup GROUP BY 1, 2, 3)
SELECT vehicle_class, month_start, fuel, CAST(n AS BIGINT) AS registrations,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY vehicle_class, month_start) AS share
FROM c ORDER BY vehicle_class ASC NULLS LAST, month_start, fuel ASC NULLS LAST
