WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY reg_id ORDER BY received_at DESC, registered_at DESC NULLS LAST,
                                 office_code DESC NULLS LAST, state DESC NULLS LAST, vehicle_class DESC NULLS LAST,
                                 maker DESC NULLS LAST, fuel DESC NULLS LAST) AS rn
    FROM registrations
),
dedup AS (
    SELECT reg_id, registered_at, received_at, office_code, state, vehicle_class, maker, fuel FROM ranked WHERE rn = 1
)
SELECT office_code, CAST(date_trunc('month', registered_at) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE received_at >= CAST(CAST(date_trunc('month', registered_at) AS DATE) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP)) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE received_at >= CAST(CAST(date_trunc('month', registered_at) AS DATE) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP)) AS DOUBLE) / count(*) AS late_share,
       CAST(max(trunc(epoch_us(received_at - registered_at) / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM dedup GROUP BY 1, 2 ORDER BY 1, 2
