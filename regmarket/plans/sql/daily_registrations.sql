WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY reg_id ORDER BY received_at DESC, registered_at DESC NULLS LAST,
                                 office_code DESC NULLS LAST, state DESC NULLS LAST, vehicle_class DESC NULLS LAST,
                                 maker DESC NULLS LAST, fuel DESC NULLS LAST) AS rn
    FROM registrations
),
dedup AS (
    SELECT reg_id, registered_at, received_at, office_code, state, vehicle_class, maker, fuel FROM ranked WHERE rn = 1
)
SELECT office_code, CAST(registered_at AS DATE) AS "day",
       CASE WHEN fuel IN ('STRONG HYBRID EV', 'PURE EV', 'PLUG-IN HYBRID EV', 'ELECTRIC(BOV)', 'PETROL(E20)/HYBRID') THEN 'EV' ELSE 'ICE' END AS fuel_class,
       CAST(count(*) AS BIGINT) AS registrations
FROM dedup GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
