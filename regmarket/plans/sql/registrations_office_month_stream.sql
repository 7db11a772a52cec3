WITH per_arrival AS (SELECT received_at, max(registered_at) AS mx FROM registrations GROUP BY received_at),
prior AS (SELECT received_at, max(mx) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
          FROM per_arrival),
seen AS (SELECT r.*, p.seen_max FROM registrations r JOIN prior p USING (received_at)),
on_time AS (SELECT * FROM seen WHERE seen_max IS NULL OR registered_at >= seen_max - INTERVAL 7 DAY),
first AS (SELECT * FROM (
              SELECT office_code, registered_at, fuel,
                     row_number() OVER (PARTITION BY reg_id ORDER BY received_at, registered_at NULLS FIRST,
                                        office_code NULLS FIRST, fuel NULLS FIRST) AS rn
              FROM on_time) WHERE rn = 1)
SELECT office_code, CAST(date_trunc('month', registered_at) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS registrations,
       CAST(count(*) FILTER (WHERE fuel IN ('STRONG HYBRID EV', 'PURE EV', 'PLUG-IN HYBRID EV', 'ELECTRIC(BOV)', 'PETROL(E20)/HYBRID')) AS BIGINT) AS ev
FROM first GROUP BY 1, 2 ORDER BY 1, 2
