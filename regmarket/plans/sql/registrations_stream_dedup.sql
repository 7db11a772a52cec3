WITH RECURSIVE uniq AS (SELECT DISTINCT reg_id, registered_at, received_at, office_code, state, vehicle_class, maker, fuel FROM registrations),
per_arrival AS (SELECT received_at, max(registered_at) AS mx FROM uniq GROUP BY received_at),
prior AS (SELECT received_at, max(mx) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
          FROM per_arrival),
seen AS MATERIALIZED (
         SELECT u.*, p.seen_max - INTERVAL 30 DAY AS forget_before,
                row_number() OVER (PARTITION BY reg_id ORDER BY u.received_at, registered_at NULLS FIRST, office_code NULLS FIRST,
                                   state NULLS FIRST, vehicle_class NULLS FIRST, maker NULLS FIRST, fuel NULLS FIRST) AS n
         FROM uniq u JOIN prior p USING (received_at)),
-- Each registration's records in order, with the registration time remembered for it.
walk AS (SELECT *, registered_at AS remembered, true AS sent FROM seen WHERE n = 1
         UNION ALL
         SELECT s.*, CASE WHEN w.remembered < s.forget_before THEN s.registered_at ELSE w.remembered END,
                coalesce(w.remembered < s.forget_before, false)
         FROM walk w JOIN seen s ON s.reg_id = w.reg_id AND s.n = w.n + 1)
SELECT reg_id, registered_at, received_at, office_code, state, vehicle_class, maker, fuel FROM walk WHERE sent
