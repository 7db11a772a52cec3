WITH c AS (
    SELECT CAST(date_trunc('month', registered_at) AS DATE) AS month_start,
           upper(regexp_replace(maker, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')) AS maker, count(*) AS n
    FROM registrations GROUP BY 1, 2),
t AS (SELECT *, sum(n) OVER (PARTITION BY month_start) AS total FROM c)
SELECT month_start, maker, CAST(n AS DOUBLE) AS est_count, CAST(n AS DOUBLE) / total AS share
FROM t WHERE maker IS NOT NULL AND n >= total * 0.01
ORDER BY month_start, est_count DESC, maker
