SELECT rto, CAST(count(*) AS BIGINT) AS "rows", CAST(coalesce(sum("count"), 0) AS BIGINT) AS units,
       CAST(count(DISTINCT title) AS BIGINT) AS titles
FROM loaded_facts l
WHERE NOT EXISTS (SELECT 1 FROM rto_offices o WHERE o.office_label = l.rto)
GROUP BY rto ORDER BY rto ASC NULLS LAST
