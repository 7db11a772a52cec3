WITH names AS (
    SELECT 'loaded_facts' AS source, brand AS name, count(*) AS n FROM loaded_facts WHERE brand IS NOT NULL GROUP BY brand
    UNION ALL
    SELECT 'registrations', maker, count(*) FROM registrations WHERE maker IS NOT NULL GROUP BY maker
)
SELECT source, name, min(a.alias) AS alias, CAST(min(n) AS BIGINT) AS "rows"
FROM names JOIN maker_aliases a
  ON upper(regexp_replace(names.name, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')) = upper(regexp_replace(a.alias, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g'))
WHERE names.name NOT IN (SELECT alias FROM maker_aliases)
GROUP BY source, name ORDER BY source, name
