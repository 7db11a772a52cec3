WITH checks AS (
    SELECT 'unknown_rto' AS "check", rto IS NULL OR rto = 'UNKNOWN' AS bad, "count" FROM loaded_facts
    UNION ALL
    SELECT 'no_date', NOT (
        coalesce(regexp_full_match("year", '\s*[0-9]+\s*') AND TRY_CAST(trim("year") AS INTEGER) BETWEEN 1 AND 9999
                 AND coalesce(CASE WHEN regexp_full_match("month", '\s*[0-9]+\s*') THEN TRY_CAST(trim("month") AS INTEGER) END,
                              list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'],
                                            upper("month"))) BETWEEN 1 AND 12, false)), "count" FROM loaded_facts
    UNION ALL
    SELECT 'null_brand', brand IS NULL, "count" FROM loaded_facts
    UNION ALL
    SELECT 'null_fuel', fuel IS NULL, "count" FROM loaded_facts
    UNION ALL
    SELECT 'padded_brand', coalesce(brand <> regexp_replace(brand, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g'), false), "count" FROM loaded_facts
    UNION ALL
    SELECT 'non_positive_count', "count" IS NULL OR "count" <= 0, "count" FROM loaded_facts
)
SELECT "check", CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS "rows",
       CAST(coalesce(sum(coalesce("count", 0)) FILTER (WHERE bad), 0) AS BIGINT) AS units
FROM checks GROUP BY "check"
