WITH parsed AS (
    SELECT s.rto, coalesce(a.canonical, s.brand) AS brand,
           CASE WHEN s.fuel IN ('STRONG HYBRID EV', 'PURE EV', 'PLUG-IN HYBRID EV', 'ELECTRIC(BOV)',
                                'PETROL(E20)/HYBRID') THEN 'EV' ELSE 'ICE' END AS fuel,
           s."count", s."month", s."year",
           CASE WHEN regexp_full_match(s."year", '\s*[0-9]+\s*') THEN TRY_CAST(trim(s."year") AS INTEGER) END AS y,
           coalesce(CASE WHEN regexp_full_match(s."month", '\s*[0-9]+\s*') THEN TRY_CAST(trim(s."month") AS INTEGER) END,
                    list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'],
                                  upper(s."month"))) AS m
    FROM loaded_facts s LEFT JOIN maker_aliases a ON s.brand = a.alias
),
dated AS (
    SELECT rto, brand, fuel, "count", "month", "year",
           CASE WHEN y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 THEN make_date(y, m, 1) END AS "date"
    FROM parsed
),
facts AS (
    SELECT rto, brand, fuel, CAST("count" AS BIGINT) AS "count", "month", "year", "date",
           upper(strftime("date", '%b-%y')) AS month_year
    FROM dated
)
