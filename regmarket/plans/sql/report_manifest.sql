SELECT office_code, office_label, CAST(y AS INTEGER) AS "year", CAST(m AS INTEGER) AS "month",
       'Maker Wise Fuel Data  of ' || office_label || ' , Norvana (' ||
       ['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'][m] || ',' || CAST(y AS VARCHAR) || ')' AS title
FROM rto_offices,
     (SELECT year(d) AS y, month(d) AS m FROM range(DATE '2025-07-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(d)) months
WHERE state = 'Norvana' ORDER BY office_code, "year", "month"
