-- Follows _facts.sql, which defines facts.
,
m AS (SELECT month_year, "date", CAST(sum("count") AS BIGINT) AS total_vehicles FROM facts GROUP BY month_year, "date")
SELECT month_year, "date", total_vehicles, CAST(year("date") AS VARCHAR) AS "Year", strftime("date", '%b') AS "Month",
       CAST(coalesce(month("date") - 1, 12) AS INTEGER) AS month_num
FROM m ORDER BY month_num, "Year" NULLS LAST
