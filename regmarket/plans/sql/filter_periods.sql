-- Follows _facts.sql, which defines facts.
SELECT * FROM facts WHERE month_year IN ('JAN-25', 'FEB-25', 'MAR-25')
