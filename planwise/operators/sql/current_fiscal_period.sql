-- The fiscal period containing the as-of date 2025-06-15.
WITH cal AS (
    SELECT date, CAST(FiscalYear AS INT) AS fiscal_year, CAST(FiscalPeriod AS INT) AS fiscal_period
    FROM fiscal_calendar
)
SELECT (SELECT MIN(c2.date) FROM cal c2 WHERE c2.fiscal_year = c.fiscal_year AND c2.fiscal_period = c.fiscal_period) AS date,
       c.fiscal_year, c.fiscal_period
FROM cal c
WHERE c.date = DATE '2025-06-15'
