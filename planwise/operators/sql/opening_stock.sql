-- Stock on each period's first day, from 2025 on.
WITH cal AS (
    SELECT date, CAST(FiscalYear AS INT) AS fiscal_year, CAST(FiscalPeriod AS INT) AS fiscal_period FROM fiscal_calendar
), firsts AS (
    SELECT MIN(date) AS date, fiscal_year, fiscal_period FROM cal GROUP BY fiscal_year, fiscal_period
)
SELECT rtrim(s.material_no) AS material_id, s.date, f.fiscal_year, f.fiscal_period, s.unrestricted_inventory AS starting_inventory
FROM stock_snapshots s JOIN firsts f ON s.date = f.date
WHERE s.material_no IS NOT NULL AND f.fiscal_year >= 2025
