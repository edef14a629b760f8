-- Seasonality index of actual units per material and calendar month.
WITH cal AS (
    SELECT date, CAST(FiscalYear AS INT) AS fiscal_year, CAST(FiscalPeriod AS INT) AS fiscal_period, YearWeekINT, fiscaldateint
    FROM fiscal_calendar
), apiv_all AS (
    SELECT rtrim(c.material_id) AS material_id, c.year AS fiscal_year, c.month AS fiscal_period, cal.date AS first_day_of_period,
           SUM(CASE WHEN c.acount = 'NORMALIZED_NET_SALES' THEN c.amount END) AS sales,
           SUM(CASE WHEN c.acount = 'NORMALIZED_UNITS' THEN c.amount END) AS units
    FROM commercial_actual c JOIN cal ON cal.fiscaldateint = c.fiscal_date_int
    WHERE c.acount IN ('NORMALIZED_NET_SALES', 'NORMALIZED_UNITS')
    GROUP BY rtrim(c.material_id), c.year, c.month, cal.date
), m AS (
    SELECT material_id, fiscal_year AS year, fiscal_period AS month, SUM(units) AS units FROM apiv_all
    WHERE units IS NOT NULL AND material_id IS NOT NULL GROUP BY ALL
), q AS (
    SELECT material_id, AVG(CAST(units AS DOUBLE)) AS overall FROM m GROUP BY material_id HAVING COUNT(*) >= 12
)
SELECT m.material_id, m.month, AVG(CAST(m.units AS DOUBLE)) AS avg_units,
       CASE WHEN MAX(q.overall) <> 0 THEN AVG(CAST(m.units AS DOUBLE)) / MAX(q.overall) END AS index
FROM m JOIN q USING (material_id) GROUP BY m.material_id, m.month
