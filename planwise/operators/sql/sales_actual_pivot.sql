-- Commercial actual pivot: net sales and units per material and period.
WITH cal AS (
    SELECT date, CAST(FiscalYear AS INT) AS fiscal_year, CAST(FiscalPeriod AS INT) AS fiscal_period, YearWeekINT, fiscaldateint
    FROM fiscal_calendar
)
SELECT rtrim(c.material_id) AS material_id, c.year AS fiscal_year, c.month AS fiscal_period, cal.date AS first_day_of_period,
           SUM(CASE WHEN c.acount = 'NORMALIZED_NET_SALES' THEN c.amount END) AS sales,
           SUM(CASE WHEN c.acount = 'NORMALIZED_UNITS' THEN c.amount END) AS units
    FROM commercial_actual c JOIN cal ON cal.fiscaldateint = c.fiscal_date_int
    WHERE c.acount IN ('NORMALIZED_NET_SALES', 'NORMALIZED_UNITS')
    GROUP BY rtrim(c.material_id), c.year, c.month, cal.date
