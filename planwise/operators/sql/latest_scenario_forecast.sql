-- Commercial forecast of the latest cycle per target month.
WITH cal AS (
    SELECT date, CAST(FiscalYear AS INT) AS fiscal_year, CAST(FiscalPeriod AS INT) AS fiscal_period, YearWeekINT, fiscaldateint
    FROM fiscal_calendar
), m AS (
    SELECT c.*, cal.date AS matched FROM commercial_forecast c JOIN cal ON cal.fiscaldateint = c.fiscal_date_int
    WHERE c.acount IN ('NORMALIZED_NET_SALES', 'NORMALIZED_UNITS')
), k AS (
    SELECT * FROM (SELECT *, MAX(scenario_period) OVER (PARTITION BY month) AS top FROM m) x WHERE scenario_period = top
)
SELECT matched AS Date, scenario, scenario_period, scenario_version, period, year, month,
       CAST(fiscal_date_int AS VARCHAR) AS fiscal_date_int,
       SUM(CASE WHEN acount = 'NORMALIZED_NET_SALES' THEN amount END) AS sales,
       SUM(CASE WHEN acount = 'NORMALIZED_UNITS' THEN amount END) AS units,
       rtrim(material_id) AS material_id
FROM k
GROUP BY matched, scenario, scenario_period, scenario_version, period, year, month, fiscal_date_int, rtrim(material_id)
