-- Demand forecast next to the commercial plan.
WITH cal AS (
    SELECT date, CAST(FiscalYear AS INT) AS fiscal_year, CAST(FiscalPeriod AS INT) AS fiscal_period, YearWeekINT, fiscaldateint
    FROM fiscal_calendar
), per AS (
    SELECT fiscal_year, fiscal_period, MIN(date) AS first_day_of_period FROM cal GROUP BY fiscal_year, fiscal_period
), days AS (
    SELECT cal.*, per.first_day_of_period FROM cal JOIN per USING (fiscal_year, fiscal_period)
), newest AS (
    SELECT material_id, ForecastWeek, ForecastYear, ForecastValue FROM (
        SELECT rtrim(Material) AS material_id, ForecastWeek, ForecastYear, ForecastValue,
               ROW_NUMBER() OVER (PARTITION BY rtrim(Material), ForecastWeek, ForecastYear
                                  ORDER BY CAST(FileYear AS INT) DESC, CAST(FilePeriod AS INT) DESC,
                                           ForecastValue DESC NULLS LAST) AS rn
        FROM forecast_releases WHERE Material IS NOT NULL) x
    WHERE rn = 1
), wmap AS (
    SELECT YearWeekINT AS year_week, fiscal_period, first_day_of_period FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY YearWeekINT ORDER BY date) AS rn FROM days) x
    WHERE rn = 1
), f AS (
    SELECT n.material_id, n.ForecastYear AS fiscal_year, w.fiscal_period, SUM(n.ForecastValue) AS forecast
    FROM newest n JOIN wmap w ON w.year_week = n.ForecastYear * 100 + n.ForecastWeek
    GROUP BY n.material_id, n.ForecastYear, w.fiscal_period, w.first_day_of_period
), p AS (
    SELECT rtrim(c.material_id) AS material_id, c.year AS fiscal_year, c.month AS fiscal_period, cal.date AS first_day_of_period,
           SUM(CASE WHEN c.acount = 'NORMALIZED_NET_SALES' THEN c.amount END) AS sales,
           SUM(CASE WHEN c.acount = 'NORMALIZED_UNITS' THEN c.amount END) AS units
    FROM commercial_plan c JOIN cal ON cal.fiscaldateint = c.fiscal_date_int
    WHERE c.acount IN ('NORMALIZED_NET_SALES', 'NORMALIZED_UNITS')
    GROUP BY rtrim(c.material_id), c.year, c.month, cal.date
)
SELECT coalesce(f.material_id, p.material_id) AS material_id, coalesce(f.fiscal_year, p.fiscal_year) AS fiscal_year,
       coalesce(f.fiscal_period, p.fiscal_period) AS fiscal_period, f.forecast AS units_forecast,
       p.sales AS sales_plan, p.units AS units_plan
FROM f FULL JOIN p ON f.material_id = p.material_id AND f.fiscal_year = p.fiscal_year AND f.fiscal_period = p.fiscal_period
