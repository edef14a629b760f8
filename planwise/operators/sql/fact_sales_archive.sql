-- Earlier sales fact: forecast from the current period on at the older price, plan from 2025, actuals of 2025.
WITH cal AS (
    SELECT date, CAST(FiscalYear AS INT) AS fiscal_year, CAST(FiscalPeriod AS INT) AS fiscal_period, YearWeekINT, fiscaldateint
    FROM fiscal_calendar
), per AS (
    SELECT fiscal_year, fiscal_period, MIN(date) AS first_day_of_period FROM cal GROUP BY fiscal_year, fiscal_period
), days AS (
    SELECT cal.*, per.first_day_of_period FROM cal JOIN per USING (fiscal_year, fiscal_period)
), cur AS (
    SELECT first_day_of_period AS cur_fd FROM days WHERE date = DATE '2025-06-15'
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
        SELECT *, ROW_NUMBER() OVER (PARTITION BY YearWeekINT ORDER BY date) AS rn FROM days
        WHERE date >= (SELECT cur_fd FROM cur)) x
    WHERE rn = 1
), f AS (
    SELECT n.material_id, n.ForecastYear AS fiscal_year, w.fiscal_period, w.first_day_of_period, pr.asp AS asp,
           SUM(n.ForecastValue) AS units_forecast
    FROM newest n JOIN wmap w ON w.year_week = n.ForecastYear * 100 + n.ForecastWeek
    LEFT JOIN unit_prices pr ON rtrim(pr.material) = n.material_id AND year(pr.date) = n.ForecastYear AND month(pr.date) = w.fiscal_period
    GROUP BY n.material_id, n.ForecastYear, w.fiscal_period, w.first_day_of_period, pr.asp
), p AS (
    SELECT * FROM (SELECT rtrim(c.material_id) AS material_id, c.year AS fiscal_year, c.month AS fiscal_period, cal.date AS first_day_of_period,
           SUM(CASE WHEN c.acount = 'NORMALIZED_NET_SALES' THEN c.amount END) AS sales,
           SUM(CASE WHEN c.acount = 'NORMALIZED_UNITS' THEN c.amount END) AS units
    FROM commercial_plan c JOIN cal ON cal.fiscaldateint = c.fiscal_date_int
    WHERE c.acount IN ('NORMALIZED_NET_SALES', 'NORMALIZED_UNITS')
    GROUP BY rtrim(c.material_id), c.year, c.month, cal.date) x WHERE fiscal_year >= 2025
), a AS (
    SELECT * FROM (SELECT rtrim(c.material_id) AS material_id, c.year AS fiscal_year, c.month AS fiscal_period, cal.date AS first_day_of_period,
           SUM(CASE WHEN c.acount = 'NORMALIZED_NET_SALES' THEN c.amount END) AS sales,
           SUM(CASE WHEN c.acount = 'NORMALIZED_UNITS' THEN c.amount END) AS units
    FROM commercial_actual c JOIN cal ON cal.fiscaldateint = c.fiscal_date_int
    WHERE c.acount IN ('NORMALIZED_NET_SALES', 'NORMALIZED_UNITS')
    GROUP BY rtrim(c.material_id), c.year, c.month, cal.date) x WHERE fiscal_year = 2025
), fp AS (
    SELECT coalesce(f.material_id, p.material_id) AS material_id, coalesce(f.fiscal_year, p.fiscal_year) AS fiscal_year,
           coalesce(f.fiscal_period, p.fiscal_period) AS fiscal_period,
           coalesce(f.first_day_of_period, p.first_day_of_period) AS first_day_of_period,
           p.units AS units_plan, f.units_forecast, CAST(p.sales AS DOUBLE) AS amount_plan,
           CAST(f.asp * f.units_forecast AS DOUBLE) AS amount_forecast
    FROM f FULL JOIN p ON f.material_id = p.material_id AND f.fiscal_year = p.fiscal_year AND f.fiscal_period = p.fiscal_period
)
SELECT coalesce(fp.material_id, a.material_id) AS material_id, coalesce(fp.fiscal_year, a.fiscal_year) AS fiscal_year,
       coalesce(fp.fiscal_period, a.fiscal_period) AS fiscal_period,
       coalesce(fp.first_day_of_period, a.first_day_of_period) AS first_day_of_period,
       fp.units_plan, fp.units_forecast, a.units AS units_actual, fp.amount_plan, fp.amount_forecast,
       CAST(a.sales AS DOUBLE) AS amount_actual
FROM fp FULL JOIN a ON fp.material_id = a.material_id AND fp.fiscal_year = a.fiscal_year AND fp.fiscal_period = a.fiscal_period
WHERE EXISTS (SELECT 1 FROM cur)
