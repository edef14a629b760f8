-- Actual units of past periods against the forecast released before each period.
WITH cal AS (
    SELECT date, CAST(FiscalYear AS INT) AS fiscal_year, CAST(FiscalPeriod AS INT) AS fiscal_period, YearWeekINT, fiscaldateint
    FROM fiscal_calendar
), per AS (
    SELECT fiscal_year, fiscal_period, MIN(date) AS first_day_of_period, CAST(COUNT(*) // 2 - 1 AS INT) AS period_days_count
    FROM cal GROUP BY fiscal_year, fiscal_period
), days AS (
    SELECT cal.*, per.first_day_of_period, per.period_days_count FROM cal JOIN per USING (fiscal_year, fiscal_period)
), wmap AS (
    SELECT YearWeekINT AS year_week, fiscal_period, first_day_of_period FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY YearWeekINT ORDER BY date) AS rn FROM days) x
    WHERE rn = 1
), curp AS (
    SELECT d.first_day_of_period AS cur_fd, d.fiscal_year AS cur_fy, d.fiscal_period AS cur_fp FROM days d WHERE d.date = DATE '2025-06-15'
), apiv_all AS (
    SELECT rtrim(c.material_id) AS material_id, c.year AS fiscal_year, c.month AS fiscal_period, cal.date AS first_day_of_period,
           SUM(CASE WHEN c.acount = 'NORMALIZED_NET_SALES' THEN c.amount END) AS sales,
           SUM(CASE WHEN c.acount = 'NORMALIZED_UNITS' THEN c.amount END) AS units
    FROM commercial_actual c JOIN cal ON cal.fiscaldateint = c.fiscal_date_int
    WHERE c.acount IN ('NORMALIZED_NET_SALES', 'NORMALIZED_UNITS')
    GROUP BY rtrim(c.material_id), c.year, c.month, cal.date
), fk AS (
    SELECT * FROM (
        SELECT rtrim(f.Material) AS material_id, f.ForecastWeek, f.ForecastYear, f.ForecastValue,
               f.ForecastYear AS fiscal_year, w.fiscal_period,
               ROW_NUMBER() OVER (PARTITION BY rtrim(f.Material), f.ForecastWeek, f.ForecastYear
                                  ORDER BY CAST(f.FileYear AS INT) DESC, CAST(f.FilePeriod AS INT) DESC,
                                           f.ForecastValue DESC NULLS LAST) AS rn
        FROM forecast_releases f JOIN wmap w ON w.year_week = f.ForecastYear * 100 + f.ForecastWeek
        WHERE f.Material IS NOT NULL
          AND (CAST(f.FileYear AS INT) < f.ForecastYear
               OR (CAST(f.FileYear AS INT) = f.ForecastYear AND CAST(f.FilePeriod AS INT) < w.fiscal_period))) x
    WHERE rn = 1
), fb AS (
    SELECT material_id, fiscal_year, fiscal_period, SUM(ForecastValue) AS forecast_units FROM fk GROUP BY ALL
), act AS (
    SELECT material_id, fiscal_year, fiscal_period, SUM(units) AS actual_units FROM apiv_all
    WHERE units IS NOT NULL AND (fiscal_year < (SELECT cur_fy FROM curp) OR (fiscal_year = (SELECT cur_fy FROM curp) AND fiscal_period < (SELECT cur_fp FROM curp))) GROUP BY material_id, fiscal_year, fiscal_period
), acc AS (
    SELECT a.material_id, a.fiscal_year, a.fiscal_period, a.actual_units, fb.forecast_units,
           abs(fb.forecast_units - a.actual_units) AS abs_error,
           CASE WHEN a.actual_units <> 0 THEN CAST(abs(fb.forecast_units - a.actual_units) AS DOUBLE) / abs(CAST(a.actual_units AS DOUBLE)) END AS pct_error
    FROM act a LEFT JOIN fb ON a.material_id = fb.material_id AND a.fiscal_year = fb.fiscal_year AND a.fiscal_period = fb.fiscal_period
)
SELECT * FROM acc
