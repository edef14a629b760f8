-- Newest-release demand forecast per material and fiscal period.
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
)
SELECT n.material_id, n.ForecastYear AS fiscal_year, w.fiscal_period, w.first_day_of_period, SUM(n.ForecastValue) AS forecast
FROM newest n JOIN wmap w ON w.year_week = n.ForecastYear * 100 + n.ForecastWeek
GROUP BY n.material_id, n.ForecastYear, w.fiscal_period, w.first_day_of_period
