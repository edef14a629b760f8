-- Change of the period forecast per release against the previous release.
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
), f AS (
    SELECT CAST(r.FileYear AS INT) AS release_year, CAST(r.FilePeriod AS INT) AS release_period, rtrim(r.Material) AS material_id,
           r.ForecastYear AS fiscal_year, w.fiscal_period, SUM(r.ForecastValue) AS forecast
    FROM forecast_releases r JOIN wmap w ON w.year_week = r.ForecastYear * 100 + r.ForecastWeek
    WHERE r.Material IS NOT NULL
    GROUP BY ALL
)
SELECT *, LAG(forecast) OVER (PARTITION BY material_id, fiscal_year, fiscal_period ORDER BY release_year, release_period) AS previous_forecast,
       forecast - coalesce(LAG(forecast) OVER (PARTITION BY material_id, fiscal_year, fiscal_period ORDER BY release_year, release_period), 0) AS change
FROM f
