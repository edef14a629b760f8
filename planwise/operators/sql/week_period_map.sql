-- Week key mapped to the fiscal period of the week's earliest day.
WITH cal AS (
    SELECT date, CAST(FiscalYear AS INT) AS fiscal_year, CAST(FiscalPeriod AS INT) AS fiscal_period, YearWeekINT
    FROM fiscal_calendar
), days AS (
    SELECT *, MIN(date) OVER (PARTITION BY fiscal_year, fiscal_period) AS first_day_of_period,
           ROW_NUMBER() OVER (PARTITION BY YearWeekINT ORDER BY date) AS rn
    FROM cal
)
SELECT YearWeekINT AS year_week, fiscal_year, fiscal_period, first_day_of_period FROM days WHERE rn = 1
