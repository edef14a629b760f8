-- Daily fiscal calendar with integer keys, period first day, first-day flag and half-period offset.
WITH cal AS (
    SELECT date, CAST(FiscalYear AS INT) AS fiscal_year, CAST(FiscalPeriod AS INT) AS fiscal_period
    FROM fiscal_calendar
)
SELECT date, fiscal_year, fiscal_period,
       MIN(date) OVER (PARTITION BY fiscal_year, fiscal_period) AS first_day_of_period,
       CASE WHEN date = MIN(date) OVER (PARTITION BY fiscal_year, fiscal_period) THEN 1 ELSE 0 END AS is_first_day_of_period,
       CAST(COUNT(*) OVER (PARTITION BY fiscal_year, fiscal_period) // 2 - 1 AS INT) AS period_days_count
FROM cal
