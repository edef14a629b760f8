-- Batches on hand at the current snapshot although already expired.
WITH cal AS (
    SELECT date, CAST(FiscalYear AS INT) AS fiscal_year, CAST(FiscalPeriod AS INT) AS fiscal_period, YearWeekINT, fiscaldateint
    FROM fiscal_calendar
), per AS (
    SELECT fiscal_year, fiscal_period, MIN(date) AS first_day_of_period, CAST(COUNT(*) // 2 - 1 AS INT) AS period_days_count
    FROM cal GROUP BY fiscal_year, fiscal_period
), days AS (
    SELECT cal.*, per.first_day_of_period, per.period_days_count FROM cal JOIN per USING (fiscal_year, fiscal_period)
), cur AS (
    SELECT first_day_of_period AS cur_fd FROM days WHERE date = DATE '2025-06-15'
)
SELECT rtrim(material_id) AS material_id, batch, shell_life_exp_date, SUM(unrestricted) AS qty, SUM(unrestricted_amount) AS amount,
       CAST(DATE '2025-06-15' - shell_life_exp_date AS INT) AS days_expired
FROM batch_stock CROSS JOIN cur
WHERE si_date = cur_fd AND unrestricted > 0 AND shell_life_exp_date < DATE '2025-06-15'
GROUP BY rtrim(material_id), batch, shell_life_exp_date
