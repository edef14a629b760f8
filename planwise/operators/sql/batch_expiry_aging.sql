-- Current batch stock by months left to expiry.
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
), b AS (
    SELECT rtrim(material_id) AS material_id, batch, unrestricted, unrestricted_amount, shell_life_exp_date AS e, cur_fd
    FROM batch_stock CROSS JOIN cur WHERE si_date = cur_fd AND material_id IS NOT NULL
)
SELECT material_id,
       CASE WHEN e IS NULL THEN 'unknown' WHEN e < cur_fd THEN 'expired'
            WHEN date_diff('month', cur_fd, e) <= 3 THEN '0-3' WHEN date_diff('month', cur_fd, e) <= 6 THEN '4-6'
            WHEN date_diff('month', cur_fd, e) <= 12 THEN '7-12' ELSE 'over_12' END AS bucket,
       SUM(unrestricted) AS qty, SUM(unrestricted_amount) AS amount, COUNT(DISTINCT batch) AS batches
FROM b GROUP BY ALL
