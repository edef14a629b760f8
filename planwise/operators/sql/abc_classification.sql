-- A/B/C classes by cumulative share of net sales over the twelve periods before the current one.
WITH cal AS (
    SELECT date, CAST(FiscalYear AS INT) AS fiscal_year, CAST(FiscalPeriod AS INT) AS fiscal_period, YearWeekINT, fiscaldateint
    FROM fiscal_calendar
), per AS (
    SELECT fiscal_year, fiscal_period, MIN(date) AS first_day_of_period, CAST(COUNT(*) // 2 - 1 AS INT) AS period_days_count
    FROM cal GROUP BY fiscal_year, fiscal_period
), days AS (
    SELECT cal.*, per.first_day_of_period, per.period_days_count FROM cal JOIN per USING (fiscal_year, fiscal_period)
), curp AS (
    SELECT d.first_day_of_period AS cur_fd, d.fiscal_year AS cur_fy, d.fiscal_period AS cur_fp FROM days d WHERE d.date = DATE '2025-06-15'
), apiv_all AS (
    SELECT rtrim(c.material_id) AS material_id, c.year AS fiscal_year, c.month AS fiscal_period, cal.date AS first_day_of_period,
           SUM(CASE WHEN c.acount = 'NORMALIZED_NET_SALES' THEN c.amount END) AS sales,
           SUM(CASE WHEN c.acount = 'NORMALIZED_UNITS' THEN c.amount END) AS units
    FROM commercial_actual c JOIN cal ON cal.fiscaldateint = c.fiscal_date_int
    WHERE c.acount IN ('NORMALIZED_NET_SALES', 'NORMALIZED_UNITS')
    GROUP BY rtrim(c.material_id), c.year, c.month, cal.date
), last12 AS (
    SELECT fiscal_year, fiscal_period FROM (
        SELECT *, ROW_NUMBER() OVER (ORDER BY first_day_of_period DESC) AS k FROM per
        WHERE first_day_of_period < (SELECT cur_fd FROM curp)) x
    WHERE k <= 12
), v AS (
    SELECT a.material_id, SUM(a.sales) AS value FROM apiv_all a JOIN last12 l USING (fiscal_year, fiscal_period)
    WHERE a.material_id IS NOT NULL GROUP BY a.material_id HAVING SUM(a.sales) > 0
), r AS (
    SELECT material_id, value, ROW_NUMBER() OVER (ORDER BY value DESC, material_id) AS rank,
           CAST(SUM(value) OVER (ORDER BY value DESC, material_id ROWS UNBOUNDED PRECEDING) AS DOUBLE) / CAST(SUM(value) OVER () AS DOUBLE) AS cum_share
    FROM v
)
SELECT material_id, value, CAST(rank AS INT) AS rank, cum_share,
       CASE WHEN rank = 1 OR cum_share <= 0.8 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END AS class
FROM r
