-- Commercial plan against actuals per material and past period.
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
), ppiv_all AS (
    SELECT rtrim(c.material_id) AS material_id, c.year AS fiscal_year, c.month AS fiscal_period, cal.date AS first_day_of_period,
           SUM(CASE WHEN c.acount = 'NORMALIZED_NET_SALES' THEN c.amount END) AS sales,
           SUM(CASE WHEN c.acount = 'NORMALIZED_UNITS' THEN c.amount END) AS units
    FROM commercial_plan c JOIN cal ON cal.fiscaldateint = c.fiscal_date_int
    WHERE c.acount IN ('NORMALIZED_NET_SALES', 'NORMALIZED_UNITS')
    GROUP BY rtrim(c.material_id), c.year, c.month, cal.date
), p AS (
    SELECT material_id, fiscal_year, fiscal_period, SUM(units) AS u, SUM(sales) AS s FROM ppiv_all WHERE (fiscal_year < (SELECT cur_fy FROM curp) OR (fiscal_year = (SELECT cur_fy FROM curp) AND fiscal_period < (SELECT cur_fp FROM curp))) GROUP BY ALL
), a AS (
    SELECT material_id, fiscal_year, fiscal_period, SUM(units) AS u, SUM(sales) AS s FROM apiv_all WHERE (fiscal_year < (SELECT cur_fy FROM curp) OR (fiscal_year = (SELECT cur_fy FROM curp) AND fiscal_period < (SELECT cur_fp FROM curp))) GROUP BY ALL
), k AS (
    SELECT material_id, fiscal_year, fiscal_period FROM p UNION SELECT material_id, fiscal_year, fiscal_period FROM a
)
SELECT k.material_id, k.fiscal_year, k.fiscal_period, coalesce(p.u, 0) AS plan_units, coalesce(a.u, 0) AS actual_units,
       coalesce(p.s, 0) AS plan_sales, coalesce(a.s, 0) AS actual_sales,
       coalesce(a.u, 0) - coalesce(p.u, 0) AS units_variance, coalesce(a.s, 0) - coalesce(p.s, 0) AS sales_variance
FROM k
LEFT JOIN p ON p.material_id IS NOT DISTINCT FROM k.material_id AND p.fiscal_year = k.fiscal_year AND p.fiscal_period = k.fiscal_period
LEFT JOIN a ON a.material_id IS NOT DISTINCT FROM k.material_id AND a.fiscal_year = k.fiscal_year AND a.fiscal_period = k.fiscal_period
