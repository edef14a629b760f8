-- Production fact at as-of 2025-06-15, first year 2025.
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
), plan_pmn AS (
    SELECT rtrim(material_id) AS material_id, pil_material_id, fiscal_year, fiscal_period, units_plan, doc_date, doc_name, site
    FROM production_plan WHERE doc_date = (SELECT MAX(doc_date) FROM production_plan WHERE site = 'PMN')
), orders AS (
    SELECT order_id, rtrim(material_id) AS material_id, doc_date, bsc_start, act_finish_date, order_quantity, del_quantity, file_name
    FROM production_orders WHERE doc_date = (SELECT MAX(doc_date) FROM production_orders)
), pl AS (
    SELECT material_id, fiscal_year, fiscal_period, units_plan FROM plan_pmn
    WHERE material_id IS NOT NULL AND material_id NOT LIKE '4%' AND fiscal_year >= 2025
), og AS (
    SELECT o.material_id, o.file_name, d.fiscal_year, d.fiscal_period,
           SUM(o.order_quantity * 0.9) AS units_forecast,
           SUM(CASE WHEN o.bsc_start < (SELECT cur_fd FROM cur) AND o.act_finish_date > o.bsc_start THEN o.del_quantity END) AS units_actual
    FROM orders o JOIN days d ON d.date = o.bsc_start
    WHERE o.material_id IS NOT NULL AND o.material_id NOT LIKE '4%' AND d.fiscal_year >= 2025
    GROUP BY o.material_id, o.file_name, d.fiscal_year, d.fiscal_period
), j AS (
    SELECT coalesce(pl.material_id, og.material_id) AS material_id,
           coalesce(pl.fiscal_year, og.fiscal_year) AS fiscal_year,
           coalesce(pl.fiscal_period, og.fiscal_period) AS fiscal_period,
           pl.units_plan, og.units_forecast, og.units_actual, og.file_name
    FROM pl FULL JOIN og ON pl.material_id = og.material_id AND pl.fiscal_year = og.fiscal_year AND pl.fiscal_period = og.fiscal_period
), fact AS (
    SELECT j.material_id, j.fiscal_year, j.fiscal_period, per.first_day_of_period,
           j.units_plan,
           CASE WHEN per.first_day_of_period >= cur.cur_fd THEN j.units_plan ELSE j.units_actual END AS units_plan_with_actual,
           j.units_forecast,
           CASE WHEN per.first_day_of_period >= cur.cur_fd THEN j.units_forecast ELSE j.units_actual END AS units_forecast_with_actual,
           j.units_actual, pr.asp_logic, j.file_name
    FROM j JOIN per ON j.fiscal_year = per.fiscal_year AND j.fiscal_period = per.fiscal_period
    CROSS JOIN cur
    LEFT JOIN unit_prices pr ON rtrim(pr.material) = j.material_id AND year(pr.date) = j.fiscal_year AND month(pr.date) = j.fiscal_period
)
SELECT material_id, fiscal_year, fiscal_period, first_day_of_period, units_plan, units_plan_with_actual, units_forecast,
       units_forecast_with_actual, units_actual,
       CAST(units_plan * asp_logic AS DOUBLE) AS amount_plan,
       CAST(units_plan_with_actual * asp_logic AS DOUBLE) AS amount_plan_with_actual,
       CAST(units_forecast * asp_logic AS DOUBLE) AS amount_forecast,
       CAST(units_forecast_with_actual * asp_logic AS DOUBLE) AS amount_forecast_with_actual,
       CAST(units_actual * asp_logic AS DOUBLE) AS amount_actual,
       MAX(file_name) OVER () AS last_coid_file
FROM fact
