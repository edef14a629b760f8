-- Sales fact for produced materials at as-of 2025-06-15, first year 2025.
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
    SELECT o.material_id, o.file_name, d.fiscal_year, d.fiscal_period
    FROM orders o JOIN days d ON d.date = o.bsc_start
    WHERE o.material_id IS NOT NULL AND o.material_id NOT LIKE '4%' AND d.fiscal_year >= 2025
    GROUP BY o.material_id, o.file_name, d.fiscal_year, d.fiscal_period
), produced AS (
    SELECT DISTINCT j.material_id FROM (
        SELECT coalesce(pl.material_id, og.material_id) AS material_id,
               coalesce(pl.fiscal_year, og.fiscal_year) AS fiscal_year, coalesce(pl.fiscal_period, og.fiscal_period) AS fiscal_period
        FROM pl FULL JOIN og ON pl.material_id = og.material_id AND pl.fiscal_year = og.fiscal_year
                            AND pl.fiscal_period = og.fiscal_period) j
    JOIN per ON j.fiscal_year = per.fiscal_year AND j.fiscal_period = per.fiscal_period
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
), fr AS (
    SELECT n.material_id, n.ForecastYear AS fiscal_year, w.fiscal_period, w.first_day_of_period, pr.asp_logic,
           SUM(n.ForecastValue) AS units_forecast, CAST(pr.asp_logic * SUM(n.ForecastValue) AS DOUBLE) AS amount_forecast
    FROM newest n JOIN wmap w ON w.year_week = n.ForecastYear * 100 + n.ForecastWeek
    LEFT JOIN unit_prices pr ON rtrim(pr.material) = n.material_id AND year(pr.date) = n.ForecastYear AND month(pr.date) = w.fiscal_period
    WHERE n.ForecastYear >= 2025
    GROUP BY n.material_id, n.ForecastYear, w.fiscal_period, w.first_day_of_period, pr.asp_logic
), ppiv AS (
    SELECT rtrim(c.material_id) AS material_id, c.year AS fiscal_year, c.month AS fiscal_period, cal.date AS first_day_of_period,
           SUM(CASE WHEN c.acount = 'NORMALIZED_NET_SALES' THEN c.amount END) AS sales,
           SUM(CASE WHEN c.acount = 'NORMALIZED_UNITS' THEN c.amount END) AS units
    FROM commercial_plan c JOIN cal ON cal.fiscaldateint = c.fiscal_date_int
    WHERE c.acount IN ('NORMALIZED_NET_SALES', 'NORMALIZED_UNITS') AND c.year >= 2025
    GROUP BY rtrim(c.material_id), c.year, c.month, cal.date
), apiv AS (
    SELECT rtrim(c.material_id) AS material_id, c.year AS fiscal_year, c.month AS fiscal_period, cal.date AS first_day_of_period,
           SUM(CASE WHEN c.acount = 'NORMALIZED_NET_SALES' THEN c.amount END) AS sales,
           SUM(CASE WHEN c.acount = 'NORMALIZED_UNITS' THEN c.amount END) AS units
    FROM commercial_actual c JOIN cal ON cal.fiscaldateint = c.fiscal_date_int
    WHERE c.acount IN ('NORMALIZED_NET_SALES', 'NORMALIZED_UNITS') AND c.year >= 2025
    GROUP BY rtrim(c.material_id), c.year, c.month, cal.date
), fpj AS (
    SELECT coalesce(f.material_id, p.material_id) AS material_id, coalesce(f.fiscal_year, p.fiscal_year) AS fiscal_year,
           coalesce(f.fiscal_period, p.fiscal_period) AS fiscal_period,
           coalesce(f.first_day_of_period, p.first_day_of_period) AS first_day_of_period,
           f.units_forecast, f.amount_forecast, p.units AS units_plan, p.sales AS amount_plan
    FROM fr f FULL JOIN ppiv p ON f.material_id = p.material_id AND f.fiscal_year = p.fiscal_year AND f.fiscal_period = p.fiscal_period
), fs_raw AS (
    SELECT coalesce(x.material_id, a.material_id) AS material_id, coalesce(x.fiscal_year, a.fiscal_year) AS fiscal_year,
           coalesce(x.fiscal_period, a.fiscal_period) AS fiscal_period,
           coalesce(x.first_day_of_period, a.first_day_of_period) AS first_day_of_period,
           x.units_plan, x.units_forecast, a.units AS units_actual,
           x.amount_plan, x.amount_forecast, a.sales AS amount_actual
    FROM fpj x FULL JOIN apiv a ON x.material_id = a.material_id AND x.fiscal_year = a.fiscal_year AND x.fiscal_period = a.fiscal_period
), fs AS (
    SELECT r.material_id, r.fiscal_year, r.fiscal_period, r.first_day_of_period,
           r.units_plan, CASE WHEN r.first_day_of_period >= c.cur_fd THEN r.units_plan ELSE r.units_actual END AS units_plan_with_actual,
           r.units_forecast, CASE WHEN r.first_day_of_period >= c.cur_fd THEN r.units_forecast ELSE r.units_actual END AS units_forecast_with_actual,
           r.units_actual,
           CAST(r.amount_plan AS DOUBLE) AS amount_plan,
           CAST(CASE WHEN r.first_day_of_period >= c.cur_fd THEN r.amount_plan ELSE r.amount_actual END AS DOUBLE) AS amount_plan_with_actual,
           r.amount_forecast,
           CASE WHEN r.first_day_of_period >= c.cur_fd THEN r.amount_forecast ELSE CAST(r.amount_actual AS DOUBLE) END AS amount_forecast_with_actual,
           CAST(r.amount_actual AS DOUBLE) AS amount_actual
    FROM fs_raw r CROSS JOIN cur c
    WHERE r.material_id IN (SELECT material_id FROM produced)
)
SELECT * FROM fs
