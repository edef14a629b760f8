-- Row-level audit of the order lead-time shift at as-of 2025-06-15.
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
), lt AS (
    SELECT material_id, planned_delivery_time FROM (
        SELECT rtrim(material) AS material_id, planned_delivery_time,
               ROW_NUMBER() OVER (PARTITION BY rtrim(material)
                                  ORDER BY scheduled_date DESC NULLS LAST, planned_delivery_time DESC NULLS LAST) AS rn
        FROM lead_times WHERE material IS NOT NULL) x
    WHERE rn = 1
), orders AS (
    SELECT order_id, rtrim(material_id) AS material_id, doc_date, bsc_start, act_finish_date, order_quantity, del_quantity, file_name
    FROM production_orders WHERE doc_date = (SELECT MAX(doc_date) FROM production_orders)
), a AS (
    SELECT o.*, lt.planned_delivery_time,
           coalesce(CAST(round(lt.planned_delivery_time * 7 / 5.0, 0) AS INT), 0) AS fixed
    FROM orders o LEFT JOIN lt ON lt.material_id = o.material_id
)
SELECT a.material_id, a.bsc_start AS original_bsc_start, d1.first_day_of_period AS original_first_day_of_period,
       d1.fiscal_year AS original_fiscal_year, d1.fiscal_period AS original_fiscal_period,
       a.planned_delivery_time AS original_planned_delivery_time, a.fixed AS fixed_planned_delivery_time,
       d2.date AS otif_bsc_start, d2.first_day_of_period AS otif_first_day_of_period,
       d2.fiscal_year AS otif_fiscal_year, d2.fiscal_period AS otif_fiscal_period,
       CASE WHEN a.bsc_start >= cur.cur_fd THEN a.order_quantity * 0.9
            WHEN a.bsc_start < cur.cur_fd AND a.act_finish_date > a.bsc_start THEN a.del_quantity END AS production_forecast
FROM a
JOIN days d1 ON d1.date = a.bsc_start
JOIN days d2 ON d2.date = a.bsc_start + a.fixed
CROSS JOIN cur
WHERE d1.fiscal_year >= 2025
