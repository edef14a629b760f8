-- Latest-extract orders moved by the unscaled lead time, no yield factor.
WITH cal AS (
    SELECT date, CAST(FiscalYear AS INT) AS fiscal_year, CAST(FiscalPeriod AS INT) AS fiscal_period, YearWeekINT, fiscaldateint
    FROM fiscal_calendar
), per AS (
    SELECT fiscal_year, fiscal_period, MIN(date) AS first_day_of_period, CAST(COUNT(*) // 2 - 1 AS INT) AS period_days_count
    FROM cal GROUP BY fiscal_year, fiscal_period
), days AS (
    SELECT cal.*, per.first_day_of_period, per.period_days_count FROM cal JOIN per USING (fiscal_year, fiscal_period)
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
), moved AS (
    SELECT o.material_id, o.order_quantity, o.bsc_start + CAST(coalesce(lt.planned_delivery_time, 0) AS INT) AS target
    FROM orders o LEFT JOIN lt ON lt.material_id = o.material_id
)
SELECT m.material_id, d.fiscal_year, d.fiscal_period, d.first_day_of_period, SUM(m.order_quantity) AS units_forecast
FROM moved m JOIN days d ON d.date = m.target
GROUP BY m.material_id, d.fiscal_year, d.fiscal_period, d.first_day_of_period
