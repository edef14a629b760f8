-- Latest PMN-date plan shifted by half a period plus the scaled lead time, per target period.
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
), plan_pmn AS (
    SELECT rtrim(material_id) AS material_id, pil_material_id, fiscal_year, fiscal_period, units_plan, doc_date, doc_name, site
    FROM production_plan WHERE doc_date = (SELECT MAX(doc_date) FROM production_plan WHERE site = 'PMN')
), moved AS (
    SELECT p.material_id, p.units_plan,
           per.first_day_of_period + CAST(per.period_days_count
               + coalesce(CAST(round(lt.planned_delivery_time * 7 / 5.0, 0) AS INT), 0) AS INT) AS target
    FROM plan_pmn p
    JOIN per ON p.fiscal_year = per.fiscal_year AND p.fiscal_period = per.fiscal_period
    LEFT JOIN lt ON lt.material_id = p.material_id
    WHERE p.material_id IS NOT NULL AND p.material_id NOT LIKE '4%' AND p.fiscal_year >= 2025
)
SELECT m.material_id, d.fiscal_year, d.fiscal_period, d.first_day_of_period, SUM(m.units_plan) AS units_plan
FROM moved m JOIN days d ON d.date = m.target
GROUP BY m.material_id, d.fiscal_year, d.fiscal_period, d.first_day_of_period
