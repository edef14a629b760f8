-- Row-level audit of the plan lead-time shift.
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
), plan_site AS (
    SELECT rtrim(material_id) AS material_id, pil_material_id, fiscal_year, fiscal_period, units_plan, doc_date, doc_name, site
    FROM (SELECT *, MAX(doc_date) OVER (PARTITION BY site) AS latest FROM production_plan) p WHERE doc_date = latest
), a AS (
    SELECT p.*, per.first_day_of_period AS anchor, per.period_days_count AS pdc, lt.planned_delivery_time,
           coalesce(CAST(round(lt.planned_delivery_time * 7 / 5.0, 0) AS INT), 0) AS fixed
    FROM plan_site p
    JOIN per ON p.fiscal_year = per.fiscal_year AND p.fiscal_period = per.fiscal_period
    LEFT JOIN lt ON lt.material_id = p.material_id
)
SELECT a.material_id, a.fiscal_year AS original_fiscal_year, a.fiscal_period AS original_fiscal_period,
       a.anchor AS original_first_day_of_period, a.anchor + CAST(a.pdc // 2 AS INT) AS mid_day_of_period,
       a.planned_delivery_time AS original_planned_delivery_time, a.fixed AS fixed_planned_delivery_time,
       a.anchor + CAST(a.pdc + a.fixed AS INT) AS otif_date,
       d.first_day_of_period AS otif_first_day_of_period, d.fiscal_year AS otif_fiscal_year, d.fiscal_period AS otif_fiscal_period,
       a.units_plan AS production_plan
FROM a JOIN days d ON d.date = a.anchor + CAST(15 + a.fixed AS INT)
