-- Material dimension of materials in the production fact.
WITH cal AS (
    SELECT date, CAST(FiscalYear AS INT) AS fiscal_year, CAST(FiscalPeriod AS INT) AS fiscal_period, YearWeekINT, fiscaldateint
    FROM fiscal_calendar
), per AS (
    SELECT fiscal_year, fiscal_period, MIN(date) AS first_day_of_period, CAST(COUNT(*) // 2 - 1 AS INT) AS period_days_count
    FROM cal GROUP BY fiscal_year, fiscal_period
), days AS (
    SELECT cal.*, per.first_day_of_period, per.period_days_count FROM cal JOIN per USING (fiscal_year, fiscal_period)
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
)
SELECT ndc_name, material, CAST(NULL AS VARCHAR) AS pil_material_id, CAST(NULL AS VARCHAR) AS material_source,
       RevisedNDCUnique, material_desc, ndc, RevisedNDC, product_hierarchy_level_1, product_hierarchy_level_2,
       product_hierarchy_level_3, bplan_product_category, bplan_product_subcategory, bplan_product_family, bplan_segment,
       bplan_product_catgory_groups, value_stream, is_made_to_order, material_status, material_category
FROM material_master WHERE rtrim(material) IN (SELECT material_id FROM produced)
