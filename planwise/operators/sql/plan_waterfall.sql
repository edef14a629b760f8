-- Change of planned units per plan file against the site's previous file.
WITH f AS (
    SELECT site, doc_date, rtrim(material_id) AS material_id, fiscal_year, fiscal_period, SUM(coalesce(units_plan, 0)) AS units
    FROM production_plan GROUP BY site, doc_date, rtrim(material_id), fiscal_year, fiscal_period
)
SELECT site, doc_date, material_id, fiscal_year, fiscal_period, units,
       LAG(units) OVER (PARTITION BY site, material_id, fiscal_year, fiscal_period ORDER BY doc_date) AS previous_units,
       units - coalesce(LAG(units) OVER (PARTITION BY site, material_id, fiscal_year, fiscal_period ORDER BY doc_date), 0) AS change
FROM f
