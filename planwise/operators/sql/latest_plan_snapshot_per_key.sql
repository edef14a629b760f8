-- Plan rows from the latest plan date per combined material key and target period.
WITH p AS (
    SELECT rtrim(material_id) AS material_id, pil_material_id, fiscal_year, fiscal_period, units_plan, doc_date, doc_name, site,
           coalesce(pil_material_id, '') || coalesce(rtrim(material_id), '') AS k
    FROM production_plan
)
SELECT material_id, pil_material_id, fiscal_year, fiscal_period, units_plan, doc_date, doc_name, site
FROM (SELECT *, MAX(doc_date) OVER (PARTITION BY k, fiscal_year, fiscal_period) AS latest FROM p) x
WHERE doc_date = latest
