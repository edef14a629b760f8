-- Plan rows from each site's latest plan date.
SELECT rtrim(material_id) AS material_id, pil_material_id, fiscal_year, fiscal_period, units_plan, doc_date, doc_name, site
FROM (SELECT *, MAX(doc_date) OVER (PARTITION BY site) AS latest FROM production_plan) p
WHERE doc_date = latest
