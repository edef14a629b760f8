-- Plan rows of any site dated on the latest PMN plan date.
SELECT rtrim(material_id) AS material_id, pil_material_id, fiscal_year, fiscal_period, units_plan, doc_date, doc_name, site
FROM production_plan
WHERE doc_date = (SELECT MAX(doc_date) FROM production_plan WHERE site = 'PMN')
