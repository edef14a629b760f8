-- Material dimension split per planning source.
WITH pl AS (SELECT rtrim(material_id) AS material_id, pil_material_id, doc_name FROM production_plan),
m AS (SELECT DISTINCT material_id, pil_material_id FROM pl WHERE material_id IS NOT NULL AND pil_material_id IS NOT NULL),
s AS (SELECT DISTINCT material_id, pil_material_id, left(doc_name, 3) AS source FROM pl WHERE material_id IS NOT NULL),
sc AS (SELECT *, COUNT(*) OVER (PARTITION BY material_id) AS n FROM s)
SELECT mm.ndc_name,
       CASE WHEN sc.material_id IS NOT NULL THEN mm.material || '_' || sc.source ELSE mm.material END AS material,
       m.pil_material_id,
       CASE WHEN m.pil_material_id IS NULL OR sc.source = 'PMN' THEN 'PMN' ELSE 'PIL' END AS material_source,
       mm.RevisedNDCUnique, mm.material_desc, mm.ndc, mm.RevisedNDC, mm.product_hierarchy_level_1, mm.product_hierarchy_level_2,
       mm.product_hierarchy_level_3, mm.bplan_product_category, mm.bplan_product_subcategory, mm.bplan_product_family,
       mm.bplan_segment, mm.bplan_product_catgory_groups, mm.value_stream, mm.is_made_to_order, mm.material_status,
       mm.material_category
FROM material_master mm
LEFT JOIN m ON m.material_id = rtrim(mm.material)
LEFT JOIN (SELECT * FROM sc WHERE n > 1) sc ON sc.material_id = rtrim(mm.material)
