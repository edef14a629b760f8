-- Material ids used by planning sources but missing from the material master.
SELECT 'lead_times' AS source, rtrim(material) AS material_id, COUNT(*) AS rows FROM lead_times WHERE material IS NOT NULL AND rtrim(material) NOT IN (SELECT rtrim(material) FROM material_master) GROUP BY rtrim(material)
UNION ALL
SELECT 'unit_prices' AS source, rtrim(material) AS material_id, COUNT(*) AS rows FROM unit_prices WHERE material IS NOT NULL AND rtrim(material) NOT IN (SELECT rtrim(material) FROM material_master) GROUP BY rtrim(material)
UNION ALL
SELECT 'production_plan' AS source, rtrim(material_id) AS material_id, COUNT(*) AS rows FROM production_plan WHERE material_id IS NOT NULL AND rtrim(material_id) NOT IN (SELECT rtrim(material) FROM material_master) GROUP BY rtrim(material_id)
UNION ALL
SELECT 'production_orders' AS source, rtrim(material_id) AS material_id, COUNT(*) AS rows FROM production_orders WHERE material_id IS NOT NULL AND rtrim(material_id) NOT IN (SELECT rtrim(material) FROM material_master) GROUP BY rtrim(material_id)
UNION ALL
SELECT 'stock_snapshots' AS source, rtrim(material_no) AS material_id, COUNT(*) AS rows FROM stock_snapshots WHERE material_no IS NOT NULL AND rtrim(material_no) NOT IN (SELECT rtrim(material) FROM material_master) GROUP BY rtrim(material_no)
UNION ALL
SELECT 'batch_stock' AS source, rtrim(material_id) AS material_id, COUNT(*) AS rows FROM batch_stock WHERE material_id IS NOT NULL AND rtrim(material_id) NOT IN (SELECT rtrim(material) FROM material_master) GROUP BY rtrim(material_id)
UNION ALL
SELECT 'forecast_releases' AS source, rtrim(Material) AS material_id, COUNT(*) AS rows FROM forecast_releases WHERE Material IS NOT NULL AND rtrim(Material) NOT IN (SELECT rtrim(material) FROM material_master) GROUP BY rtrim(Material)
UNION ALL
SELECT 'commercial_plan' AS source, rtrim(material_id) AS material_id, COUNT(*) AS rows FROM commercial_plan WHERE material_id IS NOT NULL AND rtrim(material_id) NOT IN (SELECT rtrim(material) FROM material_master) GROUP BY rtrim(material_id)
UNION ALL
SELECT 'commercial_actual' AS source, rtrim(material_id) AS material_id, COUNT(*) AS rows FROM commercial_actual WHERE material_id IS NOT NULL AND rtrim(material_id) NOT IN (SELECT rtrim(material) FROM material_master) GROUP BY rtrim(material_id)
UNION ALL
SELECT 'commercial_forecast' AS source, rtrim(material_id) AS material_id, COUNT(*) AS rows FROM commercial_forecast WHERE material_id IS NOT NULL AND rtrim(material_id) NOT IN (SELECT rtrim(material) FROM material_master) GROUP BY rtrim(material_id)
