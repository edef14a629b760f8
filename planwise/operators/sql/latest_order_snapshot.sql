-- Production order rows of the latest weekly extract.
SELECT order_id, rtrim(material_id) AS material_id, doc_date, bsc_start, act_finish_date, order_quantity, del_quantity,
       file_name, loaded_at
FROM production_orders
WHERE doc_date = (SELECT MAX(doc_date) FROM production_orders)
