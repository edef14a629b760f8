-- One current record per production order.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id
                                 ORDER BY doc_date DESC, loaded_at DESC, file_name DESC,
                                          rtrim(material_id) DESC NULLS LAST, bsc_start DESC NULLS LAST,
                                          act_finish_date DESC NULLS LAST, order_quantity DESC NULLS LAST,
                                          del_quantity DESC NULLS LAST) AS rn
    FROM production_orders
)
SELECT order_id, rtrim(material_id) AS material_id, doc_date, bsc_start, act_finish_date, order_quantity, del_quantity,
       file_name, loaded_at
FROM ranked WHERE rn = 1
