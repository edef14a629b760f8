-- Orders completed per week of actual finish (Monday weeks), from the current order records.
WITH cpo AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY doc_date DESC, loaded_at DESC, file_name DESC,
                                     rtrim(material_id) DESC NULLS LAST, bsc_start DESC NULLS LAST, act_finish_date DESC NULLS LAST,
                                     order_quantity DESC NULLS LAST, del_quantity DESC NULLS LAST) AS rn
        FROM production_orders) x
    WHERE rn = 1
)
SELECT CAST(date_trunc('week', act_finish_date) AS DATE) AS week_start, COUNT(*) AS orders,
       SUM(coalesce(del_quantity, 0)) AS delivered, SUM(order_quantity) AS ordered,
       CASE WHEN SUM(order_quantity) <> 0 THEN CAST(SUM(coalesce(del_quantity, 0)) AS DOUBLE) / CAST(SUM(order_quantity) AS DOUBLE) END AS yield_ratio
FROM cpo
WHERE act_finish_date IS NOT NULL AND NOT coalesce(act_finish_date < bsc_start, false)
GROUP BY ALL
