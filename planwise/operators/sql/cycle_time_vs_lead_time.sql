-- Actual production cycle time per material against its latest planned delivery time.
WITH lt AS (
    SELECT material_id, planned_delivery_time FROM (
        SELECT rtrim(material) AS material_id, planned_delivery_time,
               ROW_NUMBER() OVER (PARTITION BY rtrim(material)
                                  ORDER BY scheduled_date DESC NULLS LAST, planned_delivery_time DESC NULLS LAST) AS rn
        FROM lead_times WHERE material IS NOT NULL) x
    WHERE rn = 1
), cpo AS (
    SELECT order_id, rtrim(material_id) AS material_id, bsc_start, act_finish_date, order_quantity, del_quantity FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY doc_date DESC, loaded_at DESC, file_name DESC,
                                     rtrim(material_id) DESC NULLS LAST, bsc_start DESC NULLS LAST, act_finish_date DESC NULLS LAST,
                                     order_quantity DESC NULLS LAST, del_quantity DESC NULLS LAST) AS rn
        FROM production_orders) x
    WHERE rn = 1
), c AS (
    SELECT material_id, CAST(act_finish_date - bsc_start AS INT) AS cycle FROM cpo
    WHERE act_finish_date IS NOT NULL AND bsc_start IS NOT NULL AND act_finish_date >= bsc_start AND material_id IS NOT NULL
), r AS (
    SELECT material_id, cycle, ROW_NUMBER() OVER (PARTITION BY material_id ORDER BY cycle) AS k, COUNT(*) OVER (PARTITION BY material_id) AS n FROM c
)
SELECT r.material_id, MAX(r.n) AS orders, MAX(CASE WHEN r.k = CAST(ceil(r.n / 2.0) AS BIGINT) THEN r.cycle END) AS median_cycle_days,
       MAX(r.cycle) AS max_cycle_days, MAX(lt.planned_delivery_time) AS planned_delivery_time,
       MAX(CASE WHEN r.k = CAST(ceil(r.n / 2.0) AS BIGINT) THEN r.cycle END) - MAX(lt.planned_delivery_time) AS gap_days
FROM r LEFT JOIN lt ON lt.material_id = r.material_id
GROUP BY r.material_id
