-- Latest planned delivery time per material.
WITH lt AS (
    SELECT rtrim(material) AS material_id, planned_delivery_time, scheduled_date
    FROM lead_times WHERE material IS NOT NULL
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY material_id
                                 ORDER BY scheduled_date DESC NULLS LAST, planned_delivery_time DESC NULLS LAST) AS rn
    FROM lt
)
SELECT material_id, planned_delivery_time, scheduled_date FROM ranked WHERE rn = 1
